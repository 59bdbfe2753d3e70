"""Tokenised documents in binary shards with constant-time access by document id.

A shard file holds the raw token ids of a run of documents, in ascending order of
doc_id or in the order in which they are given. Its index is a minimal perfect hash:
it gives every document of the shard its own slot, without storing a search tree.
The slot holds where the document's ids begin and a fingerprint of its key, so that
an unknown id is recognised. The key is the doc_id and, for documents that a shard
holds several times, the number of earlier ones.

File layout, little-endian:

    8 bytes    magic "TOKSHRD2"
    4 x int64  documents, ids, bytes per id (2 or 4), bytes of hash levels
    levels     per level: int64 count of 64-bit words, then the words
    slots      per document: int64 doc_id, uint32 earlier ones, uint32 fingerprint,
               int64 first id, int64 number of ids
    payload    the token ids
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import broadcast_if_small, read_table, saved
from payscope.session import new_work_dir

MAGIC = b"TOKSHRD2"
SLOT = np.dtype([("key", "<i8"), ("nth", "<u4"), ("mark", "<u4"), ("first", "<i8"), ("count", "<i8")])
#: Stands for the doc_id of documents that have none.
NO_ID = -(1 << 63)
SHARD_BYTES = 16 << 20
END_ID = 2
#: Bits per key and level of the hash: more bits, fewer levels.
SPREAD = 2
#: Words whose ids a task keeps for its next batches.
KEPT_WORDS = 100_000
#: Bytes of text that are encoded at once, but for a single longer text.
SLICE_BYTES = 2 << 20
#: Words of a text that are put in place at once.
TOGETHER = 1 << 18
#: Separates words that are encoded together; words that hold it are encoded alone.
MARK = "|"
WORD_END = "</w>"
#: Begins every special token.
SPECIAL = "<|"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash over distinct integer keys.

    Every level hashes the keys still left into a bit array. A key alone on its
    bit is placed; the others go to the next level. A key's slot is the number
    of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        words = np.concatenate([np.zeros(1, np.uint64), *levels])
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        self.starts = np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            words = len(keys) * SPREAD // 64 + 1
            at = (_mix(keys, len(levels)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(at, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        for number, level in enumerate(self.levels):
            at = _mix(keys, number) % np.uint64(len(level) * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (found < 0) & (level[word] >> bit & np.uint64(1) == 1)
            below = np.bitwise_count(level[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found = np.where(hit, self.before[self.starts[number] + word] + below, found)
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _hash_keys(keys: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """One number for each document id and number of earlier documents with that id."""
    return _mix(keys, 1 << 21) + _mix(nth, 1 << 22)


def _earlier_ones(keys: np.ndarray) -> np.ndarray:
    """How many of the keys before each one are equal to it."""
    order = np.argsort(keys, kind="stable")
    in_order = keys[order]
    first = np.searchsorted(in_order, in_order)
    nth = np.empty(len(keys), np.int64)
    nth[order] = np.arange(len(keys)) - first
    return nth


def pack_shard(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """A shard's bytes in pieces: document ids, how many token ids each has, and all of these in order."""
    nth = _earlier_ones(keys)
    hashed_keys = _hash_keys(keys, nth)
    levels = PerfectHash.build(hashed_keys)
    order = levels.slots(hashed_keys)
    slots = np.zeros(len(keys), SLOT)
    for name, values in (
        ("key", keys),
        ("nth", nth),
        ("mark", _fingerprints(hashed_keys)),
        ("first", np.cumsum(counts) - counts),
        ("count", counts),
    ):
        slots[name][order] = values
    hashed = b"".join(np.int64(len(x)).tobytes() + x.tobytes() for x in levels.levels)
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    yield MAGIC + np.array([len(keys), len(ids), width, len(hashed)], "<i8").tobytes()
    yield hashed
    yield slots.tobytes()
    yield ids.astype(f"<u{width}").tobytes()


class Shard:
    """Keyed access to the token ids of one shard file."""

    def __init__(self, content: bytes) -> None:
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard")
        documents, ids, width, hashed = np.frombuffer(content, "<i8", 4, len(MAGIC)).tolist()
        at = len(MAGIC) + 32
        levels, end = [], at + hashed
        while at < end:
            words = int(np.frombuffer(content, "<i8", 1, at)[0])
            levels.append(np.frombuffer(content, "<u8", words, at + 8))
            at += 8 + 8 * words
        self.hash = PerfectHash(levels)
        self.slots = np.frombuffer(content, SLOT, documents, at)
        self.ids = np.frombuffer(content, f"<u{width}", ids, at + documents * SLOT.itemsize)

    def documents(self) -> np.ndarray:
        """The slots of all documents, in the order of the file."""
        return np.sort(self.slots, order="first")

    def get(self, key: int, nth: int = 0) -> np.ndarray | None:
        """The token ids of a document, or None if the shard doesn't hold it.

        ``nth`` asks for a later one of several with that id.
        """
        asked = _hash_keys(np.array([key], np.int64), np.array([nth], np.int64))
        slot = int(self.hash.slots(asked)[0])
        if slot < 0 or self.slots["mark"][slot] != _fingerprints(asked)[0]:
            return None
        entry = self.slots[slot]
        if (entry["key"], entry["nth"]) != (key, nth):
            return None
        return self.ids[entry["first"] : entry["first"] + entry["count"]]


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _word_ends(path: str) -> np.ndarray:
    """Which ids end a word, for tokenizers that mark them so."""
    vocabulary = _tokenizer(path).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
    return ends


def _encode_words(path: str, words: list[str]) -> list[np.ndarray]:
    """The ids of each word. Many words are encoded at once and told apart afterwards.

    Words of letters alone are cut where an id ends a word, others at a mark
    between them. A run whose parts don't add up is encoded word by word.
    """
    tokenizer, ends = _tokenizer(path), _word_ends(path)
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    found: list[np.ndarray | None] = [None] * len(words)

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    letters = [i for i, word in enumerate(words) if word.isalpha()]
    for i in range(0, len(letters), 1000):
        run = letters[i : i + 1000]
        ids = encode(" ".join(words[k] for k in run))
        cuts = np.flatnonzero(ends[ids]) + 1
        if len(cuts) == len(run) and cuts[-1] == len(ids):
            for k, part in zip(run, np.split(ids, cuts[:-1])):
                found[k] = part
    marked = [i for i, word in enumerate(words) if found[i] is None and MARK not in word]
    for i in range(0, len(marked) if len(mark) == 1 else 0, 1000):
        run = marked[i : i + 1000]
        ids = encode(f" {MARK} ".join(words[k] for k in run))
        parts = np.split(ids, np.flatnonzero(ids == mark[0]))
        if len(parts) == len(run):
            for k, part in zip(run, parts):
                found[k] = part[1:] if k != run[0] else part
    return [encode(words[k]) if ids is None else ids for k, ids in enumerate(found)]


@lru_cache(maxsize=1)
def _kept_words(path: str) -> dict[str, bytes]:
    """Ids of words met before in this process; only saves encoding them again."""
    return {}


def _known_words(path: str, words: list[str]) -> list[np.ndarray]:
    """The ids of each distinct word; as many words as fit are kept for later."""
    kept = _kept_words(path)
    new = [i for i, word in enumerate(words) if word not in kept]
    found = dict(zip(new, _encode_words(path, [words[i] for i in new])))
    out = [found[i] if i in found else np.frombuffer(kept[w], np.uint32) for i, w in enumerate(words)]
    for i in new[: max(0, KEPT_WORDS - len(kept))]:
        kept[words[i]] = found[i].tobytes()
    return out


def encode_texts(path: str, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, number of ids of each). A null text is empty.

    ``by_word`` encodes each distinct word once. It needs a tokenizer that drops
    white space and never joins words, so that a text's ids are its words' ids.
    """
    texts = pc.fill_null(texts, "")
    if not by_word:
        tokenizer = _tokenizer(path)
        each = [tokenizer.encode(t.as_py(), add_special_tokens=False).ids for t in texts]
        flat = np.array([i for ids in each for i in ids], np.uint32)
        return flat, np.array([len(ids) for ids in each], np.int64)
    # Only the exact spelling of a special token is one, so texts that may hold it keep their case.
    special = pc.match_substring(texts, SPECIAL)
    words = pc.ascii_split_whitespace(pc.if_else(special, texts, pc.ascii_lower(texts)))
    coded = pc.dictionary_encode(words.flatten())
    at = coded.indices.to_numpy()
    known = _known_words(path, coded.dictionary.to_pylist())
    lengths = np.array([len(ids) for ids in known] or [0], np.int64)
    starts = np.cumsum(lengths) - lengths
    table = np.concatenate([np.zeros(0, np.uint32), *known])
    parts = [np.zeros(0, np.uint32)]
    for i in range(0, len(at), TOGETHER):
        run = at[i : i + TOGETHER]
        sizes = lengths[run]
        ends = np.cumsum(sizes)
        take = np.repeat(starts[run] - (ends - sizes), sizes) + np.arange(ends[-1])
        parts.append(table[take])
    bounds = np.concatenate([[0], np.cumsum(lengths[at])])
    return np.concatenate(parts), np.diff(bounds[words.offsets.to_numpy() - words.offsets[0].as_py()])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in pieces of bounded text size, so that a task's memory is too."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    by_word: bool = False,
    shard_bytes: int = SHARD_BYTES,
    order: list[Column] | None = None,
) -> DataFrame:
    """Write the texts of ``docs`` (doc_id, text) as shards in ``folder``, a new or empty one.

    Returns (shard, path, documents, ids) of the files, which are numbered in
    order. Documents are in the order of the expressions in ``order``, or else
    of their doc_id, first those without one. Every row is a document of its
    own. A file gets its name only when it is complete, so a task that runs
    again replaces it by the same bytes.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // shard_bytes))
    order = order or [F.col("doc_id"), F.xxhash64("text")]
    names = [f"order{i}" for i in range(len(order))]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, ids = [], [], []
        for batch in (piece for whole in batches for piece in _slices(whole)):
            found = _with_end(*encode_texts(tokenizer_path, batch["text"], by_word), end_id)
            keys.append(pc.fill_null(batch["doc_id"], NO_ID).to_numpy())
            ids.append(found[0].astype(np.uint32))
            counts.append(found[1])
        _kept_words.cache_clear()
        if not keys:
            return
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task = TaskContext.get()
        path = f"{root}/shard-{task.partitionId():06d}.tokens"
        draft = f"{root}/.{task.taskAttemptId()}-{os.getpid()}.draft"
        with store.open_output_stream(draft) as out:
            for piece in pack_shard(keys, counts, np.concatenate(ids)):
                out.write(piece)
        store.move(draft, path)
        yield pa.record_batch(
            {
                "shard": pa.array([task.partitionId()], pa.int32()),
                "path": pa.array([path]),
                "documents": pa.array([len(keys)], pa.int64()),
                "ids": pa.array([int(counts.sum())], pa.int64()),
            }
        )
        pa.default_memory_pool().release_unused()

    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *(o.alias(n) for o, n in zip(order, names)))
        .repartitionByRange(parts, *names)
        .sortWithinPartitions(*names)
        .select("doc_id", "text")
        .mapInArrow(each, "shard int, path string, documents bigint, ids bigint")
    )


def read_token_shards(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Per document in the shards of ``folder``: doc_id, start, n_tokens and ids_crc32.

    ``shards`` is what ``write_token_shards`` returned. ``start`` counts the ids
    of all documents before it. The checksum covers the document's ids as
    unsigned 32-bit integers, little-endian.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch["shard"], batch["content"]):
                shard = Shard(content.as_buffer())
                entries = shard.documents()
                sums = [
                    zlib.crc32(shard.ids[a : a + n].astype("<u4").tobytes())
                    for a, n in zip(entries["first"].tolist(), entries["count"].tolist())
                ]
                keys = np.ascontiguousarray(entries["key"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(keys, mask=keys == NO_ID),
                        "in_shard": pa.array(np.ascontiguousarray(entries["first"])),
                        "n_tokens": pa.array(np.ascontiguousarray(entries["count"])),
                        "ids_crc32": pa.array(sums, pa.int64()),
                        "in": pa.array([number.as_py()] * len(keys), pa.int32()),
                    }
                )

    number = F.regexp_extract("path", r"shard-(\d+)\.tokens$", 1).cast("int")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    found = files.select(number.alias("shard"), "content").mapInArrow(
        each, "doc_id bigint, in_shard bigint, n_tokens bigint, ids_crc32 bigint, in int"
    )
    return found.join(broadcast_if_small(offsets), F.col("in") == F.col("shard")).select(
        "doc_id", (F.col("offset") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenised(
    docs: DataFrame, tokenizer_path: str, by_word: bool = True, order: list[Column] | None = None
) -> DataFrame:
    """Write ``docs`` as token shards in a new shared folder and report them from the files."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "tokens")
    if ":" not in folder:
        folder = f"file://{os.path.abspath(folder)}"
    shards = saved(write_token_shards(docs, folder, tokenizer_path, by_word=by_word, order=order), "token-shards")
    if shards.isEmpty():
        return spark.createDataFrame(
            [], "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        )
    return read_token_shards(spark, folder, shards)


def stored_order() -> list[Column]:
    """Orders the rows of a table read from files as they were written."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")
    return [part, F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def word_tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to binary shards and read back."""
    return tokenised(read_table(spark, data_dir, "documents"), word_tokenizer_path())
