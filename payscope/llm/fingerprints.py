"""Document fingerprints by consistent weighted sampling.

A text is a set of words, weighted by how often they occur. Each sample of its
fingerprint picks one word and a level of its weight: gamma-distributed numbers
that depend on the word alone decide at which levels a word can be picked and how
soon, and the soonest is taken. Two texts pick the same with a probability equal
to their generalised Jaccard similarity: the sum of the smaller weights of all
words over the sum of the larger ones. So the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Samples in a fingerprint; each is kept as one byte, two hexadecimal digits.
SAMPLES = 128
#: Bytes of text whose words are counted at once, but for a single longer text.
SLICE_BYTES = 2 << 20
#: Words whose samples are drawn, or looked up, at once; few enough for a processor's cache.
TOGETHER = 512
#: Stands for a text without words.
NO_WORD = b""


#: Fixed odd factors and offsets, a pair for each kind of number and sample.
_FACTORS, _OFFSETS = np.random.default_rng(20_010_001).integers(
    0, 1 << 32, (2, 6, SAMPLES), dtype=np.uint32
) | np.array([1, 0], np.uint32)[:, None, None]


def _hashed(low: np.ndarray, high: np.ndarray, kind: int) -> np.ndarray:
    """A 32-bit hash for each word and sample, of its own for each ``kind``."""
    x = low * _FACTORS[kind]
    x ^= high + _OFFSETS[kind]
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    return x


def _uniform(low: np.ndarray, high: np.ndarray, kind: int) -> np.ndarray:
    """Numbers between 0 and 1, both excluded."""
    x = _hashed(low, high, kind)
    x >>= np.uint32(9)
    return (x.view(np.int32).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)


def draw_samples(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row of ``SAMPLES`` numbers for each word, given by its hash, at its weight.

    A number's upper 24 bits say how soon the word is picked. The lowest byte
    identifies what is picked: the word and the level of its weight.
    """
    low = words.astype(np.uint32)[:, None]
    high = (words >> np.uint64(32)).astype(np.uint32)[:, None]
    step = -np.log(_uniform(low, high, 0) * _uniform(low, high, 1))
    soon = np.log(-np.log(_uniform(low, high, 2) * _uniform(low, high, 3)))
    shift = _uniform(low, high, 4)
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / step + shift)
    soon -= step * (level - shift + np.float32(1))
    picked = _hashed(low ^ level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1), high, 5)
    order = soon.view(np.int32)
    # Floats sort like integers once the bits of negative ones are flipped.
    order = (order ^ (order >> 31 & 0x7FFFFFFF)).view(np.uint32) ^ np.uint32(1 << 31)
    return order & np.uint32(0xFFFFFF00) | picked >> np.uint32(24)


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, count) of each word of each text, by text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    parents = pc.list_parent_indices(words).to_numpy()
    coded = pc.dictionary_encode(words.flatten())
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    names = np.array([xxhash.xxh64_intdigest(word) for word in distinct], np.uint64)
    kept = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    at = coded.indices.to_numpy()
    real = kept[at] if len(at) else np.zeros(0, bool)
    span = max(len(names), 1)
    pairs, counts = np.unique(parents[real].astype(np.int64) * span + at[real], return_counts=True)
    owners = pairs // span
    empty = np.setdiff1d(np.arange(len(texts)), owners)
    owners = np.concatenate([owners, empty])
    hashes = np.concatenate(
        [names[pairs % span], np.full(len(empty), xxhash.xxh64_intdigest(NO_WORD), np.uint64)]
    )
    order = np.argsort(owners, kind="stable")
    return owners[order], hashes[order], np.concatenate([counts, np.ones(len(empty), np.int64)])[order]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text, a row of ``SAMPLES`` bytes."""
    owners, words, counts = _counted(texts)
    best = np.full((len(texts), SAMPLES), np.iinfo(np.uint32).max, np.uint32)
    # Equal words with equal counts draw the same, so each is drawn once.
    order = np.lexsort((counts, words))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(counts[order]) != 0)
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    first = order[new]
    table = np.empty((len(first), SAMPLES), np.uint32)
    for i in range(0, len(first), TOGETHER):
        some = first[i : i + TOGETHER]
        table[i : i + TOGETHER] = draw_samples(words[some], counts[some])
    for i in range(0, len(owners), TOGETHER):
        own = owners[i : i + TOGETHER]
        starts = np.flatnonzero(np.r_[True, np.diff(own) != 0])
        least = np.minimum.reduceat(table[kind[i : i + TOGETHER]], starts, axis=0)
        best[own[starts]] = np.minimum(best[own[starts]], least)
    return (best & np.uint32(0xFF)).astype(np.uint8)


def _row_slices(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in pieces whose texts in ``columns`` have a bounded size."""
    sizes = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the text columns named by the keys of ``columns`` replaced by fingerprints.

    The values name the new columns, which hold hexadecimal digits. Words are
    runs of anything but white space, with A-Z lower-cased. A null text is
    empty; texts without words are all alike. Equal texts have equal
    fingerprints, wherever they are.
    """
    kept = [c for c in docs.columns if c not in columns]
    clash = sorted(set(kept) & set(columns.values()))
    if clash:
        raise ValueError(f"columns {clash} exist already")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _row_slices(whole, list(columns))):
            # Row by row, so that texts of one row, which tend to share words, are counted together.
            by_row = np.arange(len(columns) * batch.num_rows).reshape(len(columns), -1).T.ravel()
            texts = pa.concat_arrays([pc.fill_null(batch[c], "") for c in columns])
            coded = pc.dictionary_encode(texts.take(pa.array(by_row)))
            digits = pa.array([row.tobytes().hex() for row in fingerprints(coded.dictionary)], pa.string())
            found = digits.take(coded.indices)
            new = {
                name: found.take(pa.array(np.arange(i, len(found), len(columns))))
                for i, name in enumerate(columns.values())
            }
            yield pa.record_batch({**{c: batch[c] for c in kept}, **new})

    schema = StructType([f for f in docs.schema if f.name in kept])
    for name in columns.values():
        schema = schema.add(name, "string")
    return docs.select(*kept, *columns).mapInArrow(each, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated similarity, from 0 to 1, of the texts behind two fingerprint columns.

    The share of equal samples, less what bytes have in common by chance.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    places = F.sequence(F.lit(1), F.lit(2 * SAMPLES - 1), F.lit(2))
    equal = F.size(F.filter(places, lambda i: F.substr(a, i, F.lit(2)) == F.substr(b, i, F.lit(2))))
    return F.greatest(F.lit(0.0), (equal / SAMPLES - 1 / 256) / (1 - 1 / 256))
