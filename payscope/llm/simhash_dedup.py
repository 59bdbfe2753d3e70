"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums up a document's word shingles in 64 bits; near copies differ
in few of them. To find all pairs within ``max_bits`` without comparing all
pairs, each fingerprint is cut into two segments: within a pair, one segment
differs in at most half of the bits allowed. So every fingerprint enumerates
the small Hamming ball around each of its segments, fetches the fingerprints
that hold one of those values there, and checks the complete distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscope.llm.common import connected_components, read_table, saved

SEED = 42
SEGMENT_BITS = 32
#: Shingles whose bits are counted at once, so that a very long text needs no more memory.
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*runs)), np.uint64
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        octets = hashes[i : i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Every row of ``docs`` with the fingerprint of its whole text in place of the text."""
    kept = docs.drop("text").columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch(
                {**{c: batch[c] for c in kept}, "fingerprint": pa.array(found, pa.int64())}
            )

    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL("fingerprint bigint")])
    return docs.mapInArrow(each, schema)


def _flips(width: int, most: int) -> list[int]:
    """Masks of at most ``most`` bits among the lowest ``width``."""
    return [
        reduce(lambda mask, bit: mask | 1 << bit, bits, 0)
        for n in range(most + 1)
        for bits in combinations(range(width), n)
    ]


def _with_ball(df: DataFrame, column: str, width: int, radius: int) -> DataFrame:
    """One row for each value within ``radius`` bits of ``column``, which it replaces."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _flips(width, radius)]
    table = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    return df.withColumn("mask", F.explode(table)).select(
        *(c for c in df.columns if c != column), F.expr(f"{column} ^ mask").alias(column)
    )


def _dense_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between fingerprints that have a value half of ``max_bits`` from both.

    Only so many different fingerprints lie around one value. Linking each of
    them to the smallest joins a dense group of near copies without writing
    out its pairs.
    """
    around = _with_ball(nodes.select("node", "fingerprint"), "fingerprint", 64, max_bits // 2)
    least = F.min("node").over(Window.partitionBy("fingerprint"))
    return around.select(F.col("node").alias("a"), least.alias("b")).where("a <> b").distinct()


def _segment_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between groups that hold fingerprints within ``max_bits``.

    Lookups skip every table entry that holds only the group of the one who
    asks, so a large group costs no comparisons within itself. The balls are far
    larger than the table that they are made from, by whose size Spark would
    choose to broadcast them, so their joins ask for a merge.
    """
    low = f"fingerprint & {(1 << SEGMENT_BITS) - 1}"
    high = f"shiftrightunsigned(fingerprint, {SEGMENT_BITS})"
    table = saved(
        members.select("group", "fingerprint", F.expr(f"posexplode(array({low}, {high}))"))
        .withColumnsRenamed({"pos": "segment", "col": "value"}),
        "segments",
    )
    held = table.groupBy("segment", "value").agg(
        F.min("group").alias("least"), F.max("group").alias("most")
    )
    asked = saved(
        _with_ball(table, "value", SEGMENT_BITS, max_bits // 2)
        .hint("merge")
        .join(saved(held, "segment-groups"), ["segment", "value"])
        .where("least <> group or most <> group")
        .drop("least", "most"),
        "lookups",
    )
    other = table.withColumnsRenamed({"group": "b", "fingerprint": "found"})
    return (
        asked.hint("merge")
        .join(other, ["segment", "value"])
        .where(f"group < b and bit_count(fingerprint ^ found) <= {int(max_bits)}")
        .select(F.col("group").alias("a"), "b")
        .distinct()
    )


def linked_components(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(fingerprint, component_id) for every fingerprint in ``prints`` (doc_id, fingerprint).

    Fingerprints are linked at ``max_bits`` or fewer differing bits; a component
    is named by its smallest doc_id. Rows without a doc_id belong to components
    but never name one; a component of such rows alone has a null name.
    """
    return _named_components(prints, max_bits).select("fingerprint", "component_id")


def _named_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, component_id): the component's own key, and its smallest doc_id.

    Fingerprints themselves are what is linked, since documents can share a doc_id.
    """
    nodes = saved(
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.col("fingerprint")),
        "fingerprints",
    )
    dense = connected_components(_dense_links(nodes, max_bits))
    members = saved(
        nodes.join(dense, "node", "left").select(
            "fingerprint", "doc_id", F.coalesce("component", "node").alias("group")
        ),
        "groups",
    )
    merged = connected_components(_segment_links(members, max_bits))
    found = saved(
        members.join(merged.withColumnRenamed("node", "group"), "group", "left").select(
            "fingerprint", "doc_id", F.coalesce("component", "group").alias("component")
        ),
        "components",
    )
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return saved(found.drop("doc_id").join(names, "component"), "named-components")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Uses the columns doc_id (bigint) and text; a null or empty text has no
    words and the fingerprint zero, which is linked like any other.
    """
    prints = saved(fingerprints(docs.select("doc_id", "text"), shingle_words), "document-fingerprints")
    return prints.join(linked_components(prints, max_bits), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row of ``docs`` of each group of near copies: the one with the smallest doc_id.

    Texts that share a doc_id, or have none, are told apart by their text. A row
    without a doc_id stays only if its whole group has none.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    prints = saved(
        fingerprints(keyed.select("doc_id", "text_key", "doc.text"), shingle_words), "document-fingerprints"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    kept = (
        prints.join(_named_components(prints, max_bits).select("fingerprint", "component"), "fingerprint")
        .groupBy("component")
        .agg(first.alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    )
    same = keyed["doc_id"].eqNullSafe(F.col("kept_id")) & (keyed["text_key"] == F.col("kept_key"))
    return (
        keyed.join(saved(kept, "kept-documents"), same, "left_semi")
        .dropDuplicates(["doc_id", "text_key"])
        .select("doc.*")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 3 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
