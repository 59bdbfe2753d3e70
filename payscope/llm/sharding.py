"""Sharding: split a corpus into a fixed number of shards of nearly equal bytes.

Records are ranged by a key that keeps equal texts together. Range boundaries
come from a sample in which a record's chance grows with its size, so ranges
hold similar bytes, not similar counts. A range that is still too full, because
one text fills it, is subdivided. Exact range totals then give every record its
place in the whole order, and shards are cut from that order. All steps are
DataFrame operations.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import broadcast_if_small, range_index, read_table, saved
from payscope.session import shuffle_partitions

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 32
#: A range is subdivided when it holds more than this multiple of its fair share.
OVERFULL = 2


def _splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """Range boundaries that cut the bytes into about equal parts.

    About ``SAMPLES_PER_RANGE`` keys a range reach the driver, whatever the
    input's size. A record's draw depends on the record alone, so repeated
    tasks draw the same.
    """
    share = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.shiftrightunsigned(F.xxhash64("text_key", "tie", F.lit("draw")), 1) / 2.0**63
    drawn = keys.where(draw < share).select("text_key", F.greatest(share, F.lit(1.0)).alias("w"))
    sample = sorted(drawn.collect())
    weights = list(accumulate(row["w"] for row in sample))
    step = weights[-1] / ranges if sample else 1
    cuts = {
        row["text_key"]
        for row, before, after in zip(sample, [0.0, *weights], weights)
        if int(before / step) != int(after / step)
    }
    return sorted(cuts)


def shard_plan(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per row of ``docs`` with its shard and its slot there.

    size: UTF-8 bytes of the text plus 1 (null: no bytes); shards differ in
    their sizes by about one record. Equal texts lie next to each other, so a
    group is spread only where it is too large or crosses a shard's edge.
    Slots count from 0 without gaps. An empty input gives no rows.
    """
    spark = docs.sparkSession
    keys = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.xxhash64("text").alias("text_key"),
            F.xxhash64("doc_id").alias("tie"),
        ),
        "shard-keys",
    )
    total = keys.agg(F.sum("size")).first()[0] or 1
    ranges = RANGES_PER_PARTITION * shuffle_partitions(spark)
    ranged = keys.withColumn(
        "range", range_index(F.col("text_key"), _splitters(keys, total, ranges))
    )
    limit = OVERFULL * total / ranges
    parts = ranged.groupBy("range").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("size") / F.lit(limit))).alias("parts")
    )
    divided = ranged.join(broadcast_if_small(saved(parts, "range-parts")), "range").withColumn(
        "part", F.pmod("tie", "parts")
    )
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        divided.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    within = Window.partitionBy("range", "part").orderBy("text_key", "tie", "doc_id")
    so_far = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("bytes_before") + so_far - F.col("size") / 2
    placed = saved(
        divided.join(broadcast_if_small(saved(totals, "range-totals")), ["range", "part"]).select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(within)).alias("place"),
        ),
        "shard-places",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes.

    ``law`` names what the shards balance; ``grown_shard`` is null because
    another shard count cuts the whole order anew.
    """
    return shard_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
