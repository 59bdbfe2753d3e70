"""Time-range lookups per key that stay balanced when one key is very busy.

A plain ``Window.partitionBy(key).orderBy(time)`` puts every row of a key in
one task, and a sliding range frame re-aggregates its whole frame for every
row. Here each key's timeline is cut into pieces, only running (linear) windows
run per key and piece, and a row that counts in another piece too is copied
there. Results are exact while a hot key is spread over as many tasks as it has
pieces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.session import task_count

_EPOCH = "1970-01-01 00:00:00"
#: Trailing totals cut their width into this many buckets, or the most that divide both.
BUCKETS_PER_WIDTH = 720
#: Rows that one task adds up for trailing totals.
ROWS_PER_TASK = 250_000


def micros_since_epoch(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def _spread_over_chunks(rows: DataFrame, width: int, context_offset: int) -> DataFrame:
    """Each row as a target in its chunk plus a context copy in chunk ``+context_offset``."""
    chunk = F.floor(F.col("_t_us") / F.lit(width)).cast("long")
    copies = F.array(
        F.struct(chunk.alias("c"), F.lit(True).alias("target")),
        F.struct((chunk + context_offset).alias("c"), F.lit(False).alias("target")),
    )
    return rows.withColumn("_copy", F.explode(copies)).select(
        "*", F.col("_copy.c").alias("_chunk"), F.col("_copy.target").alias("_target")
    ).drop("_copy")


def trailing_totals(
    rows: DataFrame,
    key: list[str],
    time_col: str,
    width_us: int,
    value_col: str,
    count_name: str,
    sum_name: str,
    distinct: bool = False,
) -> DataFrame:
    """Count and sum of ``value_col`` over ``(t - width, t]`` per key, peers included.

    With ``distinct``, rows that are equal in every column count once.

    Timelines are cut into buckets that divide the width (hours, for 30 days).
    The total at ``t`` is that of the full buckets before ``t``'s own, back to
    the one that holds ``t - width``, plus a running total inside the bucket:
    rows enter it at their own time and leave it again one width later. A busy
    key is thus spread over as many groups as a width has buckets. Rows are dealt by
    their bucket's place within the width, which is the same one width later, so
    that they are shuffled once.
    """
    bucket_us = width_us // math.gcd(width_us, BUCKETS_PER_WIDTH)
    at, width, parts = F.col("_at"), F.lit(width_us), task_count(rows, ROWS_PER_TASK)
    place = F.floor(F.pmod(micros_since_epoch(F.col(time_col)), width) / bucket_us).cast("int")
    dealt = rows.withColumn("_place", place).repartition(parts, *key, "_place")
    timed = (
        (dealt.distinct() if distinct else dealt)
        .withColumns(
            {"_at": micros_since_epoch(F.col(time_col)), "_w": F.lit(1).cast("long"), "_v": F.col(value_col).cast("long")}
        )
        .withColumn("_bucket", at - F.pmod(at, F.lit(bucket_us)))
    )
    moves = F.array(
        F.struct(F.lit(0).cast("long").alias("by"), F.lit(1).alias("sign")),
        F.struct(width.cast("long").alias("by"), F.lit(-1).alias("sign")),
    )
    moved = timed.withColumn("_move", F.explode(moves)).select(
        *rows.columns,
        "_place",
        *[(F.col(c) + F.col("_move.by")).alias(c) for c in ("_at", "_bucket")],
        *[(F.col(c) * F.col("_move.sign")).alias(c) for c in ("_w", "_v")],
        (F.col("_move.sign") > 0).alias("_target"),
    )
    # One row per key and bucket: a short window even for the busiest key.
    before = Window.partitionBy(*key).orderBy("_bucket").rangeBetween(-width_us, -bucket_us)
    full = timed.groupBy(*key, "_place", "_bucket").agg(F.sum("_w").alias("_w"), F.sum("_v").alias("_v"))
    opening = full.select(
        *key,
        "_place",
        "_bucket",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_w", "_v")],
    ).repartition(parts, *key, "_place").withColumns({"_at": F.col("_bucket"), "_target": F.lit(False)})
    upto = Window.partitionBy(*key, "_place", "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    totals = moved.unionByName(opening, allowMissingColumns=True).withColumns(
        {count_name: F.sum("_w").over(upto), sum_name: F.sum("_v").over(upto)}
    )
    return totals.filter("_target").select(*rows.columns, count_name, sum_name)


def next_flagged_time(
    rows: DataFrame,
    key: list[str],
    time_col: str,
    flag: Column,
    horizon_us: int,
    result_name: str,
) -> DataFrame:
    """Per row, the earliest microsecond time of a flagged row of the same key strictly later.

    Only matches within ``horizon_us`` are needed, so timelines are cut into
    chunks of that width with the next chunk as context, and a running minimum
    over the later rows (a reverse-ordered running window, linear per task)
    finds the time. Rows with no flagged successor get NULL. The returned
    microsecond column ``_t_us`` holds the row's own time.
    """
    t = rows.withColumn("_t_us", micros_since_epoch(F.col(time_col))).withColumn("_flag", flag)
    spread = _spread_over_chunks(t, max(horizon_us, 1), -1)
    later = Window.partitionBy(*key, "_chunk").orderBy(F.col("_t_us").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    found = spread.withColumn(
        result_name, F.min(F.when(F.col("_flag"), F.col("_t_us"))).over(later)
    ).filter(F.col("_target"))
    return found.drop("_chunk", "_target", "_flag")
