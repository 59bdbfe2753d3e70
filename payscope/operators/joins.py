"""Joins of many rows with one row per key, where one key may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
WAYS = 16


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, ways: int = WAYS) -> DataFrame:
    """Inner join on ``key`` that deals each key's rows over ``ways`` tasks.

    ``per_key`` holds one row per key, typically an aggregate of ``rows``. Spark
    splits a skewed join only between two plain shuffles, not next to an
    aggregate, so ``per_key`` is repeated once for every way instead.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(*rows.columns), F.lit(ways)).cast("int"))
    repeated = per_key.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return dealt.join(repeated, [key, "_way"]).drop("_way")
