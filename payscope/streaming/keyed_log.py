"""A keyed result table written as an append-only log of micro-batch updates.

Each micro-batch writes the rows it changed into its own ``batch_id=<n>``
folder, replacing that folder if the batch is replayed after a restart, so a
replay never double-counts. Reading takes, per key, the row of the highest
batch id; ``snapshot`` writes that current view as a plain table elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_update(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows, idempotently for that batch id."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_current(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest row per key (NULL keys form their own group)."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def snapshot(spark: SparkSession, path: str, keys: list[str], values: list[str], out_path: str) -> None:
    """Write the current view as a plain table clustered by its keys (e.g. for consumers)."""
    current = read_current(spark, path, keys, values)
    current.repartition(*keys).write.mode("overwrite").parquet(out_path)
