"""Steps that several text operators share: reading, saving between stages, searching, linking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.session import new_work_dir

#: A table of fixed-width rows is broadcast only up to this many rows (about 50 MB).
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so that later jobs neither repeat the work nor
    depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a saved table of fixed-width rows, if its count allows it."""
    return F.broadcast(df) if df.count() <= rows else df


def range_index(key: Column, splits: Sequence[int]) -> Column:
    """How many of the ascending ``splits`` are at most ``key`` (a bigint column).

    All splits travel as one string literal; each row is placed by a binary
    search in steps of falling powers of two.
    """
    if not splits:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, splits))), ",").cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(splits).bit_length()))]

    def step(at: Column, by: Column) -> Column:
        fits = (at + by <= len(splits)) & (F.get(table, at + by - 1) <= key)
        return F.when(fits, at + by).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph of edges (a, b), as (node, component).

    A component is named by its smallest node. Each round hangs every node
    under its smallest neighbour, follows those links twice, and contracts the
    graph to the nodes reached, until no edge is left. All joins are between
    saved tables, so adaptive execution can split the rows of a large component.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b")
    links = saved(both.distinct(), "links")
    labels = None
    while True:
        up = saved(
            links.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents"
        )
        over = up.select(F.col("a").alias("parent"), F.col("parent").alias("top"))
        up = saved(up.join(over, "parent").select("a", "top"), "parents")
        if labels is None:
            labels = up.select(F.col("a").alias("node"), F.col("top").alias("component"))
        else:
            moved = up.select(F.col("a").alias("component"), "top")
            labels = saved(
                labels.join(moved, "component", "left").select(
                    "node", F.coalesce("top", "component").alias("component")
                ),
                "components",
            )
        ends = up.select(F.col("a").alias("b"), F.col("top").alias("top_b"))
        links = saved(
            links.join(up, "a")
            .join(ends, "b")
            .where("top <> top_b")
            .select(F.col("top").alias("a"), F.col("top_b").alias("b"))
            .distinct(),
            "links",
        )
        if links.isEmpty():
            return labels
