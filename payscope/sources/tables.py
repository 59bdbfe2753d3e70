"""Scans of the yearly fact tables, the dimensions and the segment lookup.

Tables live in one folder as ``<name>.parquet``. Every read uses a declared
schema; a file whose columns or types differ fails loudly instead of being
read with silently NULL columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.schemas import (
    FACT_SCHEMA,
    FACT_YEARS,
    SCENARIO_SCHEMA,
    SEGMENT_SCHEMA,
    STATUS_SCHEMA,
)
from payscope.session import task_count

# Largest dimension (in rows) that is broadcast to every task. Beyond it the
# join falls back to whatever Catalyst picks (sort-merge or AQE conversion).
DIMENSION_BROADCAST_ROWS = 2_000_000

# Rows that one task de-duplicates. It keeps them all in memory, some hundred bytes each.
DISTINCT_ROWS_PER_TASK = 250_000


class SchemaMismatchError(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise unless ``found`` has exactly the declared column names and types."""
    have = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(have, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise SchemaMismatchError(
            f"{where}: stored columns {[(n, t.simpleString()) for n, t in have]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in want]}"
        )


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = True
) -> DataFrame:
    """Read a Parquet table with a declared schema.

    With ``strict`` the stored schema (from file footers only) must match the
    declared one; the footer read then also serves the scan. Column order
    follows the declared schema.
    """
    if strict:
        found = spark.read.parquet(path)
        check_schema(found.schema, schema, path)
        return found.select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; bigger inputs stay unhinted."""
    return F.broadcast(df) if df.count() <= max_rows else df


class PaymentTables:
    """The payment tables of one folder: yearly facts, dimensions and lookup."""

    def __init__(self, spark: SparkSession, data_dir: str, years=FACT_YEARS):
        self.spark = spark
        self.data_dir = data_dir
        self.years = tuple(years)
        self._facts: dict[int, DataFrame] = {}

    def fact(self, year: int) -> DataFrame:
        """One delivery year's transactions, exactly as delivered."""
        if year not in self._facts:
            self._facts[year] = read_table(
                self.spark, table_path(self.data_dir, f"fact_transaction_{year}"), FACT_SCHEMA
            )
        return self._facts[year]

    def facts_by_year(self) -> DataFrame:
        """All yearly tables stacked as delivered, with ``source_year`` from the table."""
        parts = [
            self.fact(y).withColumn("source_year", F.lit(y).cast("int")) for y in self.years
        ]
        return union_all(parts)

    def stacked(self) -> DataFrame:
        """All yearly tables stacked as delivered; copies stay copies."""
        return union_all([self.fact(y) for y in self.years])

    def distinct_rows(self, cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """All yearly tables stacked with whole-row duplicates removed (NULL equals NULL).

        See ``distinct_clustered`` for ``cluster_by``.
        """
        return distinct_clustered(self.stacked(), cluster_by)

    def _small(self, name: str, schema: T.StructType) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), schema)

    def _dimension(self, name: str) -> DataFrame:
        return broadcast_if_small(self._small(name, _SMALL_TABLES[name]))

    @cached_property
    def scenario(self) -> DataFrame:
        return self._dimension("dim_scenario")

    @cached_property
    def status(self) -> DataFrame:
        return self._dimension("dim_status")

    @cached_property
    def segment_scores(self) -> DataFrame:
        return self._dimension("segment_scores")


_SMALL_TABLES = {
    "dim_scenario": SCENARIO_SCHEMA,
    "dim_status": STATUS_SCHEMA,
    "segment_scores": SEGMENT_SCHEMA,
}


def distinct_clustered(df: DataFrame, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Whole-row distinct whose shuffle is keyed on ``cluster_by`` when given.

    A later aggregation grouping on (a superset of) those columns then reuses
    the distinct's partitioning instead of shuffling every row again. Choose
    near-unique columns (such as customer and transaction id) so a busy
    customer still spreads over many tasks. There are as many partitions as keep
    the rows of each one few, however many rows there are.
    """
    if cluster_by:
        df = df.repartition(task_count(df, DISTINCT_ROWS_PER_TASK), *cluster_by)
    return df.distinct()


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrich(fact: DataFrame, scenario: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Attach scenario (and optionally status) labels with left joins.

    Each fact row yields exactly one row when the dimension keys are unique;
    unmatched or NULL ids get NULL labels.
    """
    out = fact.join(scenario, "scenario_id", "left")
    if status is not None:
        out = out.join(status, "status_id", "left")
    return out


ENRICH_TRANSACTIONS_SQL = """
SELECT f.transaction_id, f.customer_id, f.scenario_id, f.status_id, f.charged_amount, f.transaction_time,
       f.source_year, s.transaction_type, s.category, s.sub_category, st.status_description
FROM (SELECT *, 2019 AS source_year FROM fact_transaction_2019
      UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020) f
LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
LEFT JOIN dim_status st ON f.status_id = st.status_id
"""

UNION_DISTINCT_TRANSACTIONS_SQL = """
SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020
"""
