"""Ingestion: one transactions table partitioned by delivery year, and a
quarantine split for rows that lack values every analysis needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.schemas import FACT_SCHEMA
from payscope.sources.tables import enrich

# Columns every analysis needs, in sorted order (the order reasons are listed in).
REQUIRED_COLUMNS = ("customer_id", "status_id", "transaction_id", "transaction_time")


def _replace_years(df: DataFrame, path: str, years: Sequence[int]) -> None:
    """Write ``df`` partitioned by ``source_year``, replacing each of ``years``.

    A year without rows is replaced too, so nothing of an earlier delivery stays
    behind. Each write reads only its own year's table.
    """
    for year in years:
        rows = df.filter(F.col("source_year") == year).drop("source_year")
        rows.write.mode("overwrite").parquet(f"{path}/source_year={year}")


def _years(facts_by_year: DataFrame) -> list[int]:
    return sorted(r["source_year"] for r in facts_by_year.select("source_year").distinct().collect())


def load_transactions(facts_by_year: DataFrame, path: str, years: Sequence[int] | None = None) -> None:
    """Write every delivered row once, unchanged, partitioned by ``source_year``.

    ``years`` are the delivered years, if some may hold no rows; else those found.
    """
    _replace_years(facts_by_year, path, years or _years(facts_by_year))


INGESTED_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("source_year", T.IntegerType(), True)])
QUARANTINE_SCHEMA = T.StructType(
    INGESTED_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()), True)]
)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the ingested table back with the declared columns and ``source_year``."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).select(*INGESTED_SCHEMA.fieldNames())


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined rows back with their reasons."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_SCHEMA.fieldNames())


def with_quarantine_reasons(facts_by_year: DataFrame) -> DataFrame:
    """Add ``reasons``: the required columns that are NULL on the row, sorted."""
    reasons = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    )
    return facts_by_year.withColumn("reasons", reasons)


def quarantine_split(facts_by_year: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons); together they are every input row."""
    tagged = with_quarantine_reasons(facts_by_year)
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return clean, bad


def write_quarantine(
    facts_by_year: DataFrame, clean_path: str, quarantine_path: str, years: Sequence[int] | None = None
) -> None:
    """Write clean rows partitioned by year and quarantined rows (with reasons) apart.

    ``years`` is as for ``load_transactions``.
    """
    clean, bad = quarantine_split(facts_by_year)
    years = years or _years(facts_by_year)
    _replace_years(clean, clean_path, years)
    _replace_years(bad, quarantine_path, years)


LOAD_TRANSACTIONS_SQL = """
SELECT *, 2019 AS source_year FROM fact_transaction_2019
UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020
"""

QUARANTINE_INVALID_TRANSACTIONS_SQL = """
WITH f AS (SELECT *, 2019 AS source_year FROM fact_transaction_2019
           UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020),
r AS (SELECT *, list_filter([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                             CASE WHEN status_id IS NULL THEN 'status_id' END,
                             CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                             CASE WHEN transaction_time IS NULL THEN 'transaction_time' END], lambda x: x IS NOT NULL) AS reasons
      FROM f)
SELECT * FROM r WHERE len(reasons) > 0
"""


def trusted_transactions(clean: DataFrame, scenario: DataFrame, status: DataFrame) -> DataFrame:
    """One labelled row per transaction_id: the version with the latest time.

    Ties take the largest status, amount, customer and scenario in turn, so the
    order of rows and repeated deliveries don't matter.
    """
    order = ("transaction_time", "status_id", "charged_amount", "customer_id", "scenario_id")
    latest = clean.groupBy("transaction_id").agg(F.max(F.struct(*order)).alias("latest"))
    labelled = enrich(latest.select("transaction_id", "latest.*"), scenario, status)
    return labelled.select(*FACT_SCHEMA.fieldNames(), *scenario.columns[1:], *status.columns[1:])


def build_trusted_transactions(
    facts_by_year: DataFrame, scenario: DataFrame, status: DataFrame, path: str
) -> DataFrame:
    """Write ``path``/trusted and ``path``/quarantined, replacing an earlier run's, and read the first."""
    clean, unusable = quarantine_split(facts_by_year)
    unusable.write.mode("overwrite").parquet(f"{path}/quarantined")
    trusted = trusted_transactions(clean, scenario, status)
    trusted.write.mode("overwrite").parquet(f"{path}/trusted")
    return facts_by_year.sparkSession.read.schema(trusted.schema).parquet(f"{path}/trusted")


BUILD_TRUSTED_TRANSACTIONS_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020),
v AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_time DESC, status_id DESC,
        charged_amount DESC NULLS LAST, customer_id DESC, scenario_id DESC NULLS LAST) AS version
      FROM f WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
        AND status_id IS NOT NULL AND transaction_time IS NOT NULL)
SELECT v.transaction_id, v.customer_id, v.scenario_id, v.status_id, v.charged_amount, v.transaction_time,
       s.transaction_type, s.category, s.sub_category, t.status_description
FROM v LEFT JOIN dim_scenario s USING (scenario_id) LEFT JOIN dim_status t USING (status_id) WHERE version = 1
"""
