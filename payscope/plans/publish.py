"""Publish the seven core analyses: run each on the given tables and write it
to its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.plans import retention, rfm, spend, trends
from payscope.sources.tables import PaymentTables


def core_analyses(t: PaymentTables) -> dict[str, DataFrame]:
    """The seven analyses with their default parameters, as lazy DataFrames."""
    return {
        "top_percent_failed_payments": spend.top_percent_failed_payments(t.fact(2019), t.scenario, t.status),
        "top_customers_by_spend": spend.top_customers_by_spend(t.fact(2020), t.scenario, t.status),
        "customers_vs_average": spend.customers_vs_average(t.fact(2020), t.scenario, t.status),
        "monthly_category_trend": trends.monthly_category_trend(t.stacked(), t.scenario),
        "subcategory_trend_pivot": trends.subcategory_trend_pivot(t.stacked(), t.scenario),
        "cohort_retention_matrix": retention.cohort_retention_matrix(t.fact(2019), t.scenario),
        "rfm_segments": rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(t.distinct_rows(rfm.METRICS_CLUSTERING))), t.segment_scores),
    }


def publish_analysis_results(spark: SparkSession, t: PaymentTables, out_dir: str) -> DataFrame:
    """Write each analysis to ``out_dir/<name>`` (Parquet) and list what was written.

    Results keep their row order inside the written files where the analysis
    defines one. Each folder is replaced as a whole on a re-run.
    """
    written = []
    for name, df in core_analyses(t).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path))
    listing = spark.createDataFrame(written, "analysis string, path string")
    counts = None
    for name, path in written:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("analysis"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "analysis", "inner")
