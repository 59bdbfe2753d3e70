"""Amount distributions and estimates: exact and approximate percentiles,
approximate distinct customers and heavy customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.quantiles import exact_percentiles
from payscope.plans.sqltext import DISTINCT_FACTS
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.sources.tables import enrich

SUCCESS = SUCCESS_STATUS_ID


def _successful_amounts(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS) & F.col("charged_amount").isNotNull()
    ).distinct()
    return enrich(rows, scenario)


def median_amount_by_subcategory(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (values that occur) of successful amounts."""
    rows = _successful_amounts(stacked, scenario)
    return exact_percentiles(
        rows,
        ["sub_category"],
        "charged_amount",
        {"median_amount": (1, 2), "p90_amount": (9, 10)},
        count_col="transactions",
    )


MEDIAN_AMOUNT_BY_SUBCATEGORY_SQL = f"""
SELECT s.sub_category, count(*) AS transactions,
       CAST(quantile_disc(f.charged_amount, 0.5) AS BIGINT) AS median_amount,
       CAST(quantile_disc(f.charged_amount, 0.9) AS BIGINT) AS p90_amount
FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND f.charged_amount IS NOT NULL
GROUP BY s.sub_category
"""


def approx_amount_quantiles(
    stacked: DataFrame, scenario: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles per sub-category (rank error ~1/accuracy)."""
    rows = _successful_amounts(stacked, scenario)
    out = rows.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("charged_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "sub_category",
        "transactions",
        F.col("_q")[0].cast("long").alias("p50_amount"),
        F.col("_q")[1].cast("long").alias("p90_amount"),
        F.col("_q")[2].cast("long").alias("p99_amount"),
    )


def approx_monthly_active_customers(stacked: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct successful customers per month.

    Sketches merge map-side, so the estimate does not depend on partitioning
    and no customer ids are shuffled; duplicates cannot change the estimate.
    """
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & F.col("transaction_time").isNotNull()
    )
    return rows.groupBy(
        F.year("transaction_time").alias("year"), F.month("transaction_time").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def approx_heavy_customers(stacked: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customers holding at least ``threshold`` of the successful distinct rows.

    Counts per customer combine map-side (a hot customer is one partial row per
    task); the share is computed against one scalar total. The reported share
    is exact, which is within any stated estimation error.
    """
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull()
    ).distinct()
    per = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_k"))
    total = per.agg(F.sum("_k")).scalar()
    share = F.col("_k").cast("double") / total.cast("double")
    return per.select("customer_id", share.alias("est_share")).filter(
        F.col("est_share") >= threshold
    )
