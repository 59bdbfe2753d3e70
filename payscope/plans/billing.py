"""Who pays a bill every month, and who has stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.calendar import month_index
from payscope.plans.sqltext import DISTINCT_FACTS
from payscope.schemas import FACT_COLUMNS, SUCCESS_STATUS_ID


def bill_payment_streaks(facts: DataFrame, scenario: DataFrame, category: str = "Billing") -> DataFrame:
    """Unbroken runs of months in which a customer paid for a service of ``category``.

    Runs are found among the months of each customer and service, a table of a
    few rows a customer. Payments are joined to them by month, which spreads a
    busy customer.
    """
    services = scenario.where(
        (F.col("transaction_type") == "Payment") & (F.col("category") == category)
    ).select("scenario_id", "sub_category")
    paid = (
        facts.where(
            (F.col("status_id") == SUCCESS_STATUS_ID)
            & F.col("customer_id").isNotNull()
            & F.col("transaction_time").isNotNull()
        )
        .join(services, "scenario_id")
        .dropDuplicates(list(FACT_COLUMNS))
        .withColumn("month", month_index(F.col("transaction_time")))
    )
    by_id = paid.groupBy("customer_id", "sub_category", "month", "transaction_id").agg(
        F.sum("charged_amount").alias("amount")
    )
    earlier = Window.partitionBy("customer_id", "sub_category").orderBy("month")
    runs = (
        by_id.select("customer_id", "sub_category", "month")
        .distinct()
        .withColumn("run", F.col("month") - F.row_number().over(earlier))
        .select(
            F.col("customer_id").alias("c"), F.col("sub_category").alias("s"), F.col("month").alias("m"), "run"
        )
    )
    same = (
        (F.col("customer_id") == F.col("c"))
        & F.col("sub_category").eqNullSafe(F.col("s"))
        & (F.col("month") == F.col("m"))
    )

    def label(month: F.Column) -> F.Column:
        return F.format_string("%04d%02d", F.floor(month / 12), month % 12 + 1)

    return (
        by_id.join(runs, same)
        .groupBy("customer_id", "sub_category", "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.countDistinct("transaction_id").alias("payments"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "customer_id",
            "sub_category",
            label(F.col("first")).alias("first_month"),
            label(F.col("last")).alias("last_month"),
            (F.col("last") - F.col("first") + 1).cast("int").alias("months"),
            "payments",
            "amount",
        )
    )


BILL_PAYMENT_STREAKS_SQL = f"""
WITH paid AS (
  SELECT f.*, s.sub_category, CAST(date_trunc('month', f.transaction_time) AS DATE) AS month
  FROM {DISTINCT_FACTS} f JOIN dim_scenario s USING (scenario_id)
  WHERE f.status_id = 1 AND s.transaction_type = 'Payment' AND s.category = 'Billing'
    AND f.customer_id IS NOT NULL AND f.transaction_time IS NOT NULL),
runs AS (
  SELECT *, month - to_months(CAST(dense_rank() OVER (PARTITION BY customer_id, sub_category ORDER BY month) AS INTEGER)) AS run
  FROM paid)
SELECT customer_id, sub_category, strftime(min(month), '%Y%m') AS first_month, strftime(max(month), '%Y%m') AS last_month,
       CAST(count(DISTINCT month) AS INTEGER) AS months, count(DISTINCT transaction_id) AS payments,
       CAST(sum(charged_amount) AS BIGINT) AS amount
FROM runs GROUP BY customer_id, sub_category, run
"""
