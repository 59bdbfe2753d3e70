"""Time-series analyses: monthly trends, pivots, daily and hourly profiles,
failure rates and year-over-year comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.calendar import inside_years, year_month_label
from payscope.functions.decimals import rounded_ratio
from payscope.plans.sqltext import DISTINCT_FACTS, ratio_sql
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.sources.tables import enrich

SUCCESS = SUCCESS_STATUS_ID
PIVOT_SUB_CATEGORIES = ("Electricity", "Internet", "Water")


def _year_month():
    return [
        F.year("transaction_time").alias("year"),
        F.month("transaction_time").alias("month"),
    ]


def category_rows(
    stacked: DataFrame, scenario: DataFrame, category: str = "Billing", labels: bool = False
) -> DataFrame:
    """Distinct successful rows of one category, optionally with scenario labels.

    Status and scenario are part of the row, so both filters are applied before
    the whole-row distinct: only rows that can count are shuffled. Scenario ids
    are unique in the dimension, so the semi-join keeps exactly the rows a
    left join plus a category filter would.
    """
    ids = scenario.filter(F.col("category") == category).select("scenario_id")
    kept = stacked.filter(F.col("status_id") == SUCCESS).join(ids, "scenario_id", "left_semi")
    distinct = kept.select(*stacked.columns).distinct()
    return enrich(distinct, scenario) if labels else distinct


def monthly_category_trend(stacked: DataFrame, scenario: DataFrame, category: str = "Billing") -> DataFrame:
    """Successful transactions of one category per calendar month."""
    rows = category_rows(stacked, scenario, category)
    out = rows.groupBy(*_year_month()).agg(
        year_month_label(F.min("transaction_time")).alias("time_calendar"),
        F.count("transaction_id").alias("number_trans"),
    )
    return out.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


MONTHLY_CATEGORY_TREND_SQL = f"""
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
       CAST(month(f.transaction_time) AS INTEGER) AS month,
       strftime(min(f.transaction_time), '%Y%m') AS time_calendar,
       count(f.transaction_id) AS number_trans
FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def _pivot_by_sub_category(rows: DataFrame, value, values) -> DataFrame:
    out = rows.groupBy(*_year_month()).pivot("sub_category", list(values)).agg(F.sum(value))
    return out.select(
        "year", "month", *[F.col(f"`{v}`").alias(v.lower()) for v in values]
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def subcategory_trend_pivot(
    stacked: DataFrame, scenario: DataFrame, category: str = "Billing", values=PIVOT_SUB_CATEGORIES
) -> DataFrame:
    """Monthly successful counts of one category, one column per listed sub-category.

    A cell is NULL when the month has no row of that sub-category; months with
    only other sub-categories still appear.
    """
    rows = category_rows(stacked, scenario, category, labels=True)
    counted = F.when(F.col("transaction_id").isNotNull(), 1).otherwise(0).cast("long")
    return _pivot_by_sub_category(rows, counted, values)


SUBCATEGORY_TREND_PIVOT_SQL = f"""
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
       CAST(month(f.transaction_time) AS INTEGER) AS month,
       CAST(sum(CASE WHEN s.sub_category = 'Electricity' THEN (f.transaction_id IS NOT NULL)::INT END) AS BIGINT) AS electricity,
       CAST(sum(CASE WHEN s.sub_category = 'Internet' THEN (f.transaction_id IS NOT NULL)::INT END) AS BIGINT) AS internet,
       CAST(sum(CASE WHEN s.sub_category = 'Water' THEN (f.transaction_id IS NOT NULL)::INT END) AS BIGINT) AS water
FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def subcategory_amount_pivot(
    stacked: DataFrame, scenario: DataFrame, category: str = "Billing", values=PIVOT_SUB_CATEGORIES
) -> DataFrame:
    """Monthly successful spend of one category, one column per listed sub-category."""
    rows = category_rows(stacked, scenario, category, labels=True)
    return _pivot_by_sub_category(rows, F.col("charged_amount"), values)


SUBCATEGORY_AMOUNT_PIVOT_SQL = f"""
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
       CAST(month(f.transaction_time) AS INTEGER) AS month,
       CAST(sum(CASE WHEN s.sub_category = 'Electricity' THEN f.charged_amount END) AS BIGINT) AS electricity,
       CAST(sum(CASE WHEN s.sub_category = 'Internet' THEN f.charged_amount END) AS BIGINT) AS internet,
       CAST(sum(CASE WHEN s.sub_category = 'Water' THEN f.charged_amount END) AS BIGINT) AS water
FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2
"""


def monthly_active_customers(stacked: DataFrame) -> DataFrame:
    """Distinct successful customers and transaction ids per calendar month.

    Whole-row duplicates cannot change distinct counts, so no row-level
    de-duplication shuffle is needed.
    """
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & F.col("transaction_time").isNotNull()
    )
    return rows.groupBy(*_year_month()).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.countDistinct("transaction_id").alias("transactions"),
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT transaction_id) AS transactions
FROM {DISTINCT_FACTS} f
WHERE status_id = 1 AND customer_id IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY 1, 2
"""


def new_vs_returning_customers(stacked: DataFrame) -> DataFrame:
    """Per month, customers active for the first time versus seen in an earlier month."""
    pairs = (
        stacked.filter(
            (F.col("status_id") == SUCCESS)
            & F.col("customer_id").isNotNull()
            & F.col("transaction_time").isNotNull()
        )
        .select("customer_id", *_year_month())
        .distinct()
    )
    # At most one row per customer and month, so this window stays small per customer.
    ym = F.col("year") * 12 + F.col("month")
    first = F.min(ym).over(Window.partitionBy("customer_id"))
    tagged = pairs.withColumn("_new", ym == first)
    return tagged.groupBy("year", "month").agg(
        F.sum(F.col("_new").cast("long")).alias("new_customers"),
        F.sum((~F.col("_new")).cast("long")).alias("returning_customers"),
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT customer_id, CAST(year(transaction_time) AS INTEGER) AS year,
         CAST(month(transaction_time) AS INTEGER) AS month
  FROM {DISTINCT_FACTS} f
  WHERE status_id = 1 AND customer_id IS NOT NULL AND transaction_time IS NOT NULL
), tagged AS (
  SELECT *, year * 12 + month = min(year * 12 + month) OVER (PARTITION BY customer_id) AS is_new
  FROM pairs
)
SELECT year, month, CAST(sum(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(sum(CASE WHEN is_new THEN 0 ELSE 1 END) AS BIGINT) AS returning_customers
FROM tagged GROUP BY year, month
"""


def daily_transaction_counts(stacked: DataFrame) -> DataFrame:
    """Daily transactions, successes, successful spend and distinct customers."""
    rows = stacked.distinct().filter(F.col("transaction_time").isNotNull())
    ok = F.col("status_id") == SUCCESS
    return rows.groupBy(F.to_date("transaction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(ok, 1)).alias("successful"),
        F.sum(F.when(ok, F.col("charged_amount"))).alias("success_amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


DAILY_TRANSACTION_COUNTS_SQL = f"""
SELECT CAST(transaction_time AS DATE) AS day, count(*) AS transactions,
       count(CASE WHEN status_id = 1 THEN 1 END) AS successful,
       CAST(sum(CASE WHEN status_id = 1 THEN charged_amount END) AS BIGINT) AS success_amount,
       count(DISTINCT customer_id) AS customers
FROM {DISTINCT_FACTS} f WHERE transaction_time IS NOT NULL
GROUP BY 1
"""


def hourly_activity_profile(stacked: DataFrame) -> DataFrame:
    """Transactions and success rate by weekday (1 Monday .. 7 Sunday) and hour."""
    rows = stacked.distinct().filter(F.col("transaction_time").isNotNull())
    out = rows.groupBy(
        (F.weekday("transaction_time") + 1).alias("weekday"),
        F.hour("transaction_time").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("status_id") == SUCCESS, 1)).alias("successful"),
    )
    return out.withColumn(
        "success_rate", rounded_ratio(F.col("successful"), F.col("transactions"), 4, 10)
    )


HOURLY_ACTIVITY_PROFILE_SQL = f"""
WITH g AS (
  SELECT CAST(isodow(transaction_time) AS INTEGER) AS weekday, CAST(hour(transaction_time) AS INTEGER) AS hour,
         count(*) AS transactions, count(CASE WHEN status_id = 1 THEN 1 END) AS successful
  FROM {DISTINCT_FACTS} f WHERE transaction_time IS NOT NULL GROUP BY 1, 2
)
SELECT weekday, hour, transactions, successful,
       {ratio_sql('successful', 'transactions', 4, 10)} AS success_rate
FROM g
"""


def monthly_category_summary(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Monthly counts, successes, successful spend and customers by type and category."""
    rows = enrich(stacked.filter(F.col("transaction_time").isNotNull()).distinct(), scenario)
    ok = F.col("status_id") == SUCCESS
    return rows.groupBy(*_year_month(), "transaction_type", "category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(ok, 1)).alias("successful"),
        F.sum(F.when(ok, F.col("charged_amount"))).alias("success_amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


MONTHLY_CATEGORY_SUMMARY_SQL = f"""
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
       s.transaction_type, s.category, count(*) AS transactions,
       count(CASE WHEN f.status_id = 1 THEN 1 END) AS successful,
       CAST(sum(CASE WHEN f.status_id = 1 THEN f.charged_amount END) AS BIGINT) AS success_amount,
       count(DISTINCT f.customer_id) AS customers
FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.transaction_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def monthly_failure_rate(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Monthly share of Payment attempts that did not succeed."""
    ids = scenario.filter(F.col("transaction_type") == "Payment").select("scenario_id")
    rows = (
        stacked.filter(F.col("status_id").isNotNull() & F.col("transaction_time").isNotNull())
        .join(ids, "scenario_id", "left_semi")
        .select(*stacked.columns)
        .distinct()
    )
    out = rows.groupBy(*_year_month()).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status_id") != SUCCESS, 1)).alias("failed"),
    )
    return out.withColumn("failure_rate", rounded_ratio(F.col("failed"), F.col("attempts"), 4, 10))


MONTHLY_FAILURE_RATE_SQL = f"""
WITH g AS (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
         count(*) AS attempts, count(CASE WHEN f.status_id <> 1 THEN 1 END) AS failed
  FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE s.transaction_type = 'Payment' AND f.status_id IS NOT NULL AND f.transaction_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT year, month, attempts, failed, {ratio_sql('failed', 'attempts', 4, 10)} AS failure_rate FROM g
"""


def failure_rate_by_scenario(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Per scenario: attempts, failures, failure share and failed amount.

    Aggregates first, then attaches labels to the small per-scenario result.
    """
    rows = stacked.filter(F.col("status_id").isNotNull()).distinct()
    failed = F.col("status_id") != SUCCESS
    per = rows.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.sum(F.when(failed, F.col("charged_amount"))).alias("failed_amount"),
    )
    out = per.join(scenario, "scenario_id", "left")
    return out.select(
        "scenario_id",
        "transaction_type",
        "category",
        "sub_category",
        "attempts",
        "failed",
        rounded_ratio(F.col("failed"), F.col("attempts"), 4, 10).alias("failure_rate"),
        "failed_amount",
    )


FAILURE_RATE_BY_SCENARIO_SQL = f"""
WITH g AS (
  SELECT scenario_id, count(*) AS attempts, count(CASE WHEN status_id <> 1 THEN 1 END) AS failed,
         CAST(sum(CASE WHEN status_id <> 1 THEN charged_amount END) AS BIGINT) AS failed_amount
  FROM {DISTINCT_FACTS} f WHERE status_id IS NOT NULL GROUP BY scenario_id
)
SELECT g.scenario_id, s.transaction_type, s.category, s.sub_category, g.attempts, g.failed,
       {ratio_sql('g.failed', 'g.attempts', 4, 10)} AS failure_rate, g.failed_amount
FROM g LEFT JOIN dim_scenario s ON g.scenario_id = s.scenario_id
"""


def year_over_year_monthly(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Successful transactions per category and month in 2019 and 2020, with relative change."""
    rows = enrich(
        stacked.filter(
            (F.col("status_id") == SUCCESS) & inside_years(F.col("transaction_time"), 2019, 2020)
        ),
        scenario,
    )
    monthly = rows.groupBy("category", *_year_month()).agg(
        F.countDistinct("transaction_id").alias("transactions")
    )
    out = monthly.groupBy("category", "month").agg(
        *[
            F.sum(F.when(F.col("year") == y, F.col("transactions")).otherwise(0)).alias(f"count_{y}")
            for y in (2019, 2020)
        ]
    )
    return out.withColumn(
        "change",
        rounded_ratio(F.col("count_2020") - F.col("count_2019"), F.col("count_2019"), 4, 12),
    )


YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH g AS (
  SELECT s.category, CAST(month(f.transaction_time) AS INTEGER) AS month,
         count(DISTINCT CASE WHEN year(f.transaction_time) = 2019 THEN f.transaction_id END) AS count_2019,
         count(DISTINCT CASE WHEN year(f.transaction_time) = 2020 THEN f.transaction_id END) AS count_2020
  FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND year(f.transaction_time) IN (2019, 2020)
  GROUP BY 1, 2
)
SELECT category, month, count_2019, count_2020,
       {ratio_sql('count_2020 - count_2019', 'count_2019', 4, 12)} AS change
FROM g
"""


def cumulative_monthly_spend(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Monthly successful spend per category with its running total within the year."""
    rows = enrich(
        stacked.filter(
            (F.col("status_id") == SUCCESS) & inside_years(F.col("transaction_time"), 2019, 2020)
        ).distinct(),
        scenario,
    )
    monthly = rows.groupBy("category", *_year_month()).agg(
        F.sum("charged_amount").alias("month_amount")
    )
    # At most 12 rows per category and year after aggregation.
    running = Window.partitionBy("category", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.withColumn("cumulative_amount", F.sum("month_amount").over(running))


CUMULATIVE_MONTHLY_SPEND_SQL = f"""
WITH m AS (
  SELECT s.category, CAST(year(f.transaction_time) AS INTEGER) AS year,
         CAST(month(f.transaction_time) AS INTEGER) AS month,
         CAST(sum(f.charged_amount) AS BIGINT) AS month_amount
  FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND year(f.transaction_time) IN (2019, 2020)
  GROUP BY 1, 2, 3
)
SELECT category, year, month, month_amount,
       CAST(sum(month_amount) OVER (PARTITION BY category, year ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_amount
FROM m
"""
