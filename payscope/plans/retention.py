"""Cohort retention: cohort tags, active counts, retention rates and matrices.

Cohorts are computed from distinct (customer, month) pairs, at most one row
per customer and month, so the per-customer "first month" window never holds
more than a few rows even for the busiest customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.calendar import inside_year, inside_years, month_index
from payscope.functions.decimals import rounded_ratio
from payscope.operators.joins import spread_join
from payscope.plans.sqltext import DISTINCT_FACTS, ratio_sql
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.sources.tables import enrich

SUCCESS = SUCCESS_STATUS_ID
OFFSETS = 12


def cohort_rows(
    fact: DataFrame, scenario: DataFrame, year: int = 2019, sub_category: str = "Telco Card"
) -> DataFrame:
    """Successful rows of one sub-category inside one calendar year, with the month number."""
    ids = scenario.filter(F.col("sub_category") == sub_category).select("scenario_id")
    rows = fact.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & inside_year(F.col("transaction_time"), year)
    ).join(ids, "scenario_id", "left_semi")
    return rows.withColumn("month", F.month("transaction_time"))


def _first_months(rows: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Distinct (keys, period) pairs tagged with each key's first period."""
    pairs = rows.select(*keys, period).distinct()
    return pairs.withColumn("first", F.min(period).over(Window.partitionBy(*keys)))


def cohort_assignment(
    fact: DataFrame, scenario: DataFrame, year: int = 2019, sub_category: str = "Telco Card"
) -> DataFrame:
    """Tag each kept row with its customer's first month and the month offset from it."""
    rows = cohort_rows(fact, scenario, year, sub_category)
    firsts = rows.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return spread_join(rows, firsts, "customer_id").select(
        "customer_id",
        "transaction_time",
        "month",
        "first_month",
        (F.col("month") - F.col("first_month")).alias("subsequent_month"),
    )


COHORT_ROWS_SQL = """
  SELECT f.customer_id, f.transaction_time, f.charged_amount,
         CAST(month(f.transaction_time) AS INTEGER) AS month
  FROM fact_transaction_2019 f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND s.sub_category = 'Telco Card' AND f.customer_id IS NOT NULL
    AND year(f.transaction_time) = 2019
"""

COHORT_ASSIGNMENT_SQL = f"""
WITH r AS ({COHORT_ROWS_SQL})
SELECT customer_id, transaction_time, month,
       CAST(min(month) OVER (PARTITION BY customer_id) AS INTEGER) AS first_month,
       CAST(month - min(month) OVER (PARTITION BY customer_id) AS INTEGER) AS subsequent_month
FROM r
"""


def cohort_active_counts(
    fact: DataFrame, scenario: DataFrame, year: int = 2019, sub_category: str = "Telco Card"
) -> DataFrame:
    """Distinct active customers per cohort (first month) and month offset."""
    tagged = _first_months(cohort_rows(fact, scenario, year, sub_category), ["customer_id"], "month")
    return tagged.groupBy(
        F.col("first").alias("first_month"),
        (F.col("month") - F.col("first")).alias("subsequent_month"),
    ).agg(F.count(F.lit(1)).alias("retained_user"))


COHORT_ACTIVE_COUNTS_SQL = f"""
WITH r AS ({COHORT_ROWS_SQL}),
t AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS first_month FROM r)
SELECT CAST(first_month AS INTEGER) AS first_month, CAST(month - first_month AS INTEGER) AS subsequent_month,
       count(DISTINCT customer_id) AS retained_user
FROM t GROUP BY 1, 2
"""


def _with_cohort_size(counts: DataFrame, cohort: list[str], offset: str, count: str, size: str) -> DataFrame:
    """Attach the count at offset 0 of each cohort (a tiny per-cohort table)."""
    # One row per cohort: at most one per month (times the sub-categories of the
    # dimension when cohorts are per sub-category), so the broadcast is bounded.
    sizes = F.broadcast(counts.filter(F.col(offset) == 0).select(*cohort, F.col(count).alias(size)))
    cond = [counts[c].eqNullSafe(sizes[c]) for c in cohort]
    joined = counts.join(sizes, cond[0] if len(cond) == 1 else cond, "left")
    return joined.select(counts["*"], sizes[size])


def retention_rates(
    fact: DataFrame, scenario: DataFrame, year: int = 2019, sub_category: str = "Telco Card"
) -> DataFrame:
    """Long-form retention: active customers, cohort size and a four-place rate."""
    counts = cohort_active_counts(fact, scenario, year, sub_category)
    out = _with_cohort_size(counts, ["first_month"], "subsequent_month", "retained_user", "original_user")
    return out.withColumn(
        "pct_retained", rounded_ratio(F.col("retained_user"), F.col("original_user"), 4, 10)
    )


RETENTION_RATES_SQL = f"""
WITH c AS ({COHORT_ACTIVE_COUNTS_SQL}),
o AS (SELECT first_month, retained_user AS original_user FROM c WHERE subsequent_month = 0)
SELECT c.first_month, c.subsequent_month, c.retained_user, o.original_user,
       {ratio_sql('c.retained_user', 'o.original_user', 4, 10)} AS pct_retained
FROM c LEFT JOIN o ON c.first_month = o.first_month
"""


def retention_rates_first_value(
    fact: DataFrame, scenario: DataFrame, year: int = 2019, sub_category: str = "Telco Card"
) -> DataFrame:
    """Two-place variant: floating-point quotient over the first offset's count."""
    counts = cohort_active_counts(fact, scenario, year, sub_category)
    out = _with_cohort_size(counts, ["first_month"], "subsequent_month", "retained_user", "original_user")
    quotient = F.col("retained_user").cast("double") / F.col("original_user").cast("double")
    return out.withColumn("pct_retained", quotient.cast("decimal(10,2)"))


RETENTION_RATES_FIRST_VALUE_SQL = f"""
WITH c AS ({COHORT_ACTIVE_COUNTS_SQL}),
o AS (SELECT first_month, retained_user AS original_user FROM c WHERE subsequent_month = 0)
SELECT c.first_month, c.subsequent_month, c.retained_user, o.original_user,
       CAST(CAST(c.retained_user AS DOUBLE) / o.original_user AS DECIMAL(10,2)) AS pct_retained
FROM c LEFT JOIN o ON c.first_month = o.first_month
"""


def cohort_retention_matrix(
    fact: DataFrame,
    scenario: DataFrame,
    year: int = 2019,
    sub_category: str = "Telco Card",
    periods: int = OFFSETS,
) -> DataFrame:
    """One row per cohort, columns m0..m{periods-1} holding the four-place rate."""
    rates = retention_rates(fact, scenario, year, sub_category)
    wide = rates.groupBy("first_month").pivot("subsequent_month", list(range(periods))).agg(
        F.first("pct_retained")
    )
    return wide.select(
        "first_month", *[F.col(f"`{k}`").alias(f"m{k}") for k in range(periods)]
    ).orderBy("first_month")


COHORT_RETENTION_MATRIX_SQL = f"""
WITH r AS ({RETENTION_RATES_SQL})
SELECT first_month,
{", ".join(f"max(CASE WHEN subsequent_month = {k} THEN pct_retained END) AS m{k}" for k in range(12))}
FROM r GROUP BY first_month ORDER BY first_month
"""


def cohort_retention_two_years(
    stacked: DataFrame, scenario: DataFrame, sub_category: str = "Telco Card", first_year: int = 2019, last_year: int = 2020
) -> DataFrame:
    """Retention with cohorts keyed by year and month, over de-duplicated rows of both years."""
    ids = scenario.filter(F.col("sub_category") == sub_category).select("scenario_id")
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & inside_years(F.col("transaction_time"), first_year, last_year)
    ).join(ids, "scenario_id", "left_semi")
    # Whole-row duplicates cannot change distinct customer counts: only pairs matter.
    rows = rows.withColumn("_idx", month_index(F.col("transaction_time"), first_year))
    tagged = _first_months(rows, ["customer_id"], "_idx")
    counts = tagged.groupBy(
        F.col("first").alias("_cohort"), (F.col("_idx") - F.col("first")).alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    out = _with_cohort_size(counts, ["_cohort"], "month_offset", "active_customers", "cohort_size")
    return out.select(
        (F.floor(F.col("_cohort") / 12) + first_year).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int"),
        "active_customers",
        "cohort_size",
        rounded_ratio(F.col("active_customers"), F.col("cohort_size"), 4, 10).alias("pct_retained"),
    )


COHORT_RETENTION_TWO_YEARS_SQL = f"""
WITH r AS (
  SELECT DISTINCT f.customer_id, 12 * (year(f.transaction_time) - 2019) + month(f.transaction_time) - 1 AS idx
  FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND s.sub_category = 'Telco Card' AND f.customer_id IS NOT NULL
    AND year(f.transaction_time) IN (2019, 2020)
), t AS (SELECT customer_id, idx, min(idx) OVER (PARTITION BY customer_id) AS cohort FROM r),
c AS (SELECT cohort, idx - cohort AS month_offset, count(*) AS active_customers FROM t GROUP BY 1, 2),
o AS (SELECT cohort, active_customers AS cohort_size FROM c WHERE month_offset = 0)
SELECT CAST(c.cohort // 12 + 2019 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(c.month_offset AS INTEGER) AS month_offset, c.active_customers, o.cohort_size,
       {ratio_sql('c.active_customers', 'o.cohort_size', 4, 10)} AS pct_retained
FROM c LEFT JOIN o ON c.cohort = o.cohort
"""


def cohort_retention_by_subcategory(fact: DataFrame, scenario: DataFrame, year: int = 2019) -> DataFrame:
    """Month-cohort retention computed separately within every sub-category."""
    rows = enrich(
        fact.filter(
            (F.col("status_id") == SUCCESS)
            & F.col("customer_id").isNotNull()
            & inside_year(F.col("transaction_time"), year)
        ),
        scenario,
    ).filter(F.col("sub_category").isNotNull()).withColumn("month", F.month("transaction_time"))
    tagged = _first_months(rows, ["sub_category", "customer_id"], "month")
    counts = tagged.groupBy(
        "sub_category",
        F.col("first").alias("first_month"),
        (F.col("month") - F.col("first")).alias("subsequent_month"),
    ).agg(F.count(F.lit(1)).alias("retained_user"))
    out = _with_cohort_size(
        counts, ["sub_category", "first_month"], "subsequent_month", "retained_user", "original_user"
    )
    return out.withColumn(
        "pct_retained", rounded_ratio(F.col("retained_user"), F.col("original_user"), 4, 10)
    )


COHORT_RETENTION_BY_SUBCATEGORY_SQL = """
WITH r AS (
  SELECT DISTINCT s.sub_category, f.customer_id, CAST(month(f.transaction_time) AS INTEGER) AS month
  FROM fact_transaction_2019 f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND s.sub_category IS NOT NULL AND f.customer_id IS NOT NULL
    AND year(f.transaction_time) = 2019
), t AS (SELECT *, min(month) OVER (PARTITION BY sub_category, customer_id) AS first_month FROM r),
c AS (SELECT sub_category, first_month, month - first_month AS subsequent_month, count(*) AS retained_user
      FROM t GROUP BY 1, 2, 3),
o AS (SELECT sub_category, first_month, retained_user AS original_user FROM c WHERE subsequent_month = 0)
SELECT c.sub_category, CAST(c.first_month AS INTEGER) AS first_month,
       CAST(c.subsequent_month AS INTEGER) AS subsequent_month, c.retained_user, o.original_user,
       """ + ratio_sql("c.retained_user", "o.original_user", 4, 10) + """ AS pct_retained
FROM c LEFT JOIN o ON c.sub_category = o.sub_category AND c.first_month = o.first_month
"""


def cohort_revenue_matrix(
    fact: DataFrame, scenario: DataFrame, year: int = 2019, sub_category: str = "Telco Card"
) -> DataFrame:
    """Spend of each cohort at each month offset, total and per original member."""
    rows = cohort_rows(fact, scenario, year, sub_category)
    per_pair = rows.groupBy("customer_id", "month").agg(F.sum("charged_amount").alias("_amount"))
    tagged = per_pair.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counts = tagged.groupBy(
        F.col("first").alias("first_month"),
        (F.col("month") - F.col("first")).alias("subsequent_month"),
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("_amount").alias("amount"))
    out = _with_cohort_size(counts, ["first_month"], "subsequent_month", "customers", "_size")
    return out.select(
        "first_month",
        "subsequent_month",
        "customers",
        "amount",
        rounded_ratio(F.col("amount"), F.col("_size"), 2, 22).alias("amount_per_member"),
    )


COHORT_REVENUE_MATRIX_SQL = f"""
WITH r AS ({COHORT_ROWS_SQL}),
t AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM r),
c AS (SELECT CAST(first_month AS INTEGER) AS first_month, CAST(month - first_month AS INTEGER) AS subsequent_month,
             count(DISTINCT customer_id) AS customers, CAST(sum(charged_amount) AS BIGINT) AS amount
      FROM t GROUP BY 1, 2),
o AS (SELECT first_month, customers AS size FROM c WHERE subsequent_month = 0)
SELECT c.first_month, c.subsequent_month, c.customers, c.amount,
       {ratio_sql('c.amount', 'o.size', 2, 22)} AS amount_per_member
FROM c LEFT JOIN o ON c.first_month = o.first_month
"""
