"""Per-customer analyses: profiles, category mix, churn, rolling spend,
payment retries and acquisition channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.decimals import rounded_ratio
from payscope.operators.windows import next_flagged_time, trailing_totals
from payscope.plans.sqltext import DISTINCT_FACTS, ratio_sql
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.sources.tables import distinct_clustered, enrich

SUCCESS = SUCCESS_STATUS_ID


def customer_profile(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """One summary row per customer: span, attempts, successes, breadth and spend."""
    known = stacked.filter(F.col("customer_id").isNotNull())
    ok = F.col("status_id") == SUCCESS
    per_id = (
        distinct_clustered(known, ("customer_id", "transaction_id"))
        .groupBy("customer_id", "transaction_id")
        .agg(
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
            F.max(F.when(ok, F.col("transaction_id"))).alias("successful_id"),
            F.sum(F.when(ok, F.col("charged_amount"))).alias("success_amount"),
        )
    )
    activity = per_id.groupBy("customer_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("transaction_id").alias("transactions"),
        F.count("successful_id").alias("successful"),
        F.sum("success_amount").alias("success_amount"),
    )
    # At most one row per customer and scenario, so the sets stay small.
    used = enrich(known.filter(ok).select("customer_id", "scenario_id").distinct(), scenario)
    breadth = used.groupBy("customer_id").agg(
        F.size(F.collect_set("scenario_id")).cast("long").alias("scenarios"),
        F.size(F.collect_set("category")).cast("long").alias("categories"),
    )
    return activity.join(breadth, "customer_id", "left").select(
        "customer_id",
        "first_time",
        "last_time",
        "transactions",
        "successful",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("scenarios", "categories")],
        "success_amount",
    )


CUSTOMER_PROFILE_SQL = f"""
SELECT f.customer_id, min(transaction_time) AS first_time, max(transaction_time) AS last_time,
       count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT CASE WHEN status_id = 1 THEN transaction_id END) AS successful,
       count(DISTINCT CASE WHEN status_id = 1 THEN f.scenario_id END) AS scenarios,
       count(DISTINCT CASE WHEN status_id = 1 THEN s.category END) AS categories,
       CAST(sum(CASE WHEN status_id = 1 THEN charged_amount END) AS BIGINT) AS success_amount
FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
"""


def customer_category_spend(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Each customer's successful spend per category and its share of their total."""
    kept = stacked.filter((F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull())
    rows = enrich(distinct_clustered(kept, ("customer_id", "transaction_id")), scenario)
    per = rows.groupBy("customer_id", "category").agg(
        F.countDistinct("transaction_id").alias("transactions"),
        F.sum("charged_amount").alias("amount"),
    )
    # At most one row per customer and category: a small window per customer.
    total = F.sum("amount").over(Window.partitionBy("customer_id"))
    return per.withColumn("share", rounded_ratio(F.col("amount"), total, 4, 10))


CUSTOMER_CATEGORY_SPEND_SQL = f"""
WITH p AS (
  SELECT f.customer_id, s.category, count(DISTINCT f.transaction_id) AS transactions,
         CAST(sum(f.charged_amount) AS BIGINT) AS amount
  FROM {DISTINCT_FACTS} f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND f.customer_id IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id) AS total FROM p)
SELECT customer_id, category, transactions, amount, {ratio_sql('amount', 'total', 4, 10)} AS share FROM t
"""


def churned_customers(fact_2019: DataFrame, fact_2020: DataFrame) -> DataFrame:
    """Customers successful in the 2019 table and absent from the 2020 table's successes."""

    def kept(fact: DataFrame) -> DataFrame:
        return fact.filter((F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull())

    active_2020 = kept(fact_2020).select("customer_id").distinct()
    per = distinct_clustered(kept(fact_2019), ("customer_id", "transaction_id")).groupBy("customer_id").agg(
        F.max("transaction_time").alias("last_time"),
        F.countDistinct("transaction_id").alias("transactions_2019"),
        F.sum("charged_amount").alias("amount_2019"),
    )
    return per.join(active_2020, "customer_id", "left_anti")


CHURNED_CUSTOMERS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fact_transaction_2019 WHERE status_id = 1 AND customer_id IS NOT NULL)
SELECT customer_id, max(transaction_time) AS last_time, count(DISTINCT transaction_id) AS transactions_2019,
       CAST(sum(charged_amount) AS BIGINT) AS amount_2019
FROM a WHERE customer_id NOT IN (
  SELECT customer_id FROM fact_transaction_2020 WHERE status_id = 1 AND customer_id IS NOT NULL)
GROUP BY customer_id
"""


def customer_rolling_spend(stacked: DataFrame, days: int = 30) -> DataFrame:
    """Per successful transaction, the customer's count and spend over the trailing window.

    The window covers ``(t - days, t]`` (exactly ``24 * days`` hours), peers at
    the same instant included, computed as a difference of running totals.
    """
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & F.col("transaction_time").isNotNull()
        & F.col("charged_amount").isNotNull()
    ).drop("status_id")
    width = days * 24 * 3600 * 1_000_000
    out = trailing_totals(
        rows, ["customer_id"], "transaction_time", width, "charged_amount",
        "rolling_30d_count", "rolling_30d_amount", distinct=True,
    )
    return out.select(
        "transaction_id",
        "customer_id",
        "transaction_time",
        "charged_amount",
        F.col("rolling_30d_count").cast("long"),
        F.col("rolling_30d_amount").cast("long"),
    )


CUSTOMER_ROLLING_SPEND_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_FACTS} f WHERE status_id = 1 AND customer_id IS NOT NULL
           AND transaction_time IS NOT NULL AND charged_amount IS NOT NULL)
SELECT transaction_id, customer_id, transaction_time, charged_amount,
       count(*) OVER w AS rolling_30d_count, CAST(sum(charged_amount) OVER w AS BIGINT) AS rolling_30d_amount
FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_time
                    RANGE BETWEEN INTERVAL '719 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)
"""


def payment_retry_success(stacked: DataFrame, minutes: int = 60) -> DataFrame:
    """For each failed attempt, whether the customer succeeded in the same scenario soon after.

    A reverse running minimum over each customer and scenario finds the first
    later success; it counts when it falls in ``(t, t + minutes]``. No pairs of
    rows are formed.
    """
    rows = stacked.distinct().filter(
        F.col("status_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("scenario_id").isNotNull()
        & F.col("transaction_time").isNotNull()
    )
    horizon = minutes * 60 * 1_000_000
    found = next_flagged_time(
        rows, ["customer_id", "scenario_id"], "transaction_time",
        F.col("status_id") == SUCCESS, horizon, "_next",
    ).filter(F.col("status_id") != SUCCESS)
    soon = F.col("_next") - F.col("_t_us") <= F.lit(horizon)
    out = found.withColumn("_next_success", F.when(soon, F.col("_next")))
    delay = F.col("_next_success") - F.col("_t_us")
    return out.select(
        "transaction_id",
        "customer_id",
        "scenario_id",
        "status_id",
        "transaction_time",
        F.col("_next_success").isNotNull().alias("retried"),
        F.floor(delay / (60 * 1_000_000)).cast("int").alias("minutes_to_success"),
    )


PAYMENT_RETRY_SUCCESS_SQL = f"""
WITH d AS (SELECT * FROM {DISTINCT_FACTS} f),
a AS (SELECT * FROM d WHERE status_id IS NOT NULL AND status_id <> 1 AND customer_id IS NOT NULL
      AND scenario_id IS NOT NULL AND transaction_time IS NOT NULL),
m AS (
  SELECT a.transaction_id, a.customer_id, a.scenario_id, a.status_id, a.transaction_time,
         (SELECT min(s.transaction_time) FROM d s WHERE s.status_id = 1 AND s.customer_id = a.customer_id
            AND s.scenario_id = a.scenario_id AND s.transaction_time > a.transaction_time
            AND s.transaction_time <= a.transaction_time + INTERVAL 60 MINUTE) AS nxt
  FROM a
)
SELECT transaction_id, customer_id, scenario_id, status_id, transaction_time, nxt IS NOT NULL AS retried,
       CAST(floor(epoch_us(nxt - transaction_time) / 60000000) AS INTEGER) AS minutes_to_success
FROM m
"""


def acquisition_scenarios(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Customers per scenario of their first successful transaction."""
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & F.col("transaction_time").isNotNull()
    )
    # Earliest time, then smallest id and scenario with NULL last: a struct minimum,
    # aggregated map-side so a busy customer never gathers in one task.
    order = F.struct(
        F.col("transaction_time"),
        F.col("transaction_id").isNull(),
        F.col("transaction_id"),
        F.col("scenario_id").isNull(),
        F.col("scenario_id"),
    )
    firsts = rows.groupBy("customer_id").agg(F.min(order).alias("_first"))
    per = firsts.groupBy(F.col("_first.scenario_id").alias("scenario_id")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    out = per.join(scenario, "scenario_id", "left")
    return out.select("scenario_id", "transaction_type", "category", "sub_category", "new_customers")


ACQUISITION_SCENARIOS_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_FACTS} f WHERE status_id = 1 AND customer_id IS NOT NULL AND transaction_time IS NOT NULL),
x AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_time,
        transaction_id ASC NULLS LAST, scenario_id ASC NULLS LAST) AS rn FROM r),
p AS (SELECT scenario_id, count(*) AS new_customers FROM x WHERE rn = 1 GROUP BY scenario_id)
SELECT p.scenario_id, s.transaction_type, s.category, s.sub_category, p.new_customers
FROM p LEFT JOIN dim_scenario s ON p.scenario_id = s.scenario_id
"""
