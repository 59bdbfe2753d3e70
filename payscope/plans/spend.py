"""Spend analyses: failed-payment cuts, top customers, spend versus average,
deciles and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.decimals import rounded_ratio
from payscope.operators.ranking import (
    asc,
    desc,
    top_n_per_group,
    top_percent,
    with_positions,
    with_tiles,
)
from payscope.plans.sqltext import DISTINCT_FACTS, ratio_sql
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.session import written
from payscope.sources.tables import enrich

SUCCESS = SUCCESS_STATUS_ID


def failed_payments(tx: DataFrame) -> DataFrame:
    """Payment rows whose status text is known and not exactly 'Success'."""
    return tx.filter(
        (F.col("transaction_type") == "Payment") & (F.col("status_description") != "Success")
    )


def successful_payments(tx: DataFrame) -> DataFrame:
    return tx.filter(
        (F.col("status_description") == "Success") & (F.col("transaction_type") == "Payment")
    )


def top_percent_failed_payments(
    fact: DataFrame, scenario: DataFrame, status: DataFrame, month: int = 2, percent: int = 10
) -> DataFrame:
    """Largest ``percent``% (rounded up) of failed Payment rows of one month, by amount."""
    rows = failed_payments(
        enrich(fact, scenario, status).filter(F.month("transaction_time") == month)
    ).select("transaction_id", "transaction_type", "charged_amount")
    cut = top_percent(
        rows, [desc("charged_amount"), asc("transaction_id")], percent, position_col="_pos"
    )
    return cut.orderBy("_pos").drop("_pos")


TOP_PERCENT_FAILED_PAYMENTS_SQL = """
WITH kept AS (
  SELECT f.transaction_id, s.transaction_type, f.charged_amount
  FROM fact_transaction_2019 f
  LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  LEFT JOIN dim_status st ON f.status_id = st.status_id
  WHERE month(f.transaction_time) = 2 AND s.transaction_type = 'Payment'
    AND st.status_description <> 'Success'
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY charged_amount DESC NULLS LAST,
                                        transaction_id ASC NULLS FIRST) AS pos,
         count(*) OVER () AS n
  FROM kept
)
SELECT transaction_id, transaction_type, charged_amount
FROM ranked WHERE pos <= (n * 10 + 99) // 100 ORDER BY pos
"""


def customer_spend(
    fact: DataFrame, scenario: DataFrame, status: DataFrame, through_month: int = 3
) -> DataFrame:
    """Total successful Payment spend per customer over months 1..``through_month``."""
    rows = successful_payments(
        enrich(fact, scenario, status).filter(F.month("transaction_time") <= through_month)
    )
    return rows.groupBy("customer_id").agg(
        F.sum(F.col("charged_amount").cast("long")).alias("total_amount")
    )


CUSTOMER_SPEND_SQL = """
SELECT f.customer_id, CAST(sum(CAST(f.charged_amount AS BIGINT)) AS BIGINT) AS total_amount
FROM fact_transaction_2020 f
LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
LEFT JOIN dim_status st ON f.status_id = st.status_id
WHERE month(f.transaction_time) <= 3 AND st.status_description = 'Success'
  AND s.transaction_type = 'Payment'
GROUP BY f.customer_id
"""


def top_customers_by_spend(
    fact: DataFrame, scenario: DataFrame, status: DataFrame, through_month: int = 3, n: int = 10
) -> DataFrame:
    """The ``n`` biggest payers of months 1..``through_month`` with activity counts."""
    rows = successful_payments(
        enrich(fact, scenario, status).filter(F.month("transaction_time") <= through_month)
    )
    per_scenario = rows.groupBy("customer_id", "scenario_id", "category").agg(
        F.count("transaction_id").alias("number_trans"),
        F.sum(F.col("charged_amount").cast("long")).alias("total_amount"),
    )
    # The sets hold no more than the scenarios of one customer.
    per_customer = per_scenario.groupBy("customer_id").agg(
        F.sum("number_trans").alias("number_trans"),
        F.size(F.collect_set("scenario_id")).cast("long").alias("number_scenarios"),
        F.size(F.collect_set("category")).cast("long").alias("number_categories"),
        F.sum("total_amount").alias("total_amount"),
    )
    return per_customer.orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc_nulls_first()
    ).limit(n)


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT f.customer_id,
       count(f.transaction_id) AS number_trans,
       count(DISTINCT f.scenario_id) AS number_scenarios,
       count(DISTINCT s.category) AS number_categories,
       CAST(sum(CAST(f.charged_amount AS BIGINT)) AS BIGINT) AS total_amount
FROM fact_transaction_2020 f
LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
LEFT JOIN dim_status st ON f.status_id = st.status_id
WHERE month(f.transaction_time) <= 3 AND st.status_description = 'Success'
  AND s.transaction_type = 'Payment'
GROUP BY f.customer_id
ORDER BY total_amount DESC NULLS LAST, f.customer_id ASC NULLS FIRST
LIMIT 10
"""


def label_against_mean(totals: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add the mean of ``total_amount`` (6 places) and an above/not-above label.

    Without ``partition`` the mean comes from one aggregate over the written
    totals; with it, a per-partition aggregate is joined back (its size is
    bounded by the number of partition values, checked before broadcasting).
    """
    totals = written(totals, "totals")
    if partition:
        stats = totals.groupBy(*partition).agg(
            F.sum("total_amount").alias("_s"), F.count("total_amount").alias("_c")
        )
        # One row per partition value (a category of the dimension): bounded.
        stats = F.broadcast(stats)
        cond = [totals[p].eqNullSafe(stats[p]) for p in partition]
        joined = totals.join(stats, cond[0] if len(cond) == 1 else cond, "inner").select(
            totals["*"], stats["_s"], stats["_c"]
        )
        s, c = F.col("_s"), F.col("_c")
    else:
        # One pass over the written totals yields the two numbers of the mean;
        # they enter the plan as literals.
        joined = totals
        total, count = joined.agg(F.sum("total_amount"), F.count("total_amount")).first()
        s = F.lit(total).cast("decimal(38,0)")
        c = F.lit(count).cast("long")
    wide = "decimal(38,0)"
    above = F.col("total_amount").cast(wide) * c.cast(wide) > s.cast(wide)
    out = joined.withColumn("avg_amount", rounded_ratio(s, c, 6, 24)).withColumn(
        "group_customer",
        F.when(above, F.lit("greater_than_average")).otherwise(F.lit("lower_than_average")),
    )
    return out.drop("_s", "_c")


def customers_vs_average(
    fact: DataFrame, scenario: DataFrame, status: DataFrame, through_month: int = 3
) -> DataFrame:
    """Label each payer as above the mean customer spend or not (equal counts as not)."""
    totals = customer_spend(fact, scenario, status, through_month)
    return label_against_mean(totals).select(
        "customer_id", "total_amount", "avg_amount", "group_customer"
    )


CUSTOMERS_VS_AVERAGE_SQL = f"""
WITH t AS ({CUSTOMER_SPEND_SQL}),
s AS (SELECT CAST(sum(total_amount) AS HUGEINT) AS s, count(total_amount) AS c FROM t)
SELECT t.customer_id, t.total_amount,
       {ratio_sql('(SELECT s FROM s)', '(SELECT c FROM s)', 6, 24)} AS avg_amount,
       CASE WHEN CAST(t.total_amount AS HUGEINT) * (SELECT c FROM s) > (SELECT s FROM s)
            THEN 'greater_than_average' ELSE 'lower_than_average' END AS group_customer
FROM t
"""


def _successful_payment_rows(distinct_facts: DataFrame, scenario: DataFrame) -> DataFrame:
    rows = distinct_facts.filter(
        (F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull()
    )
    return enrich(rows, scenario).filter(
        (F.col("transaction_type") == "Payment") & F.col("category").isNotNull()
    )


def top_customers_per_category(
    distinct_facts: DataFrame, scenario: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` biggest successful Payment spenders in each category."""
    per = _successful_payment_rows(distinct_facts, scenario).groupBy("category", "customer_id").agg(
        F.countDistinct("transaction_id").alias("number_trans"),
        F.sum("charged_amount").alias("total_amount"),
    )
    top = top_n_per_group(
        per,
        ["category"],
        [F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()],
        n,
    )
    return top.select(
        "category",
        F.col("position").cast("int"),
        "customer_id",
        "number_trans",
        "total_amount",
    )


TOP_CUSTOMERS_PER_CATEGORY_SQL = f"""
WITH per AS (
  SELECT s.category, f.customer_id, count(DISTINCT f.transaction_id) AS number_trans,
         CAST(sum(f.charged_amount) AS BIGINT) AS total_amount
  FROM {DISTINCT_FACTS} f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND s.transaction_type = 'Payment' AND s.category IS NOT NULL
    AND f.customer_id IS NOT NULL
  GROUP BY s.category, f.customer_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
           ORDER BY total_amount DESC NULLS LAST, customer_id ASC) AS INTEGER) AS position
  FROM per
)
SELECT category, position, customer_id, number_trans, total_amount FROM ranked WHERE position <= 10
"""


def customers_vs_category_average(distinct_facts: DataFrame, scenario: DataFrame) -> DataFrame:
    """Label each customer's Payment spend per category against that category's mean."""
    totals = _successful_payment_rows(distinct_facts, scenario).groupBy(
        "category", "customer_id"
    ).agg(F.sum("charged_amount").alias("total_amount"))
    return label_against_mean(totals, ["category"]).select(
        "category", "customer_id", "total_amount", "avg_amount", "group_customer"
    )


CUSTOMERS_VS_CATEGORY_AVERAGE_SQL = f"""
WITH t AS (
  SELECT s.category, f.customer_id, CAST(sum(f.charged_amount) AS BIGINT) AS total_amount
  FROM {DISTINCT_FACTS} f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  WHERE f.status_id = 1 AND s.transaction_type = 'Payment' AND s.category IS NOT NULL
    AND f.customer_id IS NOT NULL
  GROUP BY s.category, f.customer_id
), m AS (
  SELECT category, CAST(sum(total_amount) AS HUGEINT) AS s, count(total_amount) AS c
  FROM t GROUP BY category
)
SELECT t.category, t.customer_id, t.total_amount,
       {ratio_sql('m.s', 'm.c', 6, 24)} AS avg_amount,
       CASE WHEN CAST(t.total_amount AS HUGEINT) * m.c > m.s THEN 'greater_than_average'
            ELSE 'lower_than_average' END AS group_customer
FROM t JOIN m ON t.category = m.category
"""


def successful_customer_totals(distinct_facts: DataFrame, require_amount: bool = False) -> DataFrame:
    rows = distinct_facts.filter(
        (F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull()
    )
    if require_amount:
        rows = rows.filter(F.col("charged_amount").isNotNull())
    return rows.groupBy("customer_id").agg(F.sum("charged_amount").alias("total_amount"))


def customer_spend_deciles(distinct_facts: DataFrame, tiles: int = 10) -> DataFrame:
    """Ten equal-count spend groups over all successful customers (1 = lowest spend)."""
    totals = written(successful_customer_totals(distinct_facts), "customer-totals")
    order = [asc("total_amount", nulls_first=True), asc("customer_id")]
    return with_tiles(totals, {"decile": order}, tiles).select("customer_id", "total_amount", "decile")


CUSTOMER_SPEND_DECILES_SQL = f"""
WITH t AS (
  SELECT customer_id, CAST(sum(charged_amount) AS BIGINT) AS total_amount
  FROM {DISTINCT_FACTS} f WHERE status_id = 1 AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, total_amount,
       CAST(ntile(10) OVER (ORDER BY total_amount ASC NULLS FIRST, customer_id ASC) AS INTEGER) AS decile
FROM t
"""


def customer_spend_rank(distinct_facts: DataFrame) -> DataFrame:
    """Rank customers by total successful spend (ties share a rank) with percent rank.

    Ranks come from running totals over the distinct spend values, so a spend
    value shared by many customers is one row, and the result joins back on it.
    """
    totals = written(successful_customer_totals(distinct_facts, require_amount=True), "customer-totals")
    per_value = totals.groupBy("total_amount").agg(F.count(F.lit(1)).alias("_k"))
    ranked_values = with_positions(
        per_value,
        [desc("total_amount")],
        position_col="_through",
        size_col="_n",
        weight_col="_k",
    ).select(
        "total_amount",
        (F.col("_through") - F.col("_k") + 1).alias("spend_rank"),
        F.col("_n"),
    )
    # One row per distinct total: no hint. Adaptive execution broadcasts it when
    # its measured size is small, else keeps a shuffle join and splits hot totals.
    out = totals.join(ranked_values, "total_amount", "inner")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("spend_rank") - 1).cast("double") / (F.col("_n") - 1).cast("double")
    )
    return out.select(
        "customer_id", "total_amount", F.col("spend_rank").cast("long"), pct.alias("percent_rank")
    )


CUSTOMER_SPEND_RANK_SQL = f"""
WITH t AS (
  SELECT customer_id, CAST(sum(charged_amount) AS BIGINT) AS total_amount
  FROM {DISTINCT_FACTS} f
  WHERE status_id = 1 AND customer_id IS NOT NULL AND charged_amount IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, total_amount,
       CAST(rank() OVER (ORDER BY total_amount DESC) AS BIGINT) AS spend_rank,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE CAST(rank() OVER (ORDER BY total_amount DESC) - 1 AS DOUBLE)
                 / (count(*) OVER () - 1) END AS percent_rank
FROM t
"""


def failed_payments_top_percent_by_month(
    facts: DataFrame, scenario: DataFrame, status: DataFrame, percent: int = 10
) -> DataFrame:
    """Per calendar month, the largest ``percent``% of failed Payment rows by amount."""
    rows = failed_payments(
        enrich(facts.filter(F.col("transaction_time").isNotNull()), scenario, status)
    ).select(
        F.year("transaction_time").alias("year"),
        F.month("transaction_time").alias("month"),
        "transaction_id",
        "customer_id",
        "transaction_type",
        "charged_amount",
    )
    cut = top_percent(
        rows,
        [desc("charged_amount"), asc("transaction_id")],
        percent,
        group_by=["year", "month"],
    )
    return cut.select(
        "year",
        "month",
        F.col("position").cast("int"),
        "transaction_id",
        "customer_id",
        "transaction_type",
        "charged_amount",
    )


FAILED_PAYMENTS_TOP_PERCENT_BY_MONTH_SQL = f"""
WITH kept AS (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
         CAST(month(f.transaction_time) AS INTEGER) AS month,
         f.transaction_id, f.customer_id, s.transaction_type, f.charged_amount
  FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
  LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  LEFT JOIN dim_status st ON f.status_id = st.status_id
  WHERE f.transaction_time IS NOT NULL AND s.transaction_type = 'Payment'
    AND st.status_description <> 'Success'
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
              ORDER BY charged_amount DESC NULLS LAST, transaction_id ASC NULLS FIRST) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY year, month) AS n
  FROM kept
)
SELECT year, month, position, transaction_id, customer_id, transaction_type, charged_amount
FROM ranked WHERE position <= (n * 10 + 99) // 100
"""


def top_transactions_per_customer(distinct_facts: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` largest successful transactions."""
    rows = distinct_facts.filter(
        (F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull()
    )
    top = top_n_per_group(
        rows,
        ["customer_id"],
        [
            F.col("charged_amount").desc_nulls_last(),
            F.col("transaction_id").asc_nulls_first(),
            F.col("transaction_time").asc_nulls_first(),
            F.col("scenario_id").asc_nulls_first(),
        ],
        n,
    )
    return top.select(
        "customer_id",
        F.col("position").cast("int"),
        "transaction_id",
        "scenario_id",
        "charged_amount",
        "transaction_time",
    )


TOP_TRANSACTIONS_PER_CUSTOMER_SQL = f"""
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
      ORDER BY charged_amount DESC NULLS LAST, transaction_id ASC NULLS FIRST,
               transaction_time ASC NULLS FIRST, scenario_id ASC NULLS FIRST) AS INTEGER) AS position
  FROM {DISTINCT_FACTS} f WHERE status_id = 1 AND customer_id IS NOT NULL
)
SELECT customer_id, position, transaction_id, scenario_id, charged_amount, transaction_time
FROM ranked WHERE position <= 3
"""
