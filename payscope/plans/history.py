"""Dated history of every customer's RFM code, from one pass over the transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.calendar import month_index
from payscope.plans.rfm import rfm_scores
from payscope.plans.sqltext import DISTINCT_FACTS
from payscope.schemas import SUCCESS_STATUS_ID

FIRST_MONTH = dt.date(2019, 1, 1)
MONTHS = 24


def monthly_rfm_metrics(
    distinct_facts: DataFrame, first_month: dt.date = FIRST_MONTH, months: int = MONTHS
) -> DataFrame:
    """Metrics of each customer at the end of every month from their first transaction on.

    Each month's transactions are added up once. Running totals over a
    customer's active months then hold until the next active one, so the work
    doesn't grow with the number of snapshots but for the rows returned.
    Transactions before the first month count in its snapshot.
    """
    start = first_month.year * 12 + first_month.month - 1
    month = F.greatest(month_index(F.col("transaction_time")) - start, F.lit(0)).cast("int")
    rows = distinct_facts.where(
        (F.col("status_id") == SUCCESS_STATUS_ID)
        & F.col("customer_id").isNotNull()
        & F.col("transaction_time").isNotNull()
    ).withColumn("month", month)
    by_id = (
        rows.where(F.col("month") < months)
        .groupBy("customer_id", "transaction_id", "month")
        .agg(F.sum("charged_amount").alias("amount"), F.max("transaction_time").alias("last_time"))
    )
    # An id that comes again in a later month counts from its first one on.
    first = F.min("month").over(Window.partitionBy("customer_id", "transaction_id"))
    is_new = F.col("transaction_id").isNotNull() & (F.col("month") == first)
    by_month = (
        by_id.withColumn("new", is_new.cast("int"))
        .groupBy("customer_id", "month")
        .agg(F.sum("new").alias("new"), F.sum("amount").alias("amount"), F.max("last_time").alias("last_time"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("month")
    following = F.coalesce(F.lead("month").over(in_order), F.lit(months))
    at = F.last_day(F.add_months(F.lit(first_month), F.col("snapshot")))
    return (
        by_month.select(
            "customer_id",
            F.sum("new").over(in_order).alias("frequency"),
            F.sum("amount").over(in_order).alias("monetary"),
            F.max("last_time").over(in_order).alias("last_time"),
            F.sequence(F.col("month"), following - 1).alias("held"),
        )
        .withColumn("snapshot", F.explode("held"))
        .select(
            at.alias("snapshot"),
            "customer_id",
            F.datediff(at, F.col("last_time").cast("date")).alias("recency"),
            "frequency",
            "monetary",
        )
    )


def customer_rfm_history(
    distinct_facts: DataFrame, first_month: dt.date = FIRST_MONTH, months: int = MONTHS
) -> DataFrame:
    """(customer_id, rfm_overall, valid_from, valid_to): a row for each time a customer's code changed.

    Customers are scored at every month's end among all who have paid by then. A
    code holds from the snapshot that first shows it to the day before the one
    that shows another; valid_to is NULL for the code that still holds.
    """
    scored = rfm_scores(monthly_rfm_metrics(distinct_facts, first_month, months), snapshot="snapshot")
    in_order = Window.partitionBy("customer_id").orderBy("snapshot")
    changes = scored.select(
        "customer_id", "rfm_overall", "snapshot", F.lag("rfm_overall").over(in_order).alias("before")
    ).where("before is null or before <> rfm_overall")
    return changes.select(
        "customer_id",
        "rfm_overall",
        F.col("snapshot").alias("valid_from"),
        F.date_sub(F.lead("snapshot").over(in_order), 1).alias("valid_to"),
    )


#: Scores all customers anew for each month.
CUSTOMER_RFM_HISTORY_SQL = f"""
WITH f AS (
  SELECT * FROM {DISTINCT_FACTS} d
  WHERE status_id = 1 AND customer_id IS NOT NULL AND transaction_time IS NOT NULL
), s AS (
  SELECT last_day(CAST(m AS DATE)) AS snapshot
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH) g(m)
), m AS (
  SELECT snapshot, customer_id, snapshot - CAST(max(transaction_time) AS DATE) AS recency,
         count(DISTINCT transaction_id) AS frequency, sum(charged_amount) AS monetary
  FROM s JOIN f ON CAST(transaction_time AS DATE) <= snapshot GROUP BY snapshot, customer_id
), c AS (
  SELECT snapshot, customer_id,
         concat(ntile(5) OVER (PARTITION BY snapshot ORDER BY recency DESC, customer_id),
                ntile(5) OVER (PARTITION BY snapshot ORDER BY frequency, customer_id),
                ntile(5) OVER (PARTITION BY snapshot ORDER BY monetary NULLS FIRST, customer_id)) AS code
  FROM m
), r AS (
  SELECT *, lag(code) OVER (PARTITION BY customer_id ORDER BY snapshot) AS before FROM c
)
SELECT customer_id, code AS rfm_overall, snapshot AS valid_from,
       CAST(lead(snapshot) OVER (PARTITION BY customer_id ORDER BY snapshot) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM r WHERE before IS NULL OR before <> code
"""
