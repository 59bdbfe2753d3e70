"""What each customer will spend in the coming months, to rank them for retention campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.calendar import days_until, month_index
from payscope.plans.rfm import AS_OF
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.session import written

DAYS_A_MONTH = 365.25 / 12


def customer_lifetime_value(distinct_facts: DataFrame, as_of: str | dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Recency, frequency, monetary value and projected spend of every successful customer.

    A customer has spent so much a month since their first one. They are taken
    to go on like that for as long as past customers stayed active: of the
    customers active in a month, a share is active in the next. Every month of
    silence so far and every month ahead lowers the expectation by that share.
    Customers without a dated transaction, or with refunds above their spend,
    are projected at 0. Expects whole-row de-duplicated facts.
    """
    end = dt.date.fromisoformat(str(as_of))
    month = month_index(F.col("transaction_time"))
    customers = written(
        distinct_facts.where((F.col("status_id") == SUCCESS_STATUS_ID) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            days_until(F.max("transaction_time"), as_of).alias("recency"),
            F.countDistinct("transaction_id").alias("frequency"),
            F.sum("charged_amount").alias("monetary"),
            F.collect_set(month).alias("active"),
        ),
        "customer-months",
    )
    now = end.year * 12 + end.month - 1
    before = F.filter("active", lambda m: m < now)
    followed = F.size(F.filter(before, lambda m: F.array_contains("active", m + 1)))
    row = customers.agg(F.sum(followed).alias("stayed"), F.sum(F.size(before)).alias("all")).first()
    stays = (row["stayed"] or 0) / (row["all"] or 1)
    ahead = sum(stays**month for month in range(1, months + 1))
    since_first = F.greatest(now - F.array_min("active") + 1, F.lit(1))
    silent = F.greatest(F.col("recency"), F.lit(0)) / DAYS_A_MONTH
    expected = F.greatest("monetary", F.lit(0)) / since_first * F.pow(F.lit(stays), silent) * ahead
    projected = F.when(F.col("recency").isNotNull(), expected)
    return customers.select(
        "customer_id", "recency", "frequency", "monetary",
        F.coalesce(projected, F.lit(0.0)).alias("projected_amount"),
    )
