"""Projected spend of customers."""

import os

from pyspark.sql import functions as F

from payscope.plans.lifetime import customer_lifetime_value
from payscope.sources.tables import PaymentTables
from tests.conftest import data_root
from tests.helpers import facts, ts


def test_more_or_later_spend_never_lowers_a_projection(spark):
    rows = [
        (1, 1, 1, 1, 100, ts(2020, 1, 5)), (2, 1, 1, 1, 100, ts(2020, 6, 5)),
        (3, 2, 1, 1, 100, ts(2020, 1, 5)), (4, 2, 1, 1, 900, ts(2020, 6, 5)),
        (5, 3, 1, 1, 100, ts(2020, 1, 5)), (6, 3, 1, 1, 100, ts(2020, 2, 5)),
        (7, 4, 1, 1, -50, ts(2020, 2, 5)), (8, 5, 1, 1, None, None),
        (9, 6, 1, 1, 100, None),
    ]
    short, long = (
        {r["customer_id"]: r["projected_amount"] for r in customer_lifetime_value(facts(spark, rows), months=m).collect()}
        for m in (3, 12)
    )
    assert long[2] > long[1] > long[3] > 0 == long[4] == long[5] == long[6]
    assert all(long[c] >= short[c] for c in long)


def test_top_tenth_spends_more_in_the_next_year(spark):
    tables = PaymentTables(spark, os.path.join(data_root(), "sf0.01"))
    found = customer_lifetime_value(tables.fact(2019).distinct(), "2019-12-31")
    later = tables.fact(2020).distinct().where("status_id = 1").groupBy("customer_id").agg(F.sum("charged_amount").alias("spent"))
    rows = found.join(later, "customer_id", "left").orderBy(F.desc("projected_amount")).select("spent").collect()
    spent, tenth = [r["spent"] or 0 for r in rows], len(rows) // 10
    assert sum(spent[:tenth]) / tenth > 2 * sum(spent[tenth:]) / (len(spent) - tenth)
