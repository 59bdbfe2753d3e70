"""Results do not depend on the session time zone or on input partitioning."""

import os

import pytest

from payscope import jobs
from payscope.plans import customers, retention, rfm, trends
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (jobs.hourly_activity_profile, trends.HOURLY_ACTIVITY_PROFILE_SQL),
    (jobs.monthly_category_trend, trends.MONTHLY_CATEGORY_TREND_SQL),
    (jobs.customer_rolling_spend, customers.CUSTOMER_ROLLING_SPEND_SQL),
    (jobs.payment_retry_success, customers.PAYMENT_RETRY_SUCCESS_SQL),
    (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    (jobs.cohort_retention_matrix, retention.COHORT_RETENTION_MATRIX_SQL),
]


@pytest.fixture
def shifted(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_under_other_zone_and_splits(shifted, job, sql):
    d = os.path.join(data_root(), "sf0.001")
    assert_same(job(shifted, d), d, sql)


def test_cross_analysis_invariants(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    d = os.path.join(data_root(), "sf0.01")
    for row in jobs.cohort_retention_matrix(spark, d).collect():
        assert row.m0 == Decimal("1.0000")
        assert all(v is None or Decimal(0) <= v <= Decimal(1) for v in list(row)[1:])
    trend = {(r.year, r.month): r.number_trans for r in jobs.monthly_category_trend(spark, d).collect()}
    pivot = jobs.subcategory_trend_pivot(spark, d).collect()
    assert {(r.year, r.month) for r in pivot} == set(trend)
    for r in pivot:
        assert sum(v or 0 for v in (r.electricity, r.internet, r.water)) <= trend[(r.year, r.month)]
    segments = jobs.rfm_segments(spark, d)
    scores = jobs.rfm_scores(spark, d)
    lookup = spark.read.parquet(os.path.join(d, "segment_scores.parquet"))
    matches = lookup.groupBy("scores").agg(F.count(F.lit(1)).alias("k"))
    expected = scores.join(matches, scores["rfm_overall"] == matches["scores"], "left").agg(
        F.sum(F.coalesce(F.col("k"), F.lit(1)))
    ).first()[0]
    assert segments.count() == expected
