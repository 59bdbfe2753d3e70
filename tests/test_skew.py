"""Busy customers are spread over tasks, and distinct counts don't copy rows."""

import os

import pytest
from pyspark.sql import functions as F

from payscope import jobs
from payscope.operators.joins import spread_join
from payscope.sources import tables
from tests.conftest import data_root


def _rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_deduplication_gives_each_task_few_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "DISTINCT_ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id % 100 as id")
    found = tables.distinct_clustered(rows, ("id",))
    assert found.rdd.getNumPartitions() == 20
    assert found.count() == 100


def test_join_spreads_a_key_with_half_the_rows(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    per_key = rows.groupBy("k").agg(F.min("id").alias("first"))
    held = {
        name: spark.conf.get(name)
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_join(rows, per_key, "k")
        sizes = _rows_by_task(joined)
        assert sum(sizes) == 40_000
        assert max(sizes) < 2.5 * 40_000 / 8
        wrong = joined.where(F.col("first") != F.when(F.col("k") == 0, 0).otherwise(F.col("id")))
        assert wrong.isEmpty()
    finally:
        for name, value in held.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job", [jobs.top_customers_by_spend, jobs.customer_profile, jobs.year_over_year_monthly]
)
def test_distinct_counts_do_not_copy_rows(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_trailing_totals_deal_rows_to_tasks_once(spark):
    plan = jobs.customer_rolling_spend(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution()
    above, _, _ = plan.executedPlan().toString().partition("Union")
    assert "Window" in above and "Exchange" not in above
