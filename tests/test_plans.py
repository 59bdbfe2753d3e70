"""Physical plans: dimensions broadcast, no Python evaluation, no single-partition windows."""

import os

from payscope import jobs
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_distributed_and_jvm_side(spark):
    d = os.path.join(data_root(), "sf0.001")
    for fn in (jobs.monthly_category_trend, jobs.rfm_segments, jobs.cohort_retention_matrix,
               jobs.top_percent_failed_payments, jobs.customer_spend_deciles):
        plan = _plan(fn(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan, fn.__name__


def test_dimensions_are_broadcast(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.top_customers_by_spend(spark, d))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_status_filter_reaches_the_scan(spark):
    d = os.path.join(data_root(), "sf0.001")
    for fn in (jobs.monthly_category_trend, jobs.rfm_metrics, jobs.monthly_active_customers):
        plan = _formatted(fn(spark, d))
        assert "EqualTo(status_id,1)" in plan, fn.__name__


def test_scans_read_only_needed_columns(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _formatted(jobs.monthly_active_customers(spark, d))
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema") and "transaction_id" in line]
    assert schemas and all("charged_amount" not in s and "scenario_id" not in s for s in schemas)


def test_year_restriction_reaches_the_scan_as_a_time_range(spark):
    d = os.path.join(data_root(), "sf0.001")
    for fn in (jobs.cohort_retention_matrix, jobs.year_over_year_monthly):
        plan = _formatted(fn(spark, d))
        pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters") and "transaction_time" in line]
        assert pushed and all("GreaterThanOrEqual(transaction_time" in p and "LessThan(transaction_time" in p for p in pushed), fn.__name__
