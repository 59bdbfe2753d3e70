"""Runnable jobs: each reads the payment tables of one folder and runs one analysis.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet`` (``fact_transaction_2019``, ``fact_transaction_2020``,
``dim_scenario``, ``dim_status``, ``segment_scores``), and returns a DataFrame.
Jobs that also write results put them in a fresh folder under the session's
``spark.checkpoint.dir``. Those that take ``out_dir`` write there instead, and a
second run with the same folder replaces the first one's tables or, for streams,
goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.plans import (
    billing,
    customers,
    distribution,
    history,
    incremental,
    lifetime,
    models,
    publish,
    quality,
    recommendations,
    retention,
    rfm,
    spend,
    trends,
)
from payscope.streaming import jobs as streams
from payscope.sources import ingest
from payscope.sources import lookup as lookups
from payscope.sources.tables import PaymentTables, enrich
from payscope.session import new_work_dir, shuffle_partitions


def _tables(spark: SparkSession, data_dir: str) -> PaymentTables:
    return PaymentTables(spark, data_dir)


# ---- the seven core analyses -------------------------------------------------


def top_percent_failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.top_percent_failed_payments(t.fact(2019), t.scenario, t.status)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.top_customers_by_spend(t.fact(2020), t.scenario, t.status)


def customers_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.customers_vs_average(t.fact(2020), t.scenario, t.status)


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.monthly_category_trend(t.stacked(), t.scenario)


def subcategory_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.subcategory_trend_pivot(t.stacked(), t.scenario)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention_matrix(t.fact(2019), t.scenario)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    scores = rfm.rfm_scores(rfm.rfm_metrics(t.distinct_rows(rfm.METRICS_CLUSTERING)))
    return rfm.rfm_segments(scores, t.segment_scores)


# ---- stages of the core analyses ---------------------------------------------


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.customer_spend(t.fact(2020), t.scenario, t.status)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = enrich(t.facts_by_year(), t.scenario, t.status)
    return out.select(
        "transaction_id", "customer_id", "scenario_id", "status_id", "charged_amount",
        "transaction_time", "source_year", "transaction_type", "category", "sub_category",
        "status_description",
    )


def union_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).distinct_rows()


def load_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lookup, write it under the work folder and return the written table."""
    t = _tables(spark, data_dir)
    cleaned = lookups.clean_segment_lookup(t.segment_scores)
    path = new_work_dir(spark, "segment_lookup")
    lookups.write_lookup(cleaned, path)
    return spark.read.parquet(path)


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_assignment(t.fact(2019), t.scenario)


def cohort_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_active_counts(t.fact(2019), t.scenario)


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.retention_rates(t.fact(2019), t.scenario)


def retention_rates_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.retention_rates_first_value(t.fact(2019), t.scenario)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        "rfm_overall",
    )


# ---- further spend, trend, cohort and RFM analyses ---------------------------


def failed_payments_top_percent_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.failed_payments_top_percent_by_month(t.stacked(), t.scenario, t.status)


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.top_customers_per_category(t.distinct_rows(rfm.METRICS_CLUSTERING), t.scenario)


def customers_vs_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return spend.customers_vs_category_average(t.distinct_rows(), t.scenario)


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.customer_spend_deciles(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.customer_spend_rank(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))


def top_transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.top_transactions_per_customer(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_active_customers(_tables(spark, data_dir).stacked())


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.new_vs_returning_customers(_tables(spark, data_dir).stacked())


def daily_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_transaction_counts(_tables(spark, data_dir).stacked())


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hourly_activity_profile(_tables(spark, data_dir).stacked())


def monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.monthly_category_summary(t.stacked(), t.scenario)


def monthly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.monthly_failure_rate(t.stacked(), t.scenario)


def failure_rate_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.failure_rate_by_scenario(t.stacked(), t.scenario)


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.year_over_year_monthly(t.stacked(), t.scenario)


def cumulative_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.cumulative_monthly_spend(t.stacked(), t.scenario)


def subcategory_amount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return trends.subcategory_amount_pivot(t.stacked(), t.scenario)


def cohort_retention_two_years(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention_two_years(t.stacked(), t.scenario)


def cohort_retention_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention_by_subcategory(t.fact(2019), t.scenario)


def cohort_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_revenue_matrix(t.fact(2019), t.scenario)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_segments(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_score_distribution(rfm.rfm_scores(rfm.rfm_metrics(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))))


def rfm_code_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rfm.rfm_code_transition(t.fact(2019), t.fact(2020))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rfm.rfm_segment_migration(t.fact(2019), t.fact(2020), t.segment_scores)


def customer_rfm_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated history of every customer's RFM code over 24 month-ends; return the table."""
    path = out_dir or new_work_dir(spark, "customer_rfm_history")
    found = history.customer_rfm_history(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.approx_rfm_scores(rfm.rfm_metrics(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING)))


# ---- data quality and ingestion -------------------------------------------------


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_transaction_ids(_tables(spark, data_dir).facts_by_year())


def latest_transaction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve repeated ids, write the result clustered by transaction_id, return it."""
    resolved = quality.latest_transaction_status(_tables(spark, data_dir).stacked())
    path = new_work_dir(spark, "latest_transactions")
    quality.write_keyed_table(resolved, path, "transaction_id", shuffle_partitions(spark))
    return spark.read.parquet(path)


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arriving_rows(_tables(spark, data_dir).facts_by_year())


def unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.unknown_dimension_keys(t.facts_by_year(), t.scenario, t.status)


def dimension_label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.dimension_label_anomalies(t.scenario, t.status)


def segment_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segment_lookup_conflicts(_tables(spark, data_dir).segment_scores)


def suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suspect_amounts(_tables(spark, data_dir).facts_by_year())


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.validate_transactions(t.facts_by_year(), t.scenario, t.status, t.years)


def scenario_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.scenario_coverage(t.stacked(), t.scenario)


def load_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest both yearly tables into one year-partitioned table and return it."""
    path = out_dir or new_work_dir(spark, "transactions")
    t = _tables(spark, data_dir)
    ingest.load_transactions(t.facts_by_year(), path, t.years)
    return ingest.read_transactions(spark, path)


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split rows into clean and quarantined tables; return the quarantined rows."""
    base = out_dir or new_work_dir(spark, "quarantine")
    t = _tables(spark, data_dir)
    ingest.write_quarantine(t.facts_by_year(), f"{base}/clean", f"{base}/quarantined", t.years)
    return ingest.read_quarantined(spark, f"{base}/quarantined")


def build_trusted_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one labelled row per transaction, and unusable rows apart; return the former.

    A second run into the same ``out_dir`` replaces the first one's tables.
    """
    t = _tables(spark, data_dir)
    path = out_dir or new_work_dir(spark, "trusted_transactions")
    return ingest.build_trusted_transactions(t.facts_by_year(), t.scenario, t.status, path)


# ---- customers and distributions ------------------------------------------------


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return customers.customer_profile(t.stacked(), t.scenario)


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return customers.customer_category_spend(t.stacked(), t.scenario)


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return customers.churned_customers(t.fact(2019), t.fact(2020))


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rolling_spend(_tables(spark, data_dir).stacked())


def payment_retry_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.payment_retry_success(_tables(spark, data_dir).stacked())


def acquisition_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return customers.acquisition_scenarios(t.stacked(), t.scenario)


def next_service_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three services that each paying customer is most likely to take up next."""
    t = _tables(spark, data_dir)
    return recommendations.recommend_services(recommendations.paid_services(t.stacked(), t.scenario))


def bill_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return billing.bill_payment_streaks(t.stacked(), t.scenario)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.customer_lifetime_value(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING))


def median_amount_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return distribution.median_amount_by_subcategory(t.stacked(), t.scenario)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return distribution.approx_amount_quantiles(t.stacked(), t.scenario)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_monthly_active_customers(_tables(spark, data_dir).stacked())


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_heavy_customers(_tables(spark, data_dir).stacked())


# ---- streaming and incremental ------------------------------------------------------


def stream_monthly_billing_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming trend over the folder's fact files until caught up; return the result table."""
    t = _tables(spark, data_dir)
    base = out_dir or new_work_dir(spark, "stream_billing_trend")
    streams.start_monthly_billing_trend(
        spark, data_dir, t.scenario, f"{base}/result", f"{base}/checkpoint"
    ).awaitTermination()
    return streams.read_monthly_billing_trend(spark, f"{base}/result")


def stream_customer_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or new_work_dir(spark, "stream_customer_spend")
    for q in streams.start_customer_spend(spark, data_dir, f"{base}/result", f"{base}/checkpoint"):
        q.awaitTermination()
    return streams.read_customer_spend(spark, f"{base}/result")


def stream_hourly_status_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or new_work_dir(spark, "stream_hourly_status")
    streams.start_hourly_status_counts(
        spark, data_dir, f"{base}/result", f"{base}/checkpoint"
    ).awaitTermination()
    return streams.read_hourly_status_counts(spark, f"{base}/result")


def stream_failed_payment_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch the folder's transactions until caught up; return each scenario's failure rates.

    A restart with the same ``out_dir`` goes on where the last run stopped.
    """
    t = _tables(spark, data_dir)
    base = out_dir or new_work_dir(spark, "stream_failed_payments")
    streams.start_failed_payment_alerts(
        spark, data_dir, t.scenario, t.status, f"{base}/result", f"{base}/checkpoint"
    ).awaitTermination()
    return streams.read_failed_payment_alerts(spark, f"{base}/result")


def upsert_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a customer RFM table by merging one month after the other; return the final table.

    Each merge reads the transactions of its own month alone.
    """
    base = new_work_dir(spark, "customer_rfm")
    for name, rows in incremental.monthly_batches(_tables(spark, data_dir).stacked()):
        incremental.merge_batch(spark, base, rows, name)
    return incremental.read_customer_rfm(spark, base)


# ---- models and publishing --------------------------------------------------------------


def rfm_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rfm_kmeans_clusters(rfm.rfm_metrics(_tables(spark, data_dir).distinct_rows(rfm.METRICS_CLUSTERING)))


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return models.churn_propensity(models.churn_features(t.fact(2019), t.fact(2020)))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return models.monthly_volume_forecast(t.stacked(), t.scenario)


def publish_analysis_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven core analyses to folders under the work folder; list them."""
    out = new_work_dir(spark, "published")
    return publish.publish_analysis_results(spark, _tables(spark, data_dir), out)
