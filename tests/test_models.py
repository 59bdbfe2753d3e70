"""Models checked against brute-force or held-out evaluation."""

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from payscope import jobs
from payscope.plans import models, rfm
from payscope.sources.tables import PaymentTables
from tests.conftest import data_root


def test_kmeans_assigns_nearest_centre(spark):
    out = jobs.rfm_kmeans_clusters(spark, os.path.join(data_root(), "sf0.01")).collect()
    pts = np.array([[r.recency_scaled, r.frequency_scaled, r.monetary_scaled] for r in out])
    labels = np.array([r.cluster for r in out])
    centres = np.array([pts[labels == k].mean(axis=0) for k in sorted(set(labels))])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    # Lloyd's algorithm converged: almost every point sits with its nearest centre.
    assert (d.argmin(axis=1) == labels).mean() > 0.97


def test_churn_model_beats_chance_on_held_out_customers(spark):
    t = PaymentTables(spark, os.path.join(data_root(), "sf0.01"))
    feats = models.churn_features(t.fact(2019), t.fact(2020))
    train, test = feats.randomSplit([0.7, 0.3], seed=3)
    model = models.fit_churn_model(train)
    scored = models.churn_propensity(test, model).withColumn("label", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(scored)
    assert auc > 0.7


def test_churn_features_are_computed_once(spark):
    scored = jobs.churn_propensity(spark, os.path.join(data_root(), "sf0.001"))
    assert "Aggregate" not in scored._jdf.queryExecution().executedPlan().toString()


def test_forecast_matches_least_squares(spark):
    d = os.path.join(data_root(), "sf0.001")
    t = PaymentTables(spark, d)
    out = models.monthly_volume_forecast(t.stacked(), t.scenario, horizon=2).collect()
    rows = t.distinct_rows().filter("status_id = 1 AND year(transaction_time) IN (2019, 2020)").join(
        t.scenario.select("scenario_id", "category"), "scenario_id", "left"
    ).groupBy("category", ((F.year("transaction_time") - 2019) * 12 + F.month("transaction_time") - 1).alias("t")).count().collect()
    series = {}
    for r in rows:
        series.setdefault(r.category, np.zeros(24))[r.t] = r["count"]
    for r in out:
        slope, intercept = np.polyfit(np.arange(24), series[r.category], 1)
        assert abs(r.slope - slope) < 1e-6 and abs(r.intercept - intercept) < 1e-6


def test_models_on_empty_input_return_empty_results(spark):
    from tests.helpers import facts, scenario

    empty = facts(spark, [])
    clusters = models.rfm_kmeans_clusters(rfm.rfm_metrics(empty))
    assert clusters.count() == 0 and "cluster" in clusters.columns
    churn = models.churn_propensity(models.churn_features(empty, empty))
    assert churn.count() == 0 and "churn_probability" in churn.columns
    forecast = models.monthly_volume_forecast(empty, scenario(spark))
    assert forecast.count() == 0
