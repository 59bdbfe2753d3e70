"""Models on customer behaviour: RFM clusters, churn propensity and a monthly
volume forecast, all trained and scored as Spark jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.session import written
from payscope.functions.calendar import days_until, inside_years
from payscope.schemas import SUCCESS_STATUS_ID

SUCCESS = SUCCESS_STATUS_ID


def _log1p_nonneg(col: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0)))


def rfm_kmeans_clusters(metrics: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster customers on standardised recency, log frequency and log spend (k-means).

    Customers without a recency (no dated transaction) count as the least recent. The
    output carries each customer's cluster, its scaled features and the
    squared distance to the cluster centre.
    """
    rows = written(metrics.filter(F.col("customer_id").isNotNull()), "rfm-metrics")
    longest = rows.agg(F.max("recency").alias("recency")).first()["recency"] or 0
    rows = rows.withColumns(
        {
            "_r": F.coalesce("recency", F.lit(longest)).cast("double"),
            "_f": _log1p_nonneg("frequency"),
            "_m": _log1p_nonneg("monetary"),
        }
    )
    if rows.isEmpty():
        return rows.select(
            "customer_id",
            "recency",
            "frequency",
            "monetary",
            F.lit(None).cast("int").alias("cluster"),
            *[F.lit(None).cast("double").alias(c) for c in ("recency_scaled", "frequency_scaled", "monetary_scaled", "distance_sq")],
        )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(rows)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(rows).withColumn("_x", vector_to_array("features"))
    center_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    dist = F.aggregate(
        F.zip_with(F.col("_x"), F.element_at(center_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.col("cluster").cast("int"),
        F.col("_x")[0].alias("recency_scaled"),
        F.col("_x")[1].alias("frequency_scaled"),
        F.col("_x")[2].alias("monetary_scaled"),
        dist.alias("distance_sq"),
    )


def churn_features(fact_2019: DataFrame, fact_2020: DataFrame) -> DataFrame:
    """Per 2019 successful customer: 2019 behaviour features and the churn label.

    The label is 1 when the customer has no successful row in the 2020 table.
    """
    kept_2019 = fact_2019.filter(
        (F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull()
    ).distinct()
    attempts = fact_2019.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("attempts_2019"),
        F.count(F.when(F.col("status_id") != SUCCESS, 1)).alias("failures_2019"),
    )
    per = kept_2019.groupBy("customer_id").agg(
        days_until(F.max("transaction_time"), "2019-12-31").alias("recency_2019"),
        F.countDistinct("transaction_id").alias("frequency_2019"),
        F.coalesce(F.sum("charged_amount"), F.lit(0)).alias("monetary_2019"),
        F.countDistinct(F.month("transaction_time")).alias("active_months_2019"),
        F.countDistinct("scenario_id").alias("scenarios_2019"),
    )
    active_2020 = fact_2020.filter(
        (F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull()
    ).select("customer_id").distinct().withColumn("_active", F.lit(1))
    out = per.join(attempts, "customer_id", "left").join(active_2020, "customer_id", "left")
    return out.withColumn("churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active")


CHURN_FEATURES = (
    "recency_2019",
    "frequency_2019",
    "monetary_2019",
    "active_months_2019",
    "scenarios_2019",
    "attempts_2019",
    "failures_2019",
)


def _churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_{c}" for c in CHURN_FEATURES], outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01),
        ]
    )


def _prepared(features: DataFrame) -> DataFrame:
    cols = {}
    for c in CHURN_FEATURES:
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        if c in ("frequency_2019", "monetary_2019", "attempts_2019", "failures_2019"):
            value = F.log1p(F.greatest(value, F.lit(0.0)))
        cols[f"_{c}"] = value
    return features.withColumns(cols)


def fit_churn_model(features: DataFrame):
    return _churn_pipeline().fit(_prepared(features))


def churn_propensity(features: DataFrame, model=None) -> DataFrame:
    """Logistic-regression probability that a 2019 customer has no 2020 success.

    The features are written to the work folder, since scaling, fitting and scoring each read them.
    """
    prepared = _prepared(written(features, "churn-features"))
    if model is None and prepared.isEmpty():
        return prepared.select(
            "customer_id",
            *CHURN_FEATURES,
            F.col("churned").cast("int").alias("churned"),
            F.lit(None).cast("double").alias("churn_probability"),
        )
    model = model or _churn_pipeline().fit(prepared)
    scored = model.transform(prepared)
    return scored.select(
        "customer_id",
        *CHURN_FEATURES,
        F.col("churned").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def monthly_volume_forecast(
    stacked: DataFrame, scenario: DataFrame, horizon: int = 3, first_year: int = 2019, last_year: int = 2020
) -> DataFrame:
    """Least-squares linear trend per category on monthly successful counts, extended ``horizon`` months.

    The fit is closed-form from per-category sums, so it is one aggregation
    over the (small) monthly series; months without rows count as zero.
    """
    rows = stacked.filter(
        (F.col("status_id") == SUCCESS) & inside_years(F.col("transaction_time"), first_year, last_year)
    ).distinct()
    ids = scenario.select("scenario_id", "category")
    rows = rows.join(ids, "scenario_id", "left")
    idx = (F.year("transaction_time") - first_year) * 12 + F.month("transaction_time") - 1
    monthly = rows.groupBy("category", idx.alias("t")).agg(F.count(F.lit(1)).alias("y"))
    months = (last_year - first_year + 1) * 12
    # Months without rows add zero to every sum, so the time sums are constants.
    n = months
    st = sum(range(months))
    stt = sum(t * t for t in range(months))
    fit = monthly.groupBy("category").agg(
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty")
    )
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    fit = fit.withColumn("slope", slope.cast("double")).withColumn(
        "intercept", ((F.col("sy") - F.col("slope") * F.lit(st)) / F.lit(n)).cast("double")
    )
    ahead = F.explode(F.sequence(F.lit(months), F.lit(months + horizon - 1)))
    out = fit.withColumn("t", ahead).withColumn(
        "forecast", F.greatest(F.col("intercept") + F.col("slope") * F.col("t"), F.lit(0.0))
    )
    return out.select(
        "category",
        (F.floor(F.col("t") / 12) + first_year).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        F.col("forecast").alias("forecast_transactions"),
        "slope",
        "intercept",
    )
