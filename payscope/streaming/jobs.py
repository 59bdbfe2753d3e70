"""Streaming analyses: monthly Billing trend, customer spend and hourly status counts.

Sources are the yearly fact files of a folder read as a file stream with the
declared schema; any order or split into micro-batches gives the same final
result. Progress and operator state live in the checkpoint location, so a
stopped query restarts where it left off; results go to keyed logs
(``payscope.streaming.keyed_log``) whose per-batch folders make replays
idempotent.

No watermark is set, because late rows must still count; operator state then
grows with the distinct rows kept. On large inputs configure the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscope.functions.decimals import rounded_ratio
from payscope.plans.sqltext import ratio_sql
from payscope.schemas import FACT_COLUMNS, FACT_SCHEMA, SUCCESS_STATUS_ID
from payscope.streaming import keyed_log

SUCCESS = SUCCESS_STATUS_ID
FACT_FILES = "fact_transaction_*.parquet"


def fact_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Transactions as a stream of the folder's yearly fact tables.

    The path glob matches the yearly tables whether each is one file or a
    folder of part files; new files are picked up as they arrive. A micro-batch
    takes all files that have arrived unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(FACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{FACT_FILES}")


def _run(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: keyed_log.write_update(df, out_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- monthly Billing trend ---------------------------------------------------------


def billing_trend_updates(facts: DataFrame, scenario: DataFrame, category: str = "Billing") -> DataFrame:
    """Running monthly count of distinct successful rows of one category (update mode)."""
    ids = scenario.filter(F.col("category") == category).select("scenario_id")
    kept = facts.filter(F.col("status_id") == SUCCESS).join(ids, "scenario_id", "left_semi")
    distinct = kept.dropDuplicates(list(FACT_COLUMNS))
    return distinct.groupBy(
        F.year("transaction_time").alias("year"), F.month("transaction_time").alias("month")
    ).agg(
        F.count("transaction_id").alias("number_trans"),
        F.min("transaction_time").alias("_first"),
    )


def start_monthly_billing_trend(
    spark: SparkSession, source_dir: str, scenario: DataFrame, out_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    return _run(billing_trend_updates(fact_stream(spark, source_dir), scenario), out_path, checkpoint, available_now)


def read_monthly_billing_trend(spark: SparkSession, out_path: str) -> DataFrame:
    cur = keyed_log.read_current(spark, out_path, ["year", "month"], ["number_trans", "_first"])
    return cur.select(
        "year", "month", F.date_format("_first", "yyyyMM").alias("time_calendar"), "number_trans"
    )


# ---- customer spend ------------------------------------------------------------------


def customer_id_updates(facts: DataFrame) -> DataFrame:
    """Running distinct successful transaction ids per customer."""
    kept = facts.filter(
        (F.col("status_id") == SUCCESS)
        & F.col("customer_id").isNotNull()
        & F.col("transaction_id").isNotNull()
    )
    pairs = kept.dropDuplicates(["customer_id", "transaction_id"])
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))


def customer_amount_updates(facts: DataFrame) -> DataFrame:
    """Running spend and last activity per customer over distinct successful rows."""
    kept = facts.filter((F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull())
    distinct = kept.dropDuplicates(list(FACT_COLUMNS))
    return distinct.groupBy("customer_id").agg(
        F.sum("charged_amount").alias("total_amount"),
        F.max("transaction_time").alias("last_time"),
    )


def start_customer_spend(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Two stateful queries, each upserting changed customers into its keyed log."""
    return [
        _run(customer_id_updates(fact_stream(spark, source_dir)), f"{out_path}/ids", f"{checkpoint}/ids", available_now),
        _run(customer_amount_updates(fact_stream(spark, source_dir)), f"{out_path}/amounts", f"{checkpoint}/amounts", available_now),
    ]


def read_customer_spend(spark: SparkSession, out_path: str) -> DataFrame:
    ids = keyed_log.read_current(spark, f"{out_path}/ids", ["customer_id"], ["transactions"])
    amounts = keyed_log.read_current(
        spark, f"{out_path}/amounts", ["customer_id"], ["total_amount", "last_time"]
    )
    joined = amounts.join(ids, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions"),
        "total_amount",
        "last_time",
    )


# ---- hourly status counts ------------------------------------------------------------


def hourly_status_updates(facts: DataFrame) -> DataFrame:
    """Running transactions and amount per hour window and status (copies count)."""
    rows = facts.filter(F.col("transaction_time").isNotNull())
    return rows.groupBy(
        F.window("transaction_time", "1 hour").start.alias("window_start"), "status_id"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("charged_amount").alias("amount"))


def start_hourly_status_counts(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return _run(hourly_status_updates(fact_stream(spark, source_dir)), out_path, checkpoint, available_now)


def read_hourly_status_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return keyed_log.read_current(
        spark, out_path, ["window_start", "status_id"], ["transactions", "amount"]
    )


# ---- failed payment alerts -----------------------------------------------------------


def failed_payment_updates(
    facts: DataFrame, scenario: DataFrame, status: DataFrame, slide: str = "15 minutes"
) -> DataFrame:
    """Running attempts and failures of each payment scenario per sliding hour (copies count)."""
    payments = scenario.where(F.col("transaction_type") == "Payment").select("scenario_id")
    outcomes = status.where(F.col("status_description").isNotNull()).select(
        "status_id", (F.col("status_description") != "Success").cast("long").alias("failed")
    )
    attempts = facts.where(F.col("transaction_time").isNotNull()).join(payments, "scenario_id").join(outcomes, "status_id")
    return attempts.groupBy(
        F.window("transaction_time", "1 hour", slide).start.alias("window_start"), "scenario_id"
    ).agg(F.count(F.lit(1)).alias("attempts"), F.sum("failed").alias("failed"))


def start_failed_payment_alerts(
    spark: SparkSession, source_dir: str, scenario: DataFrame, status: DataFrame, out_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    updates = failed_payment_updates(fact_stream(spark, source_dir), scenario, status)
    return _run(updates, out_path, checkpoint, available_now)


def read_failed_payment_alerts(spark: SparkSession, out_path: str, threshold: str = "0.25") -> DataFrame:
    """Failure rates so far, flagged where the exact rate reaches ``threshold``."""
    keys, counts = ["window_start", "scenario_id"], ["attempts", "failed"]
    return keyed_log.read_current(spark, out_path, keys, counts).select(
        *keys,
        *counts,
        rounded_ratio(F.col("failed"), F.col("attempts")).alias("failure_rate"),
        (F.col("failed") >= F.col("attempts") * F.lit(Decimal(threshold))).alias("alert"),
    )


STREAM_FAILED_PAYMENT_ALERTS_SQL = f"""
SELECT window_start, scenario_id, attempts, failed, {ratio_sql("failed", "attempts", 4, 10)} AS failure_rate,
       4 * failed >= attempts AS alert
FROM (
  SELECT time_bucket(INTERVAL 15 MINUTE, f.transaction_time) - to_minutes(15 * w.back) AS window_start, f.scenario_id,
         count(*) AS attempts, count(*) FILTER (t.status_description <> 'Success') AS failed
  FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
  JOIN dim_scenario s USING (scenario_id) JOIN dim_status t USING (status_id), range(4) w(back)
  WHERE f.transaction_time IS NOT NULL AND s.transaction_type = 'Payment' AND t.status_description IS NOT NULL
  GROUP BY 1, 2)
"""

STREAM_MONTHLY_BILLING_TREND_SQL = """
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
       strftime(min(f.transaction_time), '%Y%m') AS time_calendar, count(f.transaction_id) AS number_trans
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2
"""

STREAM_CUSTOMER_SPEND_SQL = """
SELECT customer_id, count(DISTINCT transaction_id) AS transactions,
       CAST(sum(charged_amount) AS BIGINT) AS total_amount, max(transaction_time) AS last_time
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
WHERE status_id = 1 AND customer_id IS NOT NULL
GROUP BY customer_id
"""

STREAM_HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', transaction_time) AS window_start, status_id, count(*) AS transactions,
       CAST(sum(charged_amount) AS BIGINT) AS amount
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
WHERE transaction_time IS NOT NULL
GROUP BY 1, 2
"""
