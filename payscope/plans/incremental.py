"""Incremental RFM metrics: merge batches of transactions into a table keyed by customer.

Every merge reduces its batch to a ledger of (customer, transaction id) in a
folder of its own and publishes a new version of the table. A version names the
ledgers that it includes, one for each batch, so merging a batch again replaces
what it held before.

A batch that is new adds to the metrics in the table. To count no id twice, it
looks up earlier ids that lie near its own: in the same short stretches of numbers.
As ids rise with time, in one series or in several, these are few, and a merge
shuffles as much after many batches as after few.
A batch that replaces another recomputes the customers of both from all ledgers.

Nothing counts until its version is appended to the log:
what a failed merge leaves behind belongs to no version and is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.calendar import days_until
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.session import written
from payscope.sources.tables import broadcast_if_small

SUCCESS = SUCCESS_STATUS_ID
METRIC_COLUMNS = ("customer_id", "recency", "frequency", "monetary")
LEDGER_SCHEMA = (
    "customer_id bigint, transaction_id bigint, amount bigint, last_time timestamp_ntz"
)
LEDGER_KEYS = ("customer_id", "transaction_id")
STATE_COLUMNS = ("customer_id", "last_time", "frequency", "monetary")
# Ids that differ in these lowest bits alone form a stretch.
STRETCH_BITS = 12
LOG_SCHEMA = "version int, batch string, ledger string, first_id bigint, last_id bigint"


def _paths(table_dir: str) -> tuple[str, str, str]:
    return f"{table_dir}/ledger", f"{table_dir}/versions", f"{table_dir}/version_log"


class Ledger(NamedTuple):
    """A batch's folder and the range of its transaction ids (None without any)."""

    name: str
    first_id: int | None
    last_id: int | None

    def overlaps(self, other: Ledger) -> bool:
        if self.first_id is None or other.first_id is None:
            return False
        return self.first_id <= other.last_id and other.first_id <= self.last_id


def _current_ledgers(spark: SparkSession, table_dir: str) -> tuple[int | None, dict[str, Ledger]]:
    """(current version, the ledger of each batch that it includes)."""
    _, _, log = _paths(table_dir)
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(log)
        newest = rows.withColumn("newest", F.max("version").over(Window.partitionBy()))
        found = newest.where("version = newest").collect()
    except Exception as err:  # no version log yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None, {}
        raise
    ledgers = {r["batch"]: Ledger(r["ledger"], r["first_id"], r["last_id"]) for r in found}
    return (found[0]["version"] if found else None), ledgers


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    return _current_ledgers(spark, table_dir)[0]


def read_customer_rfm(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The current table (or a given version): one row per customer with its metrics."""
    version = current_version(spark, table_dir) if version is None else version
    _, versions, _ = _paths(table_dir)
    if version is None:
        return spark.createDataFrame(
            [], "customer_id bigint, recency int, frequency bigint, monetary bigint"
        )
    return spark.read.parquet(f"{versions}/v={version}").select(*METRIC_COLUMNS)


def batch_contribution(rows: DataFrame) -> DataFrame:
    """Distinct successful rows of a batch, reduced per customer and transaction id.

    Whole-row copies share a time and hence a batch, so de-duplicating within
    each batch de-duplicates globally.
    """
    kept = rows.filter((F.col("status_id") == SUCCESS) & F.col("customer_id").isNotNull())
    kept = kept.repartition("customer_id", "transaction_id").distinct()
    return kept.groupBy("customer_id", "transaction_id").agg(
        F.sum("charged_amount").alias("amount"), F.max("transaction_time").alias("last_time")
    )


def _touched_metrics(ledger: DataFrame, touched: DataFrame) -> DataFrame:
    """Metrics from ``ledger`` of the customers in ``touched``.

    Marks travel through the same aggregation instead of a join, so a customer
    with very many transactions is combined before any shuffle on the customer.
    """
    marks = touched.select("customer_id", F.lit(True).alias("touched"))
    by_id = (
        ledger.withColumn("touched", F.lit(False))
        .unionByName(marks, allowMissingColumns=True)
        .groupBy("customer_id", "transaction_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.max("last_time").alias("last_time"),
            F.max("touched").alias("touched"),
            F.min("touched").alias("only_marks"),
        )
    )
    return (
        by_id.groupBy("customer_id")
        .agg(
            F.max("last_time").alias("last_time"),
            F.count("transaction_id").alias("frequency"),
            F.sum("amount").alias("monetary"),
            F.max("touched").alias("touched"),
            F.min("only_marks").alias("only_marks"),
        )
        .where("touched and not only_marks")
        .select(*STATE_COLUMNS)
    )


def _stretch() -> Column:
    return F.shiftright("transaction_id", STRETCH_BITS).alias("stretch")


def _near_ids(ledger: DataFrame, earlier: DataFrame) -> DataFrame:
    """The keys in ``earlier`` whose transaction ids share a stretch with one of ``ledger``."""
    stretches = written(ledger.select(_stretch()).distinct(), "id-stretches")
    ids = earlier.select(*LEDGER_KEYS, _stretch())
    return ids.join(broadcast_if_small(stretches), "stretch", "left_semi").select(*LEDGER_KEYS)


def _added_metrics(ledger: DataFrame, earlier: DataFrame) -> DataFrame:
    """What a new batch adds, in rows to be added up by customer; ids in ``earlier`` are counted already."""
    one = F.col("transaction_id").isNotNull().cast("bigint")
    added = ledger.select("customer_id", "last_time", one.alias("frequency"), F.col("amount").alias("monetary"))
    if earlier.isEmpty():
        return added
    known = broadcast_if_small(written(_near_ids(ledger, earlier).distinct(), "known-ids"))
    again = ledger.select(*LEDGER_KEYS).join(known, [*LEDGER_KEYS], "left_semi")
    counted = again.select("customer_id", F.lit(-1).cast("bigint").alias("frequency"))
    return added.unionByName(counted, allowMissingColumns=True)


def merge_batch(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    batch_key: str,
    as_of: str | dt.date = "2020-12-31",
) -> int:
    """Merge one batch of delivered rows under the name ``batch_key``; returns the new version.

    A batch merged again recomputes every customer in it and every customer in
    what it replaces, so one who is missing from a corrected delivery loses what
    the first delivery added. Recency counts up to ``as_of`` for all customers.
    """
    ledgers, versions, log = _paths(table_dir)
    previous, included = _current_ledgers(spark, table_dir)

    def read(found: list[Ledger]) -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(*(f"{ledgers}/{each.name}" for each in found))

    name = f"{batch_key}-{uuid.uuid4().hex[:12]}"
    # Sorted by id, so that later merges can skip what lies outside their range.
    batch_contribution(batch).sortWithinPartitions("transaction_id").write.parquet(f"{ledgers}/{name}")
    own = Ledger(name, None, None)
    own = Ledger(name, *read([own]).agg(F.min("transaction_id"), F.max("transaction_id")).first())
    table = None if previous is None else spark.read.parquet(f"{versions}/v={previous}").select(*STATE_COLUMNS)
    if batch_key in included:
        touched = read([own, included[batch_key]]).select("customer_id").distinct()
        current = _touched_metrics(read([*({**included, batch_key: own}).values()]), touched)
        merged = table.join(touched, "customer_id", "left_anti").unionByName(current)
    else:
        near = [each for each in included.values() if own.overlaps(each)]
        earlier = read(near or [own]).where(
            F.col("transaction_id").between(own.first_id, own.last_id) if near else F.lit(False)
        )
        added = _added_metrics(read([own]), earlier)
        merged = (added if table is None else table.unionByName(added)).groupBy("customer_id").agg(
            F.max("last_time").alias("last_time"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
        )
    included = {**included, batch_key: own}
    version = 0 if previous is None else previous + 1
    merged.withColumn("recency", days_until(F.col("last_time"), as_of)).write.mode("overwrite").parquet(
        f"{versions}/v={version}"
    )
    entries = [(version, key, *ledger) for key, ledger in included.items()]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return version


def monthly_batches(stacked: DataFrame) -> list[tuple[str, DataFrame]]:
    """Delivered rows split by calendar month of their time; NULL times form one more batch.

    Only the month keys (a few dozen) are collected; each batch is a half-open
    time range, which the Parquet scan can push down.
    """
    months = stacked.select(
        F.year("transaction_time").alias("y"), F.month("transaction_time").alias("m")
    ).distinct().collect()
    out = []
    for y, m in sorted((r["y"], r["m"]) for r in months if r["y"] is not None):
        start = dt.datetime(y, m, 1)
        end = dt.datetime(y + (m // 12), m % 12 + 1, 1)
        rows = stacked.filter(
            (F.col("transaction_time") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("transaction_time") < F.lit(end).cast("timestamp_ntz"))
        )
        out.append((f"month_{y:04d}_{m:02d}", rows))
    if any(r["y"] is None for r in months):
        out.append(("no_time", stacked.filter(F.col("transaction_time").isNull())))
    return out


UPSERT_CUSTOMER_RFM_SQL = """
SELECT customer_id,
       CAST(DATE '2020-12-31' - CAST(max(transaction_time) AS DATE) AS INTEGER) AS recency,
       count(DISTINCT transaction_id) AS frequency,
       CAST(sum(charged_amount) AS BIGINT) AS monetary
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
WHERE status_id = 1 AND customer_id IS NOT NULL GROUP BY customer_id
"""
