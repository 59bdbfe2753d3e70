"""Streaming jobs and incremental merges: restarts, replays and crashes lose or double count nothing."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from payscope import jobs
from payscope.plans import incremental, rfm
from payscope.sources.tables import PaymentTables
from payscope.streaming import jobs as streams
from payscope.streaming import keyed_log
from tests.compare import assert_same
from tests.conftest import data_root
from tests.helpers import facts, ts


def test_billing_trend_survives_restart_between_files(spark):
    src = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    shutil.copy(os.path.join(src, "fact_transaction_2020.parquet"), inbox)
    scen = PaymentTables(spark, src).scenario
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    streams.start_monthly_billing_trend(spark, inbox, scen, out, cp).awaitTermination()
    shutil.copy(os.path.join(src, "fact_transaction_2019.parquet"), inbox)
    streams.start_monthly_billing_trend(spark, inbox, scen, out, cp).awaitTermination()
    # A third start finds nothing new and changes nothing.
    streams.start_monthly_billing_trend(spark, inbox, scen, out, cp).awaitTermination()
    assert_same(streams.read_monthly_billing_trend(spark, out), src, streams.STREAM_MONTHLY_BILLING_TREND_SQL)


def test_keyed_log_replay_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="keyed-log-")
    a = spark.createDataFrame([(1, 10), (2, 5)], "k long, v long")
    b = spark.createDataFrame([(1, 12)], "k long, v long")
    keyed_log.write_update(a, path, 0)
    keyed_log.write_update(b, path, 1)
    keyed_log.write_update(b, path, 1)  # replayed batch
    got = sorted(tuple(r) for r in keyed_log.read_current(spark, path, ["k"], ["v"]).collect())
    assert got == [(1, 12), (2, 5)]


def test_incremental_merge_any_order_and_repeats(spark):
    rows = [
        (1, 7, 1, 1, 10, ts(2020, 1, 5)),
        (1, 7, 1, 1, 10, ts(2020, 1, 5)),  # exact copy
        (1, 7, 1, 2, 10, ts(2020, 1, 5, 0, 3)),  # failed version of the same id
        (2, 7, 1, 1, 30, ts(2020, 2, 9)),
        (2, 7, 1, 1, 31, ts(2020, 3, 1)),  # same id, another month: id counted once
        (3, 8, 1, 1, 5, None),
        (4, None, 1, 1, 5, ts(2020, 3, 3)),
        (5, 9, 1, 1, None, ts(2019, 12, 31, 23, 59)),
    ]
    df = facts(spark, rows)
    batches = dict(incremental.monthly_batches(df))
    table = tempfile.mkdtemp(prefix="rfm-table-")
    order = ["month_2020_03", "no_time", "month_2020_01", "month_2020_03", "month_2019_12", "month_2020_02", "month_2020_01"]
    for key in order:
        incremental.merge_batch(spark, table, batches[key], key)
    got = sorted(tuple(r) for r in incremental.read_customer_rfm(spark, table).collect())
    want = sorted(
        tuple(r)
        for r in rfm.rfm_metrics(df.distinct()).filter("customer_id IS NOT NULL").select(
            "customer_id", "recency", "frequency", "monetary"
        ).collect()
    )
    assert got == want
    assert dict((r[0], r[2]) for r in got)[7] == 2


def test_stream_reads_tables_stored_as_folders(spark):
    src = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-folders-")
    for year in (2019, 2020):
        name = f"fact_transaction_{year}.parquet"
        spark.read.parquet(os.path.join(src, name)).repartition(3).write.parquet(os.path.join(work, "in", name))
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    streams.start_hourly_status_counts(spark, os.path.join(work, "in"), out, cp).awaitTermination()
    assert_same(streams.read_hourly_status_counts(spark, out), src, streams.STREAM_HOURLY_STATUS_COUNTS_SQL)


def _table_rows(df):
    return sorted(tuple(r) for r in df.filter("customer_id IS NOT NULL").collect())


def test_crashed_merge_leaves_nothing_to_later_merges(spark, monkeypatch):
    rows = [
        (1, 7, 1, 1, 10, ts(2020, 1, 5)),
        (2, 7, 1, 1, 30, ts(2020, 2, 9)),
        (3, 8, 1, 1, 5, ts(2020, 2, 10)),
        (4, 7, 1, 1, 70, ts(2020, 3, 1)),
    ]
    batches = dict(incremental.monthly_batches(facts(spark, rows)))
    table = tempfile.mkdtemp(prefix="rfm-crash-")
    incremental.merge_batch(spark, table, batches["month_2020_01"], "month_2020_01")

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(incremental, "_added_metrics", fail)  # after the ledger is written
        incremental.merge_batch(spark, table, batches["month_2020_02"], "month_2020_02")
    incremental.merge_batch(spark, table, batches["month_2020_03"], "month_2020_03")
    without = rfm.rfm_metrics(facts(spark, [rows[0], rows[3]]))
    assert _table_rows(incremental.read_customer_rfm(spark, table)) == _table_rows(without)
    incremental.merge_batch(spark, table, batches["month_2020_02"], "month_2020_02")
    everything = rfm.rfm_metrics(facts(spark, rows))
    assert _table_rows(incremental.read_customer_rfm(spark, table)) == _table_rows(everything)


def test_corrected_batch_removes_what_it_no_longer_holds(spark):
    first = [(1, 7, 1, 1, 10, ts(2020, 1, 5)), (2, 8, 1, 1, 30, ts(2020, 1, 9)), (3, 8, 1, 1, 4, ts(2020, 2, 1))]
    table = tempfile.mkdtemp(prefix="rfm-corrected-")
    for key, rows in incremental.monthly_batches(facts(spark, first)):
        incremental.merge_batch(spark, table, rows, key)
    incremental.merge_batch(spark, table, facts(spark, first[:1]), "month_2020_01")
    want = rfm.rfm_metrics(facts(spark, [first[0], first[2]]))
    assert _table_rows(incremental.read_customer_rfm(spark, table)) == _table_rows(want)
    incremental.merge_batch(spark, table, facts(spark, first[:1]).limit(0), "month_2020_01")
    want = rfm.rfm_metrics(facts(spark, first[2:]))
    assert _table_rows(incremental.read_customer_rfm(spark, table)) == _table_rows(want)


def test_new_batch_reads_only_ledgers_that_share_its_ids(spark, monkeypatch):
    rows = [(100 * m + i, 7 + i % 2, 1, 1, i, ts(2020, m, 5)) for m in range(1, 6) for i in range(4)]
    rows.append((401, 8, 1, 1, 9, ts(2020, 5, 6)))  # an id of the month before
    known, real = [], incremental._added_metrics
    monkeypatch.setattr(incremental, "_added_metrics", lambda new, old: known.append(old.count()) or real(new, old))
    table = tempfile.mkdtemp(prefix="rfm-ranges-")
    for key, batch in incremental.monthly_batches(facts(spark, rows)):
        incremental.merge_batch(spark, table, batch, key)
    assert known == [0, 0, 0, 0, 3]
    want = rfm.rfm_metrics(facts(spark, rows))
    assert _table_rows(incremental.read_customer_rfm(spark, table)) == _table_rows(want)


def test_ids_in_several_series_are_looked_up_near_the_batch_alone(spark, monkeypatch):
    series = (0, 10**9, 2 * 10**9)  # every month has ids in each of them
    rows = [(s + 10**6 * m + i, 7 + i % 2, 1, 1, i, ts(2020, m, 5)) for s in series for m in range(1, 4) for i in range(4)]
    rows.append((10**9 + 2 * 10**6 + 1, 8, 1, 1, 9, ts(2020, 3, 6)))  # an id of the month before
    near, real = [], incremental._near_ids
    monkeypatch.setattr(incremental, "_near_ids", lambda *a: near.append(real(*a).count()) or real(*a))
    table = tempfile.mkdtemp(prefix="rfm-series-")
    for key, batch in incremental.monthly_batches(facts(spark, rows)):
        incremental.merge_batch(spark, table, batch, key)
    assert near == [0, 4]
    want = rfm.rfm_metrics(facts(spark, rows))
    assert _table_rows(incremental.read_customer_rfm(spark, table)) == _table_rows(want)


def test_merges_in_any_order_equal_one_query_over_all_rows(spark):
    src = os.path.join(data_root(), "sf0.001")
    rows = PaymentTables(spark, src).stacked()
    year = F.coalesce(F.year("transaction_time"), F.lit(0))
    table = tempfile.mkdtemp(prefix="rfm-years-")
    for key, batch in (("late", year >= 2020), ("early", (year > 0) & (year < 2020)), ("no_time", year == 0)):
        incremental.merge_batch(spark, table, rows.where(batch), key)
    assert_same(incremental.read_customer_rfm(spark, table), src, incremental.UPSERT_CUSTOMER_RFM_SQL)


def test_keyed_log_snapshot(spark):
    path = tempfile.mkdtemp(prefix="keyed-log-snap-")
    keyed_log.write_update(spark.createDataFrame([(1, 10), (None, 5)], "k long, v long"), path, 0)
    keyed_log.write_update(spark.createDataFrame([(1, 11)], "k long, v long"), path, 1)
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "current")
    keyed_log.snapshot(spark, path, ["k"], ["v"], out)
    got = sorted((r.k is None, r.k or 0, r.v) for r in spark.read.parquet(out).collect())
    assert got == [(False, 1, 11), (True, 0, 5)]


def test_second_run_into_the_same_folder_goes_on(spark):
    data_dir, out = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="stream-again-")
    for job in (jobs.stream_failed_payment_alerts, jobs.load_transactions):
        first = sorted(map(str, job(spark, data_dir, f"{out}/{job.__name__}").collect()))
        assert first == sorted(map(str, job(spark, data_dir, f"{out}/{job.__name__}").collect()))
