"""Ingestion and quarantine: declared schemas, idempotent re-runs, complete splits."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payscope.schemas import FACT_SCHEMA
from payscope.sources import ingest
from payscope.sources.tables import PaymentTables, SchemaMismatchError, read_table
from tests.conftest import data_root


def test_type_or_column_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-schema-")
    good = spark.read.parquet(os.path.join(data_root(), "sf0.001", "fact_transaction_2019.parquet"))
    good.withColumn("status_id", F.col("status_id").cast("string")).write.parquet(os.path.join(folder, "typed"))
    good.drop("charged_amount").write.parquet(os.path.join(folder, "short"))
    for name in ("typed", "short"):
        with pytest.raises(SchemaMismatchError):
            read_table(spark, os.path.join(folder, name), FACT_SCHEMA)


def test_rerun_replaces_year_partitions(spark):
    t = PaymentTables(spark, os.path.join(data_root(), "sf0.001"))
    facts = t.facts_by_year()
    path = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "transactions")
    ingest.load_transactions(facts, path)
    ingest.load_transactions(facts, path)
    # Re-running one year alone replaces only that year.
    ingest.load_transactions(facts.filter("source_year = 2020"), path)
    back = ingest.read_transactions(spark, path)
    assert back.count() == facts.count()
    per_year = {r.source_year: r["count"] for r in back.groupBy("source_year").count().collect()}
    assert per_year == {2019: t.fact(2019).count(), 2020: t.fact(2020).count()}


def test_quarantine_split_is_complete(spark):
    t = PaymentTables(spark, os.path.join(data_root(), "odd"))
    facts = t.facts_by_year()
    base = tempfile.mkdtemp(prefix="quarantine-")
    ingest.write_quarantine(facts, f"{base}/clean", f"{base}/bad")
    clean = spark.read.parquet(f"{base}/clean")
    bad = spark.read.parquet(f"{base}/bad")
    assert clean.count() + bad.count() == facts.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
    required = ["customer_id", "status_id", "transaction_id", "transaction_time"]
    assert clean.filter(" OR ".join(f"{c} IS NULL" for c in required)).count() == 0


def test_corrected_delivery_clears_what_it_no_longer_holds(spark):
    facts = PaymentTables(spark, os.path.join(data_root(), "odd")).facts_by_year()
    base = tempfile.mkdtemp(prefix="corrected-")
    ingest.write_quarantine(facts, f"{base}/clean", f"{base}/bad")
    corrected, _ = ingest.quarantine_split(facts)
    ingest.write_quarantine(corrected, f"{base}/clean", f"{base}/bad")
    assert ingest.read_quarantined(spark, f"{base}/bad").isEmpty()
    assert ingest.read_transactions(spark, f"{base}/clean").count() == corrected.count()

    ingest.load_transactions(facts, f"{base}/all")
    ingest.load_transactions(facts.where("source_year = 2019"), f"{base}/all", years=[2019, 2020])
    left = ingest.read_transactions(spark, f"{base}/all").select("source_year").distinct().collect()
    assert [r.source_year for r in left] == [2019]
