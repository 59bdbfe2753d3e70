"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from payscope.schemas import FACT_SCHEMA, SCENARIO_SCHEMA, SEGMENT_SCHEMA, STATUS_SCHEMA

# Made-up dimension rows for the tests, shaped like the real dimensions.
SCENARIOS = [
    (1, "Payment", "Billing", "Electricity"),
    (2, "Payment", "Billing", "Internet"),
    (3, "Payment", "Billing", "Water"),
    (4, "Payment", "Billing", "Gas"),
    (5, "Payment", "Telco", "Telco Card"),
    (6, "Top-up", "Telco", "Telco Card"),
    (7, "Payment", "Shopping", "Groceries"),
    (8, "Refund", "Billing", "Electricity"),
    (9, "Payment", None, None),
]
STATUSES = [(1, "Success"), (2, "Declined"), (3, "success"), (4, None)]


def ts(y, m, d, h=0, mi=0, s=0, us=0):
    return dt.datetime(y, m, d, h, mi, s, us)


def facts(spark, rows):
    """rows: (transaction_id, customer_id, scenario_id, status_id, charged_amount, transaction_time)."""
    return spark.createDataFrame(rows, FACT_SCHEMA)


def scenario(spark, rows=None):
    return spark.createDataFrame(rows or SCENARIOS, SCENARIO_SCHEMA)


def status(spark, rows=None):
    return spark.createDataFrame(rows or STATUSES, STATUS_SCHEMA)


def lookup(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)
