"""Declared schemas of the input tables and shared column names."""

from pyspark.sql import types as T

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "scenario_id",
    "status_id",
    "charged_amount",
    "transaction_time",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("scenario_id", T.IntegerType(), True),
        T.StructField("status_id", T.IntegerType(), True),
        T.StructField("charged_amount", T.LongType(), True),
        T.StructField("transaction_time", T.TimestampNTZType(), True),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.IntegerType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("sub_category", T.StringType(), True),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.IntegerType(), True),
        T.StructField("status_description", T.StringType(), True),
    ]
)

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType(), True),
        T.StructField("scores", T.StringType(), True),
    ]
)

# Delivery years: one fact table per year, named fact_transaction_<year>.
FACT_YEARS = (2019, 2020)

# Status id that means a successful transaction.
SUCCESS_STATUS_ID = 1
