"""The publishing job writes each core analysis, equal to its reference SQL."""

import os
import tempfile

from payscope.plans import publish, retention, rfm, spend, trends
from payscope.sources.tables import PaymentTables
from tests.compare import assert_same
from tests.conftest import data_root

SQL = {
    "top_percent_failed_payments": spend.TOP_PERCENT_FAILED_PAYMENTS_SQL,
    "top_customers_by_spend": spend.TOP_CUSTOMERS_BY_SPEND_SQL,
    "customers_vs_average": spend.CUSTOMERS_VS_AVERAGE_SQL,
    "monthly_category_trend": trends.MONTHLY_CATEGORY_TREND_SQL,
    "subcategory_trend_pivot": trends.SUBCATEGORY_TREND_PIVOT_SQL,
    "cohort_retention_matrix": retention.COHORT_RETENTION_MATRIX_SQL,
    "rfm_segments": rfm.RFM_SEGMENTS_SQL,
}


def test_published_folders_hold_each_analysis(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="published-")
    listing = {r.analysis: (r.path, r.row_count) for r in publish.publish_analysis_results(spark, PaymentTables(spark, d), out).collect()}
    assert set(listing) == set(SQL)
    for name, (path, rows) in listing.items():
        written = spark.read.parquet(path)
        assert written.count() == rows
        assert_same(written, d, SQL[name])
