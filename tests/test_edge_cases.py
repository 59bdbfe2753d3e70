"""Hand-computed cases for the core analyses and their semantic traps."""

from decimal import Decimal

from pyspark.sql import functions as F

from payscope.functions.calendar import days_until, months_between_boundaries
from payscope.functions.decimals import rounded_ratio
from payscope.plans import retention, rfm, spend, trends
from tests.helpers import facts, lookup, scenario, status, ts


def test_rounded_ratio_rounds_once_half_up(spark):
    df = spark.createDataFrame([(1, 32), (57, 800), (5001, 10001), (-1, 8), (3, 0), (None, 2)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 4, 10)).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.0713"), Decimal("0.5000"), Decimal("-0.1250"), None, None]


def test_calendar_boundaries(spark):
    df = spark.createDataFrame(
        [(ts(2020, 12, 30, 23, 59), ts(2019, 1, 31), ts(2019, 2, 1)),
         (ts(2021, 1, 2), ts(2019, 12, 31), ts(2020, 1, 1))],
        "t timestamp_ntz, a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(days_until(F.col("t"), "2020-12-31"), months_between_boundaries(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (-2, 1)]


def test_top_percent_ties_break_on_id_and_unknown_status_is_dropped(spark):
    rows = [
        (2, 10, 1, 2, 500, ts(2019, 2, 3)),
        (1, 11, 1, 2, 500, ts(2019, 2, 4)),
        (3, 12, 1, 9, 900, ts(2019, 2, 5)),  # status 9 has no dimension row
        (4, 12, 1, 3, 100, ts(2019, 2, 5)),  # lower-case 'success' counts as failed
        (5, 12, 1, 1, 999, ts(2019, 2, 5)),
    ]
    out = spend.top_percent_failed_payments(facts(spark, rows), scenario(spark), status(spark))
    assert [tuple(r) for r in out.collect()] == [(1, "Payment", 500)]


def test_top_percent_rounds_up(spark):
    from payscope.operators.ranking import asc, top_percent

    for n, percent, expected in [(0, 10, 0), (1, 10, 1), (10, 10, 1), (11, 10, 2), (100, 7, 7)]:
        df = spark.range(n).withColumnRenamed("id", "v")
        assert top_percent(df, [asc("v")], percent).count() == expected


def test_top_customers_counts(spark):
    rows = [
        (1, 7, 1, 1, 2_000_000_000, ts(2020, 1, 5)),
        (2, 7, 2, 1, 2_000_000_000, ts(2020, 2, 5)),
        (3, 7, 9, 1, 5, ts(2020, 3, 5)),
        (3, 7, 9, 1, 5, ts(2020, 3, 5)),
        (4, 8, 1, 1, 1, ts(2020, 4, 5)),
    ]
    out = spend.top_customers_by_spend(facts(spark, rows), scenario(spark), status(spark)).collect()
    assert [tuple(r) for r in out] == [(7, 4, 3, 1, 4_000_000_010)]


def test_customers_vs_average(spark):
    def run(totals):
        rows = [(i, c, 1, 1, t, ts(2020, 1, 1)) for i, (c, t) in enumerate(totals)]
        out = spend.customers_vs_average(facts(spark, rows), scenario(spark), status(spark))
        return {r.customer_id: (r.avg_amount, r.group_customer) for r in out.collect()}

    got = run([(1, 10), (2, 20), (3, 30)])
    assert got[3] == (Decimal("20.000000"), "greater_than_average")
    assert got[2][1] == got[1][1] == "lower_than_average"
    assert run([(1, 1), (2, 2), (3, 2)])[1][0] == Decimal("1.666667")
    assert run([(1, 12_345_678_901)])[1] == (Decimal("12345678901.000000"), "lower_than_average")


def test_trend_deduplicates_and_pivot_keeps_null_cells(spark):
    rows = [
        (1, 5, 3, 1, 10, ts(2020, 1, 3)),
        (1, 5, 3, 1, 10, ts(2020, 1, 3)),  # exact copy: counted once
        (2, 5, 4, 1, 10, ts(2020, 2, 3)),  # Gas only in February
        (3, 5, 8, 1, 10, ts(2020, 3, 3)),  # a Refund in Billing still counts
    ]
    f = facts(spark, rows)
    trend = trends.monthly_category_trend(f, scenario(spark)).collect()
    assert [tuple(r) for r in trend] == [(2020, 1, "202001", 1), (2020, 2, "202002", 1), (2020, 3, "202003", 1)]
    pivot = trends.subcategory_trend_pivot(f, scenario(spark)).collect()
    assert [tuple(r) for r in pivot] == [(2020, 1, None, None, 1), (2020, 2, None, None, None), (2020, 3, 1, None, None)]


def test_cohort_matrix_rises_after_gap(spark):
    active = {1: [1, 2, 4], 2: [1, 4], 3: [1], 4: [12]}
    rows = [(c * 100 + m, c, 5, 1, 1, ts(2019, m, 10)) for c, months in active.items() for m in months]
    rows.append((999, 1, 5, 1, 1, ts(2020, 1, 1)))  # outside 2019: ignored
    out = retention.cohort_retention_matrix(facts(spark, rows), scenario(spark)).collect()
    assert len(out) == 2
    first = out[0]
    assert first.first_month == 1
    assert (first.m0, first.m1, first.m2, first.m3) == (Decimal("1.0000"), Decimal("0.3333"), None, Decimal("0.6667"))
    assert out[1].first_month == 12 and out[1].m0 == Decimal("1.0000") and out[1].m1 is None


def test_rfm_fan_out_on_doubled_codes(spark):
    rows = [(i, i, 5, 1, i * 10, ts(2020, 1, i)) for i in range(1, 6)]
    scores = rfm.rfm_scores(rfm.rfm_metrics(facts(spark, rows).distinct()))
    codes = {r.customer_id: r.rfm_overall for r in scores.collect()}
    # Recency worsens as the day number falls; frequency ties break on customer id.
    assert codes == {1: "111", 2: "222", 3: "333", 4: "444", 5: "555"}
    lk = lookup(spark, [("A", "111"), ("B", "111"), ("C", "555"), ("C", "555")])
    seg = rfm.rfm_segments(scores, lk).collect()
    per = {}
    for r in seg:
        per.setdefault(r.customer_id, []).append(r.segment)
    assert sorted(per[1]) == ["A", "B"] and per[5] == ["C", "C"] and per[3] == [None]


def test_rfm_metrics_count_ids_once_and_sum_rows(spark):
    rows = [(1, 9, 1, 1, 10, ts(2020, 12, 30, 23, 59)), (1, 9, 1, 1, 20, ts(2020, 12, 30, 23, 59))]
    m = rfm.rfm_metrics(facts(spark, rows).distinct()).collect()[0]
    assert (m.recency, m.frequency, m.monetary) == (1, 1, 30)


def test_empty_facts_give_empty_results_with_full_schema(spark):
    f = facts(spark, [])
    out = spend.top_percent_failed_payments(f, scenario(spark), status(spark))
    assert out.count() == 0 and out.columns == ["transaction_id", "transaction_type", "charged_amount"]
    sc = rfm.rfm_scores(rfm.rfm_metrics(f))
    assert sc.count() == 0 and "rfm_overall" in sc.columns


def test_rounded_ratio_matches_exact_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, localcontext

    rnd = random.Random(7)
    rows = [(rnd.randint(-10**15, 10**15), rnd.choice([1, 3, 7, 800, 10001, rnd.randint(1, 10**9), -rnd.randint(1, 10**6)])) for _ in range(400)]
    rows += [(1, 8), (-1, 8), (5, 10**5), (-5, 10**5), (0, 5)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", rounded_ratio(F.col("a"), F.col("b"), 4, 24).alias("r")).collect()
    with localcontext() as ctx:
        ctx.prec = 60
        for r in got:
            want = (Decimal(r.a) / Decimal(r.b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            assert r.r == want, (r.a, r.b, r.r, want)


def test_labels_padded_with_any_white_space_are_flagged(spark):
    from payscope.plans.quality import dimension_label_anomalies

    labels = ["Gas", "Water\u00a0", "\tFuel", "Rent"]  # made-up labels, some padded on purpose
    rows = [(i, "Payment", "Billing", label) for i, label in enumerate(labels)]
    found = dimension_label_anomalies(scenario(spark, rows), status(spark, [(1, "Success")])).collect()
    assert {r["value"]: r["issues"] for r in found} == {"Water\u00a0": ["padded"], "\tFuel": ["padded"]}
