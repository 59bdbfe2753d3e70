"""Distributed operators against brute-force Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from payscope.operators.quantiles import exact_percentiles
from payscope.operators.ranking import asc, desc, with_positions, with_tiles
from tests.helpers import ts


def brute_ntile(n, tiles):
    q, e = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < e else 0))
    return out


def _sort_key(row):
    f, cid = row
    # frequency ascending NULL first, then customer id ascending NULL first
    return (f is not None, f if f is not None else 0, cid is not None, cid if cid is not None else 0)


@pytest.mark.parametrize("n", [1, 7, 250, 3001])
def test_tiles_match_brute_force_with_skew_and_nulls(spark, n):
    rnd = random.Random(n)
    # One hot value holds about a third of the rows; ids are unique, one is NULL.
    rows = [(rnd.choice([3, 3, 3, None, 1, 7, 100, -5]), i if i else None) for i in range(n)]
    df = spark.createDataFrame(rows, "f long, cid long")
    out = with_tiles(df, {"tile": [asc("f"), asc("cid")]}, 5)
    # force several key ranges too
    many = with_positions(df, [asc("f"), asc("cid")], position_col="pos", ranges=17)
    expected = dict(zip([tuple(r) for r in sorted(rows, key=_sort_key)], brute_ntile(n, 5)))
    got = {(r.f, r.cid): r.tile for r in out.collect()}
    assert got == expected
    pos = {(r.f, r.cid): r.pos for r in many.collect()}
    assert pos == {k: i + 1 for i, k in enumerate(tuple(r) for r in sorted(rows, key=_sort_key))}


@pytest.mark.parametrize("ranges", [1, 13])
def test_several_tilings_within_groups(spark, ranges):
    rnd = random.Random(ranges)
    rows = [(rnd.choice(["a", "a", "b", None]), rnd.choice([None, 1, 2, 2, 9]), i) for i in range(400)] + [("c", 1, 900), ("c", 1, 901)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    orders = {"up": [asc("v"), asc("id")], "down": [desc("v"), desc("id")]}
    got = {r["id"]: (r["up"], r["down"]) for r in with_tiles(df, orders, 4, group_by="g", ranges=ranges).collect()}
    assert len(got) == len(rows)
    for g in ("a", "b", "c", None):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        tiles = brute_ntile(len(members), 4)
        assert [got[r[2]][0] for r in members] == tiles
        assert [got[r[2]][1] for r in reversed(members)] == tiles


def test_no_cached_data_is_left(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "v long, id long")
    with_tiles(df, {"tile": [asc("v"), asc("id")]}, 5).collect()
    with_positions(df, [asc("v"), asc("id")]).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_positions_within_groups_descending(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    out = with_positions(df, [desc("v"), asc("id")], group_by=["g"], ranges=12)
    got = {r.id: r.position for r in out.collect()}
    for g in ("a", "b", None):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        assert [got[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_exact_percentiles_match_definition(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([1, 2, 2, 3, 10, 1000])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p50": (1, 2), "p90": (9, 10)}).collect()}
    for g in ("x", "y", None):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)

        def pick(num, den):
            return min(v for v in vals if sum(1 for w in vals if w <= v) * den >= num * n)

        assert out[g] == (n, pick(1, 2), pick(9, 10))


def _hot_rows(seed, n=800):
    import datetime as dt

    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = 1 if i % 3 else rnd.randint(2, 6)  # customer 1 holds two thirds of the rows
        minute = rnd.randint(0, 60 * 24 * 75)
        rows.append((i, cust, ts(2020, 1, 1) + dt.timedelta(minutes=minute - minute % 7), rnd.randint(-3, 9), rnd.random() < 0.3))
    return rows


def test_trailing_totals_equal_brute_force(spark):
    import datetime as dt

    from payscope.operators.windows import trailing_totals

    rows = _hot_rows(4)
    df = spark.createDataFrame(rows, "id long, c long, t timestamp_ntz, a long, ok boolean")
    width = 30 * 24 * 3600 * 1_000_000
    got = {r.id: (r.k, r.s) for r in trailing_totals(df, ["c"], "t", width, "a", "k", "s").collect()}
    assert len(got) == len(rows)
    for i, c, t, _, _ in rows:
        inside = [a for _, cc, tt, a, _ in rows if cc == c and t - dt.timedelta(days=30) < tt <= t]
        assert got[i] == (len(inside), sum(inside)), i


def test_next_flagged_time_equal_brute_force(spark):
    import datetime as dt

    from payscope.operators.windows import next_flagged_time

    rows = _hot_rows(9)
    df = spark.createDataFrame(rows, "id long, c long, t timestamp_ntz, a long, ok boolean")
    hour = 3600 * 1_000_000
    out = next_flagged_time(df, ["c"], "t", F.col("ok"), hour, "nxt").collect()
    got = {r.id: (r.nxt - r._t_us if r.nxt is not None and r.nxt - r._t_us <= hour else None) for r in out}
    assert len(got) == len(rows)
    for i, c, t, _, _ in rows:
        later = [tt for _, cc, tt, _, ok in rows if cc == c and ok and t < tt <= t + dt.timedelta(hours=1)]
        want = int((min(later) - t).total_seconds() * 1_000_000) if later else None
        assert got[i] == want, i


def test_positions_with_hundreds_of_ranges(spark):
    # Enough ranges to take the array-search path instead of the nested CASE.
    df = spark.range(30000).select(F.col("id").alias("cid"), (F.col("id") % 7).alias("f"))
    out = with_positions(df, [desc("f"), asc("cid")], position_col="p", ranges=10)
    from pyspark.sql import Window

    ref = df.withColumn("rp", F.row_number().over(Window.orderBy(F.col("f").desc(), F.col("cid"))))
    assert out.join(ref, "cid").filter("p != rp").count() == 0
    assert out.count() == 30000


def test_weighted_grouped_running_totals_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5), st.integers(0, 4)),
        min_size=0,
        max_size=60,
    )

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows_strategy)
    def check(raw):
        rows = [(g, v, w, i) for i, (g, v, w) in enumerate(raw)]
        df = spark.createDataFrame(rows, "g string, v long, w long, id long")
        out = with_positions(
            df, [desc("v"), asc("id")], group_by=["g"], position_col="run", size_col="tot",
            weight_col="w", ranges=9,
        )
        got = {r.id: (r.run, r.tot) for r in out.collect()}
        for g in ("a", "b", None):
            members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[3]))
            total = sum(r[2] for r in members)
            running = 0
            for r in members:
                running += r[2]
                assert got[r[3]] == (running, total)
        assert len(got) == len(rows)

    check()


def test_thousands_of_ranges_are_set_up_at_once(spark):
    df = spark.range(20_000).select(F.expr("id % 97").alias("v"), "id")
    out = with_positions(df, [desc("v"), asc("id")], position_col="p", ranges=4000)
    got = out.orderBy("p").select("v", "id", "p").collect()
    assert [r["p"] for r in got] == list(range(1, 20_001))
    assert [(-r["v"], r["id"]) for r in got] == sorted((-(i % 97), i) for i in range(20_000))
