"""Approximate analyses stay within their stated error bounds of exact answers."""

import os

import duckdb

from payscope import jobs
from tests.conftest import data_root

DISTINCT = "(SELECT * FROM read_parquet('{d}/fact_transaction_2019.parquet') UNION SELECT * FROM read_parquet('{d}/fact_transaction_2020.parquet'))"


def _dir():
    return os.path.join(data_root(), "sf0.01")


def test_monthly_active_customers_within_two_percent(spark):
    d = _dir()
    exact = dict(
        ((y, m), n)
        for y, m, n in duckdb.sql(
            f"SELECT year(transaction_time), month(transaction_time), count(DISTINCT customer_id) FROM {DISTINCT.format(d=d)} "
            "WHERE status_id = 1 AND customer_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.year, r.month): r.approx_customers for r in jobs.approx_monthly_active_customers(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n


def test_amount_quantiles_rank_error(spark):
    d = _dir()
    rows = duckdb.sql(
        f"SELECT s.sub_category, f.charged_amount FROM {DISTINCT.format(d=d)} f "
        f"LEFT JOIN read_parquet('{d}/dim_scenario.parquet') s ON f.scenario_id = s.scenario_id "
        "WHERE f.status_id = 1 AND f.charged_amount IS NOT NULL"
    ).fetchall()
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    out = jobs.approx_amount_quantiles(spark, d).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.sub_category]
        n = len(vals)
        assert r.transactions == n
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_heavy_customers_threshold(spark):
    d = _dir()
    rows = duckdb.sql(
        f"SELECT customer_id, count(*) FROM {DISTINCT.format(d=d)} WHERE status_id = 1 AND customer_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in rows)
    share = {c: n / total for c, n in rows}
    got = {r.customer_id: r.est_share for r in jobs.approx_heavy_customers(spark, d).collect()}
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    for c, s in got.items():
        assert share[c] >= 0.009 and abs(s - share[c]) <= 0.001


def test_approx_rfm_scores_within_rank_error(spark):
    d = _dir()
    out = jobs.approx_rfm_scores(spark, d).collect()
    n = len(out)

    def check(metric, score, worse):
        vals = [(getattr(r, metric), getattr(r, score)) for r in out]
        for v, s in vals:
            a = sum(1 for w, _ in vals if worse(w, v))
            b = sum(1 for w, _ in vals if worse(w, v) or w == v)
            lo, hi = (s - 1) * n / 5, s * n / 5
            assert hi >= a - 0.01 * n and lo <= b + 0.01 * n

    def num_worse(w, v, desc=False, null_worst=True):
        if w is None:
            return v is not None
        if v is None:
            return False
        return w > v if desc else w < v

    check("recency", "r_score", lambda w, v: num_worse(w, v, desc=True))
    check("frequency", "f_score", lambda w, v: num_worse(w, v))
    check("monetary", "m_score", lambda w, v: num_worse(w, v))
