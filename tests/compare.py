"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("fact_transaction_2019", "fact_transaction_2020", "dim_scenario", "dim_status", "segment_scores")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    names, expected = duck_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    a, b = normalise(got), normalise(expected)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}"
        )
