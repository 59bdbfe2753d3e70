"""The analyses: DataFrame-in, DataFrame-out functions, each with reference SQL.

Each ``*_SQL`` constant states, in portable SQL over views named like the
input tables, what the analysis beside it returns; the tests run it in DuckDB
and compare.
"""
