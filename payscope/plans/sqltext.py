"""Fragments shared by the reference SQL constants (DuckDB dialect)."""

# Both yearly tables stacked with whole-row duplicates removed.
DISTINCT_FACTS = (
    "(SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)"
)

# Both yearly tables stacked as delivered, with the delivery year.
FACTS_BY_YEAR = (
    "(SELECT *, 2019 AS source_year FROM fact_transaction_2019 "
    "UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020)"
)


def ratio_sql(num: str, den: str, scale: int, precision: int) -> str:
    """Exact ``num / den`` rounded half away from zero, as DECIMAL(precision, scale)."""
    f = 10**scale
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({num}) * sign({den}) * ((abs(CAST({num} AS HUGEINT)) * {2 * f} "
        f"+ abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) AS DOUBLE) / {f} "
        f"AS DECIMAL({precision},{scale})) END)"
    )
