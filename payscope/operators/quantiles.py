"""Exact discrete percentiles per group, without gathering a group in one task.

Values are first counted per (group, value) — map-side combined — and the
running count over values comes from the distributed ranking operator, so a
group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.ranking import asc, with_positions


def exact_percentiles(
    df: DataFrame,
    group_by: list[str],
    value_col: str,
    quantiles: dict[str, tuple[int, int]],
    count_col: str = "n",
) -> DataFrame:
    """Per group, the smallest value ``v`` with at least ``q`` of the rows at most ``v``.

    ``quantiles`` maps output names to fractions given as (numerator,
    denominator), so the test ``running * den >= num * n`` is exact.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).agg(
        F.count(F.lit(1)).alias("_k")
    )
    running = with_positions(
        counts, [asc(value_col)], group_by=group_by, position_col="_through", size_col="_n",
        weight_col="_k",
    )
    picks = [
        F.min(
            F.when(F.col("_through") * den >= F.col("_n") * num, F.col(value_col))
        ).alias(name)
        for name, (num, den) in quantiles.items()
    ]
    return running.groupBy(*group_by).agg(F.max("_n").alias(count_col), *picks)
