"""Calendar arithmetic on TIMESTAMP_NTZ columns, counting boundaries crossed.

Spark's three-argument ``datediff`` and ``months_between`` count complete
units; these helpers count calendar boundaries instead, so 23:59 on one day
to the next midnight is 1 day and 31 January to 1 February is 1 month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_until(ts: Column, as_of: str | dt.date) -> Column:
    """Calendar days from the date of ``ts`` to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(str(as_of)).cast("date"), F.to_date(ts))


def month_index(ts: Column, base_year: int = 0) -> Column:
    """Months since January of ``base_year``: ``12 * (year - base_year) + month - 1``."""
    return (F.year(ts) - F.lit(base_year)) * 12 + F.month(ts) - 1


def months_between_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_month_label(ts: Column) -> Column:
    """Six-character ``yyyyMM`` label such as ``201902``."""
    return F.date_format(ts, "yyyyMM")


def inside_year(ts: Column, year: int) -> Column:
    """Half-open timestamp range test, which Parquet scans can push down."""
    return (ts >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")) & (
        ts < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )


def inside_years(ts: Column, first: int, last: int) -> Column:
    return (ts >= F.lit(f"{first}-01-01 00:00:00").cast("timestamp_ntz")) & (
        ts < F.lit(f"{last + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )
