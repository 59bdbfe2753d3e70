"""Exact ratios and means rounded half up (away from zero) to a fixed scale.

Decimal division in Spark picks its result scale from the operand types and
can round twice (first to that scale, then to the requested one). These
helpers round once, from the exact quotient, using remainder arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def rounded_ratio(num: Column, den: Column, scale: int = 4, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or ``den`` is 0. Exact for integral inputs
    whose magnitude times ``10**scale`` stays below 10**37.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    ad = F.abs(d)
    scaled = F.abs(n) * F.lit(10**scale).cast(_WIDE)
    rem = scaled % ad
    whole = ((scaled - rem) / ad).cast(_WIDE)
    mag = whole + F.when(rem * 2 >= ad, F.lit(1)).otherwise(F.lit(0)).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    value = (signed * unit).cast(f"decimal({precision},{scale})")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)
