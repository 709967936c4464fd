"""Exact decimal arithmetic and half-up rounding.

Money stays decimal from the scan to the last step. Ratios are rounded from
the exact quotient, never from a floating-point or pre-rounded intermediate,
so a result does not depend on summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,2)"


def line_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity * unit_price as an exact decimal(23,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast("decimal(10,0)") * p).cast("decimal(23,2)")


def money_sum(col: str | Column) -> Column:
    """Exact sum of a money column, typed decimal(38,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_TYPE)


def half_up_ratio(num: Column, den: Column, places: int, scale: int = 2) -> Column:
    """num / den rounded half-up (away from zero) to `places` decimals.

    `num` and `den` are exact values with at most `scale` fractional digits.
    Both are scaled to whole units, the quotient is split into an integral
    part and a remainder, and the remainder alone decides the rounding, so
    nothing is rounded twice. Returns NULL when `den` is 0 or NULL.
    """
    unit = F.lit(10 ** scale).cast("decimal(20,0)")
    a = (num.cast(f"decimal(38,{scale})") * unit).cast("decimal(38,0)") * F.lit(10 ** places).cast("decimal(20,0)")
    a = a.cast("decimal(38,0)")
    d = (den.cast(f"decimal(38,{scale})") * unit).cast("decimal(38,0)")
    r = a % d
    whole = ((a - r) / d).cast("decimal(38,0)")
    bump = F.when(F.abs(r) * 2 >= F.abs(d), F.signum(a) * F.signum(d)).otherwise(F.lit(0))
    q = (whole + bump.cast("decimal(38,0)")).cast("decimal(38,0)")
    scaled = (q / F.lit(10 ** places).cast("decimal(20,0)")).cast(f"decimal(38,{places})")
    return F.when(d != 0, scaled)


def half_up(col: Column, places: int) -> Column:
    """Round an exact decimal half-up (Spark's `round` on decimals is HALF_UP)."""
    return F.round(col, places)


def to_double(col: Column) -> Column:
    """Final cast of an exact value for output."""
    return col.cast("double")
