"""Exact rounded means and ratios.

Floating-point averages round differently across engines (1.005 may become
1.00 or 1.01).  These helpers keep sums and counts as integers and round the
quotient half away from zero with integer division, so the result depends only
on the data: for a sum ``s`` and a count ``n``, the mean in hundredths is
``(2 * |100 s| + n) div (2 n)`` with the sign of ``s`` restored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """SQL integral division (``div``): exact for integers and ``decimal(38,0)``."""
    return F.call_function("div", numerator, denominator)


def rounded_ratio(total: Column, count: Column, decimals: int = 2, unit_decimals: int = 0) -> Column:
    """``total / count`` rounded half away from zero to ``decimals`` places.

    ``total`` is an integer (or ``decimal(38,0)``) sum of values expressed in
    units of ``10 ** -unit_decimals``; money in cents uses ``unit_decimals=2``.
    Returns a double, or NULL when ``count`` is 0 or NULL or ``total`` is NULL.
    """
    shift = decimals - unit_decimals
    if shift < 0:
        raise ValueError("unit_decimals may not exceed decimals")
    scaled = total.cast("decimal(38,0)")
    if shift > 0:
        scaled = scaled * F.lit(10**shift).cast("decimal(38,0)")
    whole = int_div(F.abs(scaled) * 2 + count, count * 2)
    signed = F.when(scaled < 0, -whole).otherwise(whole)
    return F.when(
        count.isNotNull() & (count != 0) & total.isNotNull(),
        signed.cast("double") / F.lit(float(10**decimals)),
    )


def rounded_mean(values: Column, decimals: int = 2, unit_decimals: int = 0) -> Column:
    """Aggregate: exact mean of integer ``values`` rounded half away from zero."""
    return rounded_ratio(F.sum(values.cast("decimal(38,0)")), F.count(values), decimals, unit_decimals)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
