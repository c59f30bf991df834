"""Exact decimal results for means and ratios.

Salaries and day counts are integers, so every mean or ratio here is a ratio of two
integers. Rounding such a ratio through a double can land on the wrong side of a half
(1.005 is stored as 1.00499...), and Spark's decimal division keeps only a few places,
which rounds twice. The helpers below instead form the result as a scaled integer with
half-away-from-zero rounding and turn it into a double only at the very end, so the
double is the one nearest to the exact decimal.

All helpers are built-in column expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _floor_div(x: Column, y: Column) -> Column:
    """Integer floor of x / y for y > 0, exact for decimal(38,0) or long operands."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def ratio_units(num: Column, den: Column, scale: int, wide: bool = True) -> Column:
    """num / den rounded half away from zero, counted in units of 10**-scale.

    Returns a long, or null when den is zero or either side is null. ``wide`` computes
    in decimal(38,0), which suits sums of many rows; with ``wide=False`` the arithmetic
    stays in longs, which suits small per-row values such as one salary or a day count.
    The result must fit in a long; a larger one raises an overflow error rather than
    wrapping. Results below 2**53 units convert to the exactly nearest double.
    """
    kind = WIDE if wide else "long"
    factor = 10**scale
    n = num.cast(kind)
    d = den.cast(kind)
    magnitude = _floor_div(
        F.abs(n) * F.lit(2 * factor).cast(kind) + F.abs(d),
        F.when(d == 0, F.lit(1).cast(kind)).otherwise(F.abs(d) * F.lit(2).cast(kind)),
    )
    negative = (n < 0) != (d < 0)
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(
        F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    )


def units_to_double(units: Column, scale: int) -> Column:
    """A count of 10**-scale units as the nearest double."""
    return units.cast("double") / F.lit(float(10**scale))


def exact_ratio(num: Column, den: Column, scale: int, wide: bool = True) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as a double."""
    return units_to_double(ratio_units(num, den, scale, wide), scale)


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from an integer sum and a row count, rounded half away from zero."""
    return exact_ratio(total, count, scale, wide=True)


def rescale_units(units: Column, from_scale: int, to_scale: int) -> Column:
    """Round a count of 10**-from_scale units to 10**-to_scale units, half away from zero."""
    return ratio_units(units, F.lit(10 ** (from_scale - to_scale)), 0, wide=False)
