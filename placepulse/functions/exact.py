"""Exact averages and ratios, rounded half away from zero.

Measures are rounded at several successive levels (a place's average rating, then a brand's average of those),
so one tie rounded the wrong way spreads. Doubles disagree between engines on ties (41/40 to two places), so
every mean and ratio here is computed from an exact sum and count and rounded with integer arithmetic, then
turned into a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers held as decimals."""
    return (num - F.pmod(num, den)) / den


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integers (any integral or scale-0 decimal type); NULL when ``den`` is 0 or NULL.
    """
    p = 10**places
    n = num.cast(_INT)
    d = F.when(den != 0, den).cast(_INT)
    q = _floor_div(F.lit(2 * p).cast(_INT) * F.abs(n) + d, F.lit(2).cast(_INT) * d)
    return (F.signum(n) * q.cast("double") / F.lit(float(p))).cast("double")


def to_units(x: Column, scale: int) -> Column:
    """A value as a whole number of ``10**-scale`` units, as a bigint.

    Exact for integers and for doubles that hold a decimal with at most ``scale`` places (the double nearest
    to 4.35 becomes 435). Per-row work stays in 64-bit integers; decimals are used only per group.
    """
    if scale == 0:
        return x.cast("bigint")
    return F.round(x * F.lit(float(10**scale))).cast("bigint")


def unit_sum(x: Column, scale: int = 0) -> Column:
    """Aggregate: the exact sum of ``x`` in ``10**-scale`` units.

    Small units soon fill 64 bits (ratings in units of 10**-9 do at two billion rows), so they are summed as decimals.
    """
    units = to_units(x, scale)
    return F.sum(units.cast("decimal(28,0)") if scale > 6 else units)


def rounded_mean(x: Column, places: int, scale: int = 0) -> Column:
    """Aggregate: the exact mean of non-NULL ``x`` rounded half away from zero to ``places``; NULL if none.

    ``scale`` is how many decimals the input values carry: 0 for integers, 1 for scores, 2 for rounded
    ratings. Values are converted to whole units first, so the sum is exact whatever the row count.
    """
    return rounded_ratio(unit_sum(x, scale), F.count(x).cast(_INT) * F.lit(10**scale), places)


def rounded_percent(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return rounded_ratio(part.cast(_INT) * F.lit(100), whole, places)
