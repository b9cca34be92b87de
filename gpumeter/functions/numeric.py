"""Exact sums, means and two-place rounding as Spark column expressions.

Reports round every measure to two decimal places with ties going to the even
neighbour, the way the dashboard has always shown them. Means of two-decimal
values land on such ties often, and a plain ``avg`` over doubles gives results
that depend on summation order, so a tie may round either way depending on how
rows were partitioned. To keep results independent of partitioning the means
here are computed from exact integer sums: every value is counted in small units
(1e-4 percent, 1/1024 GB, ...), whole units are summed as a long, and the final
quotient is rounded with integer arithmetic. Digits finer than a unit, and values
too large to count, are summed beside them, so nothing is cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def r2(c: Column) -> Column:
    """Round a double to two places, ties to even on the scaled value (``rint(x * 100) / 100``)."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


#: Scaled values up to this size are counted in whole units; what differs less than this from a whole unit is float noise.
_MOST_UNITS = 1e15
_NOISE = 1e-6


def scaled_sum(c: Column, units: int) -> Column:
    """Sum of ``c`` counted in ``1 / units`` steps, as an aggregate ``struct<units: bigint, rest: double>``.

    ``units`` adds up whole steps exactly, whatever the order of the rows.
    ``rest`` adds up what whole steps leave over: 0 for readings on the grid,
    the finer digits of others, and all of a reading too large to count (or
    infinite). Both sums are null when no value is present.
    """
    scaled = c * F.lit(float(units))
    fits = F.abs(scaled) < _MOST_UNITS
    whole = F.when(fits, F.round(scaled)).when(c.isNotNull(), F.lit(0.0))
    left = scaled - F.round(scaled)
    rest = F.when(~fits, scaled).when(F.abs(left) >= _NOISE, left).when(c.isNotNull(), F.lit(0.0))
    return F.struct(F.sum(whole.cast("long")).alias("units"), F.sum(rest).alias("rest"))


def add_up(total: Column | str) -> Column:
    """Aggregate: the sum of several ``scaled_sum`` results."""
    total = F.col(total) if isinstance(total, str) else total
    return F.struct(F.sum(total.getField("units")).alias("units"), F.sum(total.getField("rest")).alias("rest"))


def value(total: Column, units: float) -> Column:
    """A ``scaled_sum`` result as a double; null when no value was present."""
    return (total.getField("units").cast("double") + total.getField("rest")) / F.lit(float(units))


def round_half_even_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, ties to even, computed exactly.

    ``num`` and ``den`` are integral (decimal or long) columns with ``den > 0``;
    a zero or null denominator gives null. The result is a double.
    """
    scale = 10**places
    a = num.cast(_DEC) * F.lit(scale).cast(_DEC)
    b = den.cast(_DEC)
    r = F.pmod(a, b)
    q = (a - r) / b
    q_int = q.cast(_DEC)
    bump = (r * 2 > b) | ((r * 2 == b) & (F.pmod(q_int, F.lit(2).cast(_DEC)) == 1))
    rounded = q_int + F.when(bump, F.lit(1)).otherwise(F.lit(0))
    return F.when(b > 0, rounded.cast("double") / F.lit(float(scale)))


def rounded_mean(total: Column, n: Column, units: int) -> Column:
    """Mean from a ``scaled_sum`` and a count, rounded to two places; ties go to even if all values are on the grid."""
    exact = round_half_even_ratio(total.getField("units"), n * F.lit(units))
    return F.when(total.getField("rest") == 0, exact).otherwise(r2(mean_from_sums(total, n, units)))


def mean_r2(c: Column, units: int) -> Column:
    """Mean of the non-null values of ``c``, rounded to two places (ties to even)."""
    return rounded_mean(scaled_sum(c, units), F.count(c), units)


def exact_mean(c: Column, units: int) -> Column:
    """Unrounded mean of the non-null values of ``c``; null if none."""
    return mean_from_sums(scaled_sum(c, units), F.count(c), units)


def mean_from_sums(total: Column, n: Column, units: int) -> Column:
    """Mean from a ``scaled_sum`` and a count ``n`` (null when ``n`` is 0)."""
    scaled = total.getField("units").cast("double") + total.getField("rest")
    return F.when(n > 0, scaled / (n.cast("double") * F.lit(float(units))))


def exact_sum(c: Column, units: int) -> Column:
    """Sum of ``c`` as a double, independent of the rows' order for values on the grid; null when no value is present."""
    return value(scaled_sum(c, units), units)
