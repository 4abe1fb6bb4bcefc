"""Exact decimal arithmetic for money.

Sums of ``decimal(10,4)`` stay exact in Spark (``decimal(20,4)``), and
``round`` on a decimal rounds half away from zero. What Spark does not do
exactly is division: a decimal quotient is itself rounded to a fixed scale, so
rounding it again to 2 places can be off by one cent. The helpers below divide
integers with an exact remainder instead, so a mean or a percentage is rounded
once, half away from zero, from its true value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"


def money(c: Column, scale: int = 2, precision: int = 20) -> Column:
    """Round half away from zero to ``scale`` places as ``decimal(precision, scale)``."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def _integral(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an integer-valued decimal (exact for values of that scale)."""
    return (c * F.lit(10 ** scale)).cast(INT)


def _div_half_up(num: Column, den: Column) -> Column:
    """Round ``num / den`` half away from zero to an integer; both integer-valued."""
    n = F.abs(num) * 2 + F.abs(den)
    d = F.abs(den) * 2
    q = ((n - n % d) / d).cast(INT)
    return F.when(F.signum(num) * F.signum(den) < 0, -q).otherwise(q)


def ratio(num: Column, den: Column, num_scale: int, den_scale: int, scale: int = 2,
          factor: int = 1, precision: int = 20) -> Column:
    """``num * factor / den`` rounded once, half away from zero, to ``scale`` places.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for
    integers). NULL when either input is NULL or the denominator is 0.
    """
    a = _integral(num, num_scale) * F.lit(factor * 10 ** (den_scale + scale))
    b = _integral(den, den_scale) * F.lit(10 ** num_scale)
    q = _div_half_up(a.cast(INT), b.cast(INT))
    out = (q / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), out)


def mean(total: Column, count: Column, total_scale: int, scale: int,
         precision: int = 20) -> Column:
    """Exact mean ``total / count`` rounded half away from zero; NULL for no values."""
    return ratio(total, count, total_scale, 0, scale, 1, precision)


def pct(num: Column, den: Column, num_scale: int, den_scale: int, scale: int = 2) -> Column:
    """``num / den * 100`` rounded to ``scale`` places; NULL when ``den`` is NULL or 0."""
    return ratio(num, den, num_scale, den_scale, scale, 100)
