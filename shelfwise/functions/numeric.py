"""Rounding and exact arithmetic.

Money arrives as DECIMAL(12,2).  Sums stay decimal so they do not depend on
how Spark splits the data, and means are taken as decimal sum / count (scale
18) before rounding.  Two rounding rules are used, both applied to the
decimal value of the number: half away from zero (``half_up``) and half to
even (``half_even``).  ``+ 0.0`` turns a rounded -0.0 into 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero; result keeps the input's type family."""
    return F.round(col(c), scale)


def half_even(c: Column | str, scale: int) -> Column:
    """Round half to even."""
    return F.bround(col(c), scale)


def as_double(c: Column | str) -> Column:
    """Cast to DOUBLE, mapping -0.0 to 0.0."""
    return col(c).cast("double") + F.lit(0.0)


def exact_mean(total: Column | str, n: Column | str, scale: int = 2, int_digits: int = 20) -> Column:
    """Decimal total / count; NULL when n is 0 or NULL.

    The total is cast to DECIMAL(int_digits + scale, scale) and the count to
    DECIMAL(18,0), which leaves Spark room for a result scale of at least 18
    decimals instead of its minimum of 6.
    """
    num = col(total).cast(f"decimal({int_digits + scale},{scale})")
    return F.try_divide(num, col(n).cast("decimal(18,0)"))


def exact_ratio(num: Column | str, den: Column | str, scale: int, int_digits: int = 18) -> Column:
    """num / den for decimals of the given scale, keeping at least 18 result decimals."""
    t = f"decimal({int_digits + scale},{scale})"
    return F.try_divide(col(num).cast(t), col(den).cast(t))


def exact_avg(c: Column | str) -> Column:
    """Mean of a double column summed as DECIMAL(38,18), so it does not depend on summation order."""
    x = col(c).cast("decimal(38,18)")
    return exact_mean(F.sum(x), F.count(x), 18, 20)
