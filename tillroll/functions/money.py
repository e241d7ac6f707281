"""Money and ratio helpers.

Sums stay exact in DECIMAL until the end; results are converted to DOUBLE
once, and ratios divide doubles with ``try_divide`` so that a zero
denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    """Exact decimal value converted to DOUBLE."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(as_double(num), as_double(den))


def percent(num: Column | str, den: Column | str) -> Column:
    """num / den * 100 as DOUBLE, NULL when den is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)


def line_revenue(price: Column | str = "unit_price", quantity: Column | str = "quantity") -> Column:
    """Exact price times quantity; NULL when either is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q


def rounded_percent(num: Column | str, den: Column | str) -> Column:
    """num / den * 100 rounded half away from zero to 2 places, computed exactly.

    Works on exact decimals with integral division, so no binary rounding can
    move a value across a half-cent boundary.  NULL when den is 0 or NULL.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    exact = F.when(d != 0, _integral_div(F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2))
    return (F.signum(n) * F.signum(d) * exact) / F.lit(100.0)


def _integral_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)
