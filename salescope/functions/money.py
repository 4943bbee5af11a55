"""Money and ratio expressions.

Revenue is always the line's ``unit_price * quantity``, summed as an exact decimal. Reports round
money and percents half away from zero to two places and publish them as doubles.

Ratios (shares, growth, averages) are rounded *exactly*: both operands are turned into whole cents
and the quotient is rounded with integer arithmetic, so a result never suffers the double rounding
that a fixed-scale decimal division followed by ``round`` can give (12.344999.. -> 12.345 -> 12.35).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,2)"
_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: Column | str = "unit_price", quantity: Column | str = "quantity") -> Column:
    """Revenue of one line: price times quantity, exact; null when the price is null."""
    return _col(price) * _col(quantity)


def revenue_sum(price: Column | str = "unit_price", quantity: Column | str = "quantity") -> Column:
    """Sum of line revenue; null prices add nothing and a sum of only nulls is null."""
    return F.sum(line_revenue(price, quantity))


def money(c: Column | str) -> Column:
    """A money amount rounded half away from zero to 2 places, as a double."""
    return F.round(_col(c), 2).cast("double")


def _cents(c: Column) -> Column:
    return (c.cast(_WIDE) * F.lit(100)).cast(_WHOLE)


def rounded_ratio(num: Column | str, den: Column | str, factor: int = 1, scale: int = 2) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, as a double.

    Exact for any operands with at most two decimal places (money, counts). Null when either
    operand is null or the denominator is zero.
    """
    n = _cents(_col(num)) * F.lit(factor * 10**scale).cast(_WHOLE)
    d = _cents(_col(den))
    abs_n, abs_d = F.abs(n), F.abs(d)
    top = abs_n * F.lit(2) + abs_d
    bottom = abs_d * F.lit(2)
    # top and bottom are whole numbers, so (top - top % bottom) / bottom is an exact integer.
    quotient = ((top - top % bottom) / bottom).cast(_WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -quotient).otherwise(quotient)
    return F.when(d != 0, (signed / F.lit(10**scale)).cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places; null if whole is 0 or null."""
    return rounded_ratio(part, whole, factor=100)


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Percent change from ``previous`` to ``current``; null when previous is null or 0."""
    return rounded_ratio(_col(current) - _col(previous), previous, factor=100)
