"""Exact rounding of ratios.

Spark's decimal division keeps at least six decimals and rounds there first,
so ``round(a / b, 2)`` can round twice and land on the wrong cent (0.004999996
becomes 0.005000 and then 0.01). These helpers divide whole numbers exactly and
round once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _div(a: Column, b: Column) -> Column:
    """Spark's integral division (``div``), truncating toward zero."""
    return F.call_function("div", a.cast(_WIDE), b.cast(_WIDE))


def half_up_quotient(num: Column, den: Column) -> Column:
    """Whole number nearest to num / den, halves away from zero.

    Both arguments are whole numbers (integers or integral decimals). NULL when
    ``den`` is 0.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = _div(F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -magnitude).otherwise(magnitude))


def half_even_quotient(num: Column, den: Column) -> Column:
    """Whole number nearest to num / den, halves to the even neighbour.

    ``den`` must be positive, ``num`` may be negative. NULL when ``den`` is 0.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    rest = F.pmod(n, d)
    floor = _div(n - rest, d)
    twice = F.lit(2) * rest
    up = (twice > d) | ((twice == d) & (F.pmod(floor, F.lit(2)) == 1))
    return F.when(d > 0, floor + F.when(up, 1).otherwise(0))


def decimal_from_units(units: Column, scale: int, precision: int = 20) -> Column:
    """A whole count of 10^-scale units as decimal(precision, scale)."""
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast(_WIDE) * step).cast(f"decimal({precision},{scale})")


def round_ratio_half_up(num: Column, den: Column, scale: int = 2,
                        precision: int = 20, num_scale: int = 2,
                        den_scale: int = 0) -> Column:
    """num / den rounded once to ``scale`` decimals, halves away from zero.

    ``num`` has at most ``num_scale`` decimals and ``den`` at most
    ``den_scale``. The result is decimal(precision, scale), NULL when den is 0.
    """
    num_units = (num * F.lit(10 ** num_scale)).cast(_WIDE)
    den_units = (den * F.lit(10 ** den_scale)).cast(_WIDE)
    # num / den * 10^scale = num_units * 10^(scale + den_scale - num_scale) / den_units
    shift = scale + den_scale - num_scale
    if shift >= 0:
        top, bottom = num_units * F.lit(10 ** shift), den_units
    else:
        top, bottom = num_units, den_units * F.lit(10 ** (-shift))
    return decimal_from_units(half_up_quotient(top, bottom), scale, precision)
