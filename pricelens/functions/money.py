"""Exact decimal arithmetic on whole-đồng prices.

Ratios are computed in long integers and rounded half away from zero, then turned into decimals,
so no intermediate rounding can move a half-cent tie (100001 / 8 gives 12500.13).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div_nonneg(n: Column, d: Column) -> Column:
    """floor(n / d) for n >= 0 and d > 0, both long and below 2^53.

    n - n % d is an exact multiple of d, so the double division returns the exact integer.
    """
    return ((n - n % d) / d).cast("long")


def truncating_div(n: Column, d: Column) -> Column:
    """n / d truncated toward zero, as a long; NULL for d = 0."""
    n = n.cast("long")
    d = d.cast("long")
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return F.when(d != 0, sign * _floor_div_nonneg(F.abs(n), F.abs(d)))


def rounded_ratio_hundredths(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator, 2) * 100 as a long, half away from zero; NULL for a zero divisor."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    sign = (F.signum(n) * F.signum(d)).cast("long")
    magnitude = _floor_div_nonneg(F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, sign * magnitude)


def hundredths_to_decimal(hundredths: Column, precision: int) -> Column:
    """A count of hundredths as decimal(precision, 2), exactly."""
    scaled = hundredths.cast(f"decimal({precision},0)") * F.lit(Decimal("0.01"))
    return scaled.cast(f"decimal({precision},2)")


def unit_price(sale_price: Column, pack_quantity: Column) -> Column:
    """sale_price / pack_quantity to 2 places as decimal(13,2); NULL for a NULL input or quantity 0."""
    return hundredths_to_decimal(rounded_ratio_hundredths(sale_price, pack_quantity), 13)


def _pct_or_zero(sale_price: Column, floor_price: Column, pct: Column) -> Column:
    zero = F.lit(Decimal("0.00")).cast("decimal(17,2)")
    return (
        F.when(floor_price.isNull(), F.lit(None).cast("decimal(17,2)"))
        .when(sale_price.isNotNull() & (sale_price > 0), pct)
        .otherwise(zero)
    )


def pct_above_floor(sale_price: Column, floor_price: Column) -> Column:
    """(price - floor) / price * 100 to 2 places as decimal(17,2).

    0 when the price is NULL or not positive; NULL when the floor is NULL.
    """
    spread_pct = (sale_price.cast("long") - floor_price.cast("long")) * 100
    pct = hundredths_to_decimal(rounded_ratio_hundredths(spread_pct, sale_price), 17)
    return _pct_or_zero(sale_price, floor_price, pct)


def pct_above_floor_integer_division(sale_price: Column, floor_price: Column) -> Column:
    """The legacy percentage: ((price - floor) integer-divided by price) * 100, as decimal(17,2).

    It is 0.00 whenever 0 < floor <= price, and 100.00 over a zero floor.
    """
    spread = sale_price.cast("long") - floor_price.cast("long")
    whole = truncating_div(spread, sale_price) * 100
    pct = whole.cast("decimal(17,0)").cast("decimal(17,2)")
    return _pct_or_zero(sale_price, floor_price, pct)
