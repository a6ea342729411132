"""Money arithmetic that stays exact in decimal and never fails on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.dates import col_of
from martforge.schemas import MONEY


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as an exact decimal; NULL when either side is
    NULL or the denominator is 0. A decimal(14,2) over a bigint gives decimal(35,23)."""
    num, den = col_of(numerator), col_of(denominator)
    return F.when(den != 0, F.try_divide(num, den))


def round_half_away(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's decimal ``round`` is HALF_UP)."""
    return F.round(value, scale)


def price_from_state(ratio_sum: Column, ratio_n: Column) -> Column:
    """Mean unit price from additive state (sum and count of ratios), rounded to cents.

    ``try_divide`` of the decimal sum by the count gives the same quotient as
    ``avg`` does; it is rounded to 18 places and then to 2 (see :func:`mean_price`).
    """
    return F.round(F.round(F.try_divide(ratio_sum, ratio_n), 18), 2).cast(MONEY)


def price_ratio(payment: Column | str, quantity: Column | str) -> Column:
    """Unit price of a line with 20 decimal places, which leaves a sum of them room for 18 whole digits."""
    return F.round(safe_ratio(payment, quantity), 20).cast("decimal(38,20)")


def mean_price(ratio: Column) -> Column:
    """Aggregate: the mean of per-row unit prices rounded half away from zero to cents.

    Sum and count are kept apart, as ``avg`` would leave only 11 whole digits for the mean. The mean is
    first rounded to 18 places and then to 2: it can sit a hair below an exact half cent, and the first
    rounding restores the tie before the cent rounding.
    """
    return price_from_state(F.sum(ratio), F.count(ratio))
