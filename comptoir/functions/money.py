"""Money arithmetic. Amounts are whole currency units held as ``bigint``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_rate(amount: Column, rate: Decimal) -> Column:
    """``amount * (1 + rate)`` rounded to a whole unit, halves away from zero.

    Computed in decimal arithmetic, so 75 at 18% gives exactly 88.5 -> 89 and
    never a binary-floating-point near miss.
    """
    factor = F.lit(Decimal(1) + Decimal(rate))
    return F.round(amount.cast("decimal(20,0)") * factor, 0).cast("bigint")


def truncated_mean(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero; null when count is 0 or null.

    The remainder (which takes the dividend's sign) is removed first, so the
    division is exact and no rounding can move the result across an integer.
    """
    exact = (total - total % count).cast("decimal(38,0)") / count
    return F.when(count > 0, exact.cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is <= 0 or null."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def sum_or_zero(column: str | Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0).cast("bigint"))
