"""Exact decimal arithmetic on amounts that arrive as doubles.

Amounts are interpreted by their decimal representation: 1.005 is a rounding tie, although the
nearest double is slightly smaller. Casting to decimal gives these semantics but converts every
value to a string. Nearly all amounts have at most two decimal places, so these functions use
integer arithmetic and fall back to decimals only for values with more digits.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, floor, lit, pmod, rint, when

from tripmill.functions.columns import ColumnOrName, as_column

_BILLION = 10**9


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded down so that negative results are evenly spaced too."""
    return trunc_div(dividend - pmod(dividend, divisor), divisor)


def divide_half_up(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, ties away from zero. Count must be positive or null."""
    magnitude = trunc_div(2 * F.abs(total) + count, 2 * count)
    return when(total < 0, -magnitude).otherwise(magnitude)


def divide_half_even(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, ties to even. Count must be positive or null."""
    is_tie_above_even = F.abs(2 * total) % (4 * count) == count
    return when(is_tie_above_even, trunc_div(total, count)).otherwise(
        divide_half_up(total, count)
    )


def _has_fractional_cents(amount: Column) -> Column:
    return rint(amount * 100) / 100 != amount


def cents(amount: ColumnOrName) -> Column:
    """Convert a finite amount to integer cents, rounding ties away from zero."""
    amount = as_column(amount)
    decimal_fallback = (amount.cast("decimal(14,2)") * 100).cast("bigint")
    return when(_has_fractional_cents(amount), decimal_fallback).otherwise(
        rint(amount * 100).cast("bigint")
    )


def cents_to_decimal(amount_cents: ColumnOrName, precision: int = 28) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return (as_column(amount_cents) * lit(Decimal("0.01"))).cast(
        f"decimal({precision},2)"
    )


def exact_sum_parts(amount: ColumnOrName) -> list[Column]:
    """Return three aggregates that together represent the exact sum of positive, non-null amounts.

    Each amount is split into integer hundredths and an 18-digit remainder, which is summed as two
    nine-digit halves. All three sums are longs, so the result is independent of summation order.
    Each group can hold nine billion amounts with a remainder without overflow.
    """
    amount = as_column(amount)
    scaled = when(_has_fractional_cents(amount), amount.cast("decimal(26,20)") * 100)
    hundredths = coalesce(
        floor(scaled).cast("bigint"), rint(amount * 100).cast("bigint")
    )
    fraction_digits = (scaled - floor(scaled)).cast("decimal(18,18)") * lit(
        Decimal(_BILLION**2)
    )
    remainder = coalesce(fraction_digits.cast("bigint"), lit(0))
    return [
        F.sum(hundredths),
        F.sum(trunc_div(remainder, _BILLION)),
        F.sum(remainder % _BILLION),
    ]


def mean_from_sum_parts(
    hundredths: Column, remainder_high: Column, remainder_low: Column, count: Column
) -> Column:
    """Compute the mean in hundredths, rounded half up, from `exact_sum_parts` and a count."""
    half_hundredths = 2 * hundredths + trunc_div(
        remainder_high + trunc_div(remainder_low, _BILLION), _BILLION // 2
    )
    return trunc_div(half_hundredths + count, 2 * count)
