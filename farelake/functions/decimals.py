"""Exact fixed-point arithmetic for money, miles and minutes, which all have two decimal places.

Rounding is half away from zero, and overflow returns null instead of failing the job, regardless of ANSI mode.
Results match Spark's native decimal casts, sums and averages, but are computed on integer hundredths, which is
much faster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    nullifzero,
    rint,
    signum,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from farelake.functions.columns import as_column

# An interval holds 12 digits of whole seconds, so it can represent a scale-2 decimal with precision up to 14.
_INTERVAL_PRECISION = 14


def to_hundredths(value: Column | str) -> Column:
    """Convert a scale-2 decimal with precision up to 15 to bigint hundredths."""
    return rint(as_column(value) * 100.0).cast("bigint")


def from_hundredths(value: Column | str, precision: int = 22) -> Column:
    """Convert hundredths to a scale-2 decimal.

    When the precision allows, the value is cast via a seconds interval, the only fractional type that Spark casts to
    decimal without arbitrary-precision arithmetic.
    """
    hundredth = (
        expr("INTERVAL '0.01' SECOND")
        if precision <= _INTERVAL_PRECISION
        else lit(Decimal("0.01"))
    )
    return try_multiply(hundredth, value).try_cast(f"decimal({precision},2)")


def to_decimal(value: Column) -> Column:
    """A double as decimal(10,2), rounded from its shortest decimal form: 1.005 gives 1.01, NaN gives null.

    A plain cast finds that form by printing and parsing the double. It is enough to know on which side of the nearest
    half cent the value lies; one that is right on it keeps the half, which is then rounded away from zero.
    """
    half_cent = rint(value * 100 - 0.5) + 0.5
    return from_hundredths(
        half_cent + 0.5 * signum(value - half_cent / 100), precision=10
    )


def exact_sum(value: Column | str) -> Column:
    """Return the decimal(22,2) sum of the non-null values in a group, or null if there are none."""
    return from_hundredths(try_sum(to_hundredths(value)))


def unrounded_mean(value: Column | str) -> Column:
    """Return the mean of the non-null values in a group as a double, independent of summation order."""
    return try_divide(try_sum(to_hundredths(value)), 100.0 * F.count(value))


def rounded_mean(hundredths: Column, count: Column) -> Column:
    """The decimal(10,2) mean of ``count`` values that add up to ``hundredths``; null if there are none.

    Like a decimal average it is rounded to six places and then to two, so 0.49995 of a hundredth already rounds up.
    """
    rounds_up = 100_000 * F.abs(hundredths % count) >= 49_995 * count
    mean = call_function("div", hundredths, count) + when(
        rounds_up, signum(hundredths)
    ).otherwise(0)
    return from_hundredths(when(count > 0, mean), precision=10)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, precision: int = 18
) -> Column:
    """Return the exact quotient rounded once to two decimal places, or null if the denominator is zero.

    Decimal ``/`` rounds implicitly. To avoid double rounding, the quotient is truncated to three decimal places,
    which does not affect ties.
    """
    scaled = as_column(numerator).cast("decimal(30,2)") * 1000
    divisor = nullifzero(denominator)
    thousandths = (scaled - scaled % divisor) / divisor
    return (thousandths * Decimal("0.001")).try_cast(f"decimal({precision},2)")


def percent(part: Column | str, total: Column | str, precision: int = 18) -> Column:
    """Return ``part`` as a percentage of ``total``, to two decimal places, or null if ``total`` is zero."""
    return rounded_ratio(100 * as_column(part), total, precision)


def percent_change(current: str, previous: str, precision: int = 18) -> Column:
    """Return the percentage change, to two decimal places, or null if the previous value is zero."""
    return percent(col(current) - col(previous), previous, precision)
