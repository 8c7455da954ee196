"""Exact rounding of means and ratios.

A floating-point mean depends on summation order, and Spark's decimal mean is already rounded, so either can round
the wrong way near a tie. These expressions use integer division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integer or decimal columns and return a double, rounded half away from zero.

    Returns null if the denominator is zero. The result must not exceed 17 digits.
    """
    # One extra digit, truncated rather than rounded, is enough to round correctly.
    scale = 10 ** (digits + 1)
    scaled = numerator * Decimal(scale)
    # Decimal division is slow, so try 64-bit division first. With an integral denominator, truncating the numerator
    # does not change the quotient.
    long_quotient = _integer_divide(
        scaled.try_cast("long"), F.when(denominator % 1 == 0, denominator)
    )
    return (
        F.round(F.coalesce(long_quotient, _integer_divide(scaled, denominator)), -1)
        / scale
    )


def rounded_mean(value: Column, digits: int) -> Column:
    """Aggregate an integer or decimal column to the mean of its non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), digits)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if either operand is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def format_percent(count: Column, total: Column, digits: int = 0) -> Column:
    """Format ``count`` as a percentage of ``total``, e.g. ``8%`` or ``7.0%``, rounding half to even."""
    scaled = count * (100 * 10**digits)
    quotient = _integer_divide(scaled, total)
    twice_remainder = 2 * (scaled - quotient * total)
    should_round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (quotient % 2 == 1)
    )
    percentage = (quotient + should_round_up.cast("int")) * Decimal(1).scaleb(-digits)
    return F.concat(percentage.cast("string"), F.lit("%"))


def size_label(size_bytes: Column) -> Column:
    """Format a human-readable size, e.g. ``5756 kB``, in the smallest unit whose rounded value is below 10240."""
    label = None
    for power, unit in reversed(list(enumerate(["bytes", "kB", "MB", "GB", "TB"]))):
        rounded_size = rounded_ratio(size_bytes, F.lit(1024**power), 0).cast("long")
        text = F.concat(rounded_size, F.lit(f" {unit}"))
        label = (
            text
            if label is None
            else F.when(size_bytes < 10239.5 * 1024**power, text).otherwise(label)
        )
    return label
