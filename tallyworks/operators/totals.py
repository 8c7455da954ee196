"""Re-aggregatable count, min, max and exactly rounded mean of a floating-point amount.

Amounts are summed using their printed decimal representation, so a mean does not depend on partitioning and a mean
of 100.005 correctly rounds up. No single decimal type has enough precision for this, so the integer and fractional
parts are summed separately and the mean is rounded once.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.rounding import rounded_ratio

# At this magnitude and above, a double lacks the precision to represent cents, so exact rounding does not apply.
_MAX_EXACT_MAGNITUDE = 1e15

# A scale of 20 preserves every digit of amounts of 0.001 or more. Amounts of 1e18 or more are summed separately.
_DECIMAL_TYPE = "decimal(38,20)"
_SUM_COLUMNS = ("whole_sum", "fraction_sum", "huge_sum")


def total_columns(amount: Column, weight: Column | None = None) -> list[Column]:
    """Aggregate non-null amounts, each counted ``weight`` times, into ``n``, ``low``, ``high`` and three sums."""
    count, parts = F.count(amount), _split_amount(amount)
    if weight is not None:
        count = F.sum(F.when(amount.isNotNull(), weight).otherwise(0))
        parts = {
            name: part * weight.cast("decimal(13,0)") for name, part in parts.items()
        }
    sums = [F.sum(part).alias(name) for name, part in parts.items()]
    return [
        count.alias("n"),
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
        *sums,
    ]


def roll_up_totals(
    totals_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of :func:`total_columns` to a coarser grain, also computing any ``extra_aggs``."""
    sums = [F.sum(name).alias(name) for name in ("n", *_SUM_COLUMNS)]
    return totals_df.groupBy(*keys).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), *sums, *extra_aggs
    )


def mean(digits: int) -> Column:
    """Compute the mean from :func:`total_columns`, rounded half away from zero; null if there are no amounts."""
    return _mean_from_sums(
        {name: F.col(name) for name in _SUM_COLUMNS}, F.col("n"), digits
    )


def midpoint(low: Column, high: Column, digits: int) -> Column:
    """Return the mean of two amounts, rounded half away from zero."""
    low_parts = _split_amount(low)
    high_parts = _split_amount(high)
    sums = {
        name: F.zeroifnull(low_parts[name]) + F.zeroifnull(high_parts[name])
        for name in _SUM_COLUMNS
    }
    return F.when(
        low.isNotNull() & high.isNotNull(), _mean_from_sums(sums, F.lit(2), digits)
    )


def percent_change(base: Column, current: Column, digits: int) -> Column:
    """Return the percent change between two rounded amounts, rounded half away from zero; null if ``base`` is 0."""
    approx_change = F.try_divide(current - base, base) * 100
    base_decimal, current_decimal = (
        amount.try_cast("decimal(24,9)") for amount in (base, current)
    )
    exact_change = rounded_ratio(
        (current_decimal - base_decimal) * 100, base_decimal, digits
    )
    in_exact_range = (
        F.greatest(*map(F.abs, (base, current, approx_change))) < _MAX_EXACT_MAGNITUDE
    )
    return F.when(in_exact_range, exact_change).otherwise(
        F.round(approx_change, digits)
    )


def _split_amount(amount: Column) -> dict[str, Column]:
    decimal_amount = amount.try_cast(_DECIMAL_TYPE)
    whole = decimal_amount.cast("long")
    # Most amounts are integers, so skip the slow decimal division for them.
    fraction = F.when(amount % 1 != 0, decimal_amount % Decimal(1))
    return dict(
        zip(
            _SUM_COLUMNS,
            (
                whole.cast("decimal(19,0)"),
                fraction,
                F.when(F.abs(amount) >= 1e18, amount),
            ),
        )
    )


def _mean_from_sums(sums: Mapping[str, Column], count: Column, digits: int) -> Column:
    whole, fraction, overflow = (F.zeroifnull(sums[name]) for name in _SUM_COLUMNS)
    approx_mean = F.try_divide(
        overflow + whole.cast("double") + fraction.cast("double"), count
    )

    # Rounding the mean only requires one extra digit of the sum, truncated towards zero.
    scale = 10 ** (digits + 1)
    whole = whole * Decimal(scale)
    fraction = fraction.cast("decimal(33,20)") * Decimal(scale)
    truncated_sum = whole + F.when(approx_mean >= 0, F.floor(fraction)).otherwise(
        F.ceil(fraction)
    )
    exact_mean = F.round(F.call_function("div", truncated_sum, count), -1) / scale
    return F.when(
        (overflow == 0) & (F.abs(approx_mean) < _MAX_EXACT_MAGNITUDE), exact_mean
    ).otherwise(F.round(approx_mean, digits))
