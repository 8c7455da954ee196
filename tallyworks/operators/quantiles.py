"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds every distinct value of a group in one task's memory. This module instead
computes a distributed cumulative sum of the value counts and looks up where that sum exceeds the quantile's position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.values import column, is_finite
from tallyworks.operators.ranking import running_total


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the keys, each distinct finite ``value`` as a double, and its count ``n``."""
    values_df = df.select(
        *keys, column(value_col).cast("double").alias("value")
    ).filter(is_finite(F.col("value")))
    return values_df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return :func:`value_counts` with the inclusive cumulative count ``running`` and the group's ``total``."""
    return running_total(value_counts(df, keys, value_col), keys, ["value"], F.col("n"))


def quantile_bounds(p: float) -> tuple[Column, Column]:
    """Return aggregates over :func:`cumulative_counts` for the sorted values bracketing position ``p * (n - 1)``."""
    position = (F.col("total") - 1) * p

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running") > index, F.col("value")))

    return value_at(F.floor(position)), value_at(F.ceil(position))


def quantile(p: float) -> Column:
    """Return an aggregate over :func:`cumulative_counts` for quantile ``p``, using linear interpolation."""
    lower, upper = quantile_bounds(p)
    return lower + (upper - lower) * ((F.max("total") - 1) * p % 1)


def quartiles() -> list[Column]:
    """Return aggregates over :func:`cumulative_counts` for ``q1``, ``median`` and ``q3``."""
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def approximate_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate raw rows into an array of approximate quantiles, each with a rank error of at most ``rank_error * n``.

    Uses a single pass and a bounded-size sketch. Spark's accuracy is set to twice what the error bound requires.
    """
    return F.percentile_approx(value, list(probabilities), round(2 / rank_error))
