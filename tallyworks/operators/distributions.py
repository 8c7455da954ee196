"""Statistics for box plots, histograms and density curves.

Each operator first collects one row of summary statistics per column, then uses them as literals in a second pass.
Non-finite values are ignored.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.values import column, is_finite, recode
from tallyworks.operators.profiling import column_quartiles
from tallyworks.operators.quantiles import cumulative_counts, quartiles, value_counts
from tallyworks.operators.reshape import unpivot_columns
from tallyworks.session import create_small_dataframe


def _fences(q1: float, q3: float, iqr_multiplier: float) -> tuple[float, float]:
    return q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)


def _finite_values(df: DataFrame, col_name: str) -> DataFrame:
    return df.select(column(col_name).cast("double").alias("value")).filter(
        is_finite(F.col("value"))
    )


def box_plot(df: DataFrame, col_name: str, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return one row with the count, quartiles, whiskers and number of outliers on each side.

    Each whisker ends at the furthest value within ``iqr_multiplier`` * IQR of the box, and never inside the box.
    """
    counts = cumulative_counts(df, [], col_name)
    stats = counts.agg(*quartiles()).first()
    low, high = (
        (None, None)
        if stats.q1 is None
        else _fences(stats.q1, stats.q3, iqr_multiplier)
    )
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts.agg(
        count_where(F.lit(True)).alias("n"),
        *[
            F.lit(quartile).cast("double").alias(name)
            for name, quartile in stats.asDict().items()
        ],
        F.least(F.min(F.when(value >= low, value)), F.lit(stats.q1)).alias(
            "whisker_low"
        ),
        F.greatest(F.max(F.when(value <= high, value)), F.lit(stats.q3)).alias(
            "whisker_high"
        ),
        count_where(value < low).alias("outliers_low"),
        count_where(value > high).alias("outliers_high"),
    )


def find_outliers(
    df: DataFrame, key_col: str, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the row key, ``column_name``, ``observed`` and ``side`` of each value outside its column's IQR fences."""
    lower_fences = dict.fromkeys(columns, -math.inf)
    upper_fences = dict.fromkeys(columns, math.inf)
    for stats in column_quartiles(df, columns).collect():
        lower_fences[stats.column_name], upper_fences[stats.column_name] = _fences(
            stats.q1, stats.q3, iqr_multiplier
        )

    has_outlier = reduce(
        or_,
        [
            ~column(name).between(lower_fences[name], upper_fences[name])
            for name in columns
        ],
    )
    name, value = F.col("column_name"), F.col("value")
    side = F.when(value < recode(name, lower_fences), "low").when(
        value > recode(name, upper_fences), "high"
    )
    return (
        unpivot_columns(df.filter(has_outlier), columns, "double", keep=[key_col])
        .filter(is_finite(value) & side.isNotNull())
        .select(key_col, name, value.alias("observed"), side.alias("side"))
    )


def histogram(df: DataFrame, col_name: str, bins: int = 15) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column gets a range of 1.
    """
    values = _finite_values(df, col_name)
    low, high = values.agg(F.min("value"), F.max("value")).first()
    rows = []
    if low is not None:
        if low == high:
            low, high = low - 0.5, high + 0.5

        def bin_edge(index):
            return low + index * (high - low) / bins

        # Floating-point division can be off by one bin, so correct the index against the reported edges.
        value = F.col("value")
        estimate = F.floor((value - low) * bins / (high - low))
        corrected = (
            F.when(value < bin_edge(estimate), estimate - 1)
            .when(value >= bin_edge(estimate + 1), estimate + 1)
            .otherwise(estimate)
        )
        index = F.least(corrected, F.lit(bins - 1))
        counts = dict(values.groupBy(index).count().collect())
        rows = [
            (index + 1, bin_edge(index), bin_edge(index + 1), counts.get(index, 0))
            for index in range(bins)
        ]
    return create_small_dataframe(
        df.sparkSession, rows, "bin_no int, bin_low double, bin_high double, n long"
    )


def kernel_density(
    df: DataFrame, col_name: str, num_points: int = 200, bins: int = 15
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points over the value range.

    ``scaled_count`` is the density scaled to match a histogram with ``bins`` bins. A constant column returns no rows.
    """
    agg_exprs = [
        F.count("value"),
        F.min("value"),
        F.max("value"),
        F.stddev_samp("value"),
    ]
    n, low, high, stddev = _finite_values(df, col_name).agg(*agg_exprs).first()
    if low == high:
        empty_df = create_small_dataframe(
            df.sparkSession,
            [],
            "point_no int, point double, density double, scaled_count double",
        )
        return empty_df.withColumnRenamed("point", col_name)

    bandwidth = stddev * n ** (-1 / 5)
    point = low + F.col("point_no") * (high - low) / (num_points - 1)
    distance = (point - F.col("value")) / bandwidth
    density = F.sum(F.col("n") * F.exp(-distance * distance / 2)) / (
        n * bandwidth * math.sqrt(2 * math.pi)
    )
    # Duplicate values share one weighted kernel, and partial aggregation sums the kernels per point before the shuffle.
    return (
        value_counts(df, [], col_name)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .groupBy("point_no")
        .agg(
            point.alias(col_name),
            density.alias("density"),
            (density * n * (high - low) / bins).alias("scaled_count"),
        )
        .orderBy("point_no")
    )
