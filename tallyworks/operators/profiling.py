"""Table profiling: shape, missing value counts and numeric summary statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyworks.functions.values import column, finite_or_null
from tallyworks.operators.quantiles import (
    approximate_quantiles,
    cumulative_counts,
    quartiles,
)
from tallyworks.operators.reshape import unpivot_columns

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_SUMMARY_COLUMNS = [
    "column_name",
    "n",
    "mean",
    "std",
    "min_value",
    *_QUARTILES,
    "max_value",
]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def table_profile(
    df: DataFrame, stages: Mapping[str, Sequence[Column | str]] | None = None
) -> DataFrame:
    """Return one row per column with its position, type, missing value count and the table's row and column counts.

    ``stages`` names several projections of ``df``, such as before and after cleaning, to be profiled in one pass.
    Null, NaN and infinite values count as missing; empty strings do not.
    """
    stages = stages or {"table": ["*"]}
    projected_df = df.select(
        *[F.struct(*columns).alias(stage) for stage, columns in stages.items()]
    )
    column_stats = []
    for stage in projected_df.schema:
        for position, field in enumerate(stage.dataType, start=1):
            present_count = F.count(
                finite_or_null(column(stage.name)[field.name], field.dataType)
            )
            metadata = [
                stage.name,
                field.name,
                position,
                field.dataType.simpleString(),
                len(stage.dataType),
            ]
            column_stats.append(
                F.struct(*map(F.lit, metadata), present_count.alias("present"))
            )
    stats_df = projected_df.agg(
        F.array(*column_stats).alias("findings"), F.count("*").alias("row_count")
    )
    metadata_cols = ["stage", "column_name", "column_no", "data_type"]
    return (
        stats_df.select(F.inline("findings"), "row_count")
        .toDF(*metadata_cols, "column_count", "present", "row_count")
        .select(
            *metadata_cols,
            "row_count",
            "column_count",
            (F.col("row_count") - F.col("present")).alias("missing"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    columns = columns or numeric_columns(df)
    return (
        _moments(df, columns)
        .join(column_quartiles(df, columns), "column_name", "left")
        .select(*_SUMMARY_COLUMNS)
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`describe` in one pass, with a relative rank error of at most ``rank_error`` per quartile."""

    def approx_quartiles(value: Column) -> Column:
        return approximate_quantiles(value, _QUARTILES.values(), rank_error).alias(
            "quartiles"
        )

    quartile_cols = {
        name: F.col("quartiles")[index] for index, name in enumerate(_QUARTILES)
    }
    stats_df = _moments(df, columns or numeric_columns(df), approx_quartiles)
    return stats_df.withColumns(quartile_cols).select(*_SUMMARY_COLUMNS)


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``q1``, ``median`` and ``q3`` for each column that has finite values."""
    counts_df = cumulative_counts(
        unpivot_columns(df, columns, "double"), ["column_name"], "value"
    )
    return counts_df.groupBy("column_name").agg(*quartiles())


def _moments(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Callable[[Column], Column]
) -> DataFrame:
    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(column(name), df.schema[name].dataType).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *[agg_fn(value) for agg_fn in extra_aggs],
        )

    return df.agg(F.array(*map(build_stats_struct, columns)).alias("figures")).select(
        F.inline("figures")
    )
