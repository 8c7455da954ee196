"""Counts, shares, modes and outcome rates for categorical string columns. Values are always compared exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.rounding import format_percent
from tallyworks.operators.ranking import first_per_key, rank_rows, running_total
from tallyworks.operators.reshape import unpivot_columns


def _unpivot_segments(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    unpivoted = unpivot_columns(df, columns, "string", keep).withColumnRenamed(
        "value", "segment"
    )
    return unpivoted.filter(F.col("segment").isNotNull())


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each ``column_name`` and non-null value (``segment``)."""
    return (
        _unpivot_segments(df, columns)
        .groupBy("column_name", "segment")
        .agg(F.count("*").alias("n"))
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column, breaking ties by smallest value. All-null columns are omitted."""
    modes = first_per_key(
        category_counts(df, columns), ["column_name"], [F.desc("n"), "segment"]
    )
    return dict(modes.select("column_name", "segment").collect())


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`category_counts` with each segment's rank by count (``place``) and percentage of non-null rows."""
    ranked = running_total(
        category_counts(df, columns),
        ["column_name"],
        [F.desc("n"), "segment"],
        weight=F.lit(1),
        total_of=F.col("n"),
    )
    n, total = F.col("n"), F.col("total")
    return ranked.select(
        "column_name",
        "segment",
        F.col("running").alias("place"),
        "n",
        (100 * n / total).alias("share_pct"),
        format_percent(n, total, 1).alias("share_label"),
    )


def outcome_rates(
    df: DataFrame, columns: Sequence[str], target_col: str, outcomes: Sequence[str]
) -> DataFrame:
    """Compute the rate of each outcome per column and segment, over rows where ``target_col`` is not null.

    Each outcome gets an ``<outcome>_rate`` and a whole-percent ``<outcome>_label``; ``other_rate`` is the remainder.
    """
    target, n = F.col(target_col), F.count("*")
    outcome_counts = {outcome: F.count_if(target == outcome) for outcome in outcomes}
    return (
        _unpivot_segments(df.filter(target.isNotNull()), columns, keep=[target_col])
        .groupBy("column_name", "segment")
        .agg(
            n.alias("n"),
            *[
                (count / n).alias(f"{outcome}_rate")
                for outcome, count in outcome_counts.items()
            ],
            (F.count_if(~target.isin(*outcomes)) / n).alias("other_rate"),
            *[
                format_percent(count, n).alias(f"{outcome}_label")
                for outcome, count in outcome_counts.items()
            ],
        )
    )


def distinct_by_first_occurrence(
    df: DataFrame, col_name: str, order_col: str
) -> DataFrame:
    """Return a column's distinct values, each with its minimum ``order_col`` and its rank by that (``place``)."""
    return rank_rows(
        df.groupBy(col_name).agg(F.min(order_col).alias(f"first_{order_col}")),
        [f"first_{order_col}"],
    )
