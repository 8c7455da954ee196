"""Ordinal encoding of categorical columns and z-score standardization of numeric columns.

Both are fitted on one DataFrame and can be applied to any other.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyworks.functions.values import recode
from tallyworks.operators.ranking import running_total, top_k_per_key
from tallyworks.operators.reshape import unpivot_columns
from tallyworks.session import stage_as_parquet

FREQUENT_CATEGORIES = 128


class CodeBook:
    """An ordinal encoder that maps each column's categories to codes 0 to k-1.

    The lookup table has ``column_name``, ``category``, ``code``, the category's row count (``rows``) and the column's
    cardinality (``k``). The ``num_frequent`` most common categories of each column are inlined as literals, so they
    never become hot join keys. The rest are encoded with a join.
    """

    def __init__(
        self,
        columns: Sequence[str],
        table: DataFrame,
        num_frequent: int = FREQUENT_CATEGORIES,
    ):
        self.columns, self.table = list(columns), table
        entries = top_k_per_key(
            table, ["column_name"], [F.desc("rows"), "code"], num_frequent
        ).collect()
        self._sizes = {entry.column_name: entry.k for entry in entries}
        self._frequent = {
            name: {e.category: e.code for e in entries if e.column_name == name}
            for name in columns
        }

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_frequent: int = FREQUENT_CATEGORIES,
    ) -> "CodeBook":
        """Index each column's distinct non-null values in ascending order: strings by code point, numbers by value."""
        numeric_cols = [
            name
            for name in columns
            if isinstance(df.schema[name].dataType, NumericType)
        ]
        categories = (
            unpivot_columns(df, columns, "string")
            .dropna()
            .groupBy("column_name", "value")
            .count()
        )
        numeric_value = F.when(
            F.col("column_name").isin(numeric_cols), F.col("value").try_cast("double")
        )
        ranked = running_total(
            categories.withColumn("number", numeric_value),
            ["column_name"],
            ["number", "value"],
            F.lit(1),
        )
        table = ranked.select(
            "column_name", "value", (F.col("running") - 1).cast("int"), "count", "total"
        )
        return cls(
            columns,
            stage_as_parquet(
                table.toDF("column_name", "category", "code", "rows", "k"), "codes"
            ),
            num_frequent,
        )

    def encode(self, df: DataFrame, code_unseen: bool = False) -> DataFrame:
        """Replace each column with its codes. Unseen values become null, or k if ``code_unseen`` is set."""
        codes = {
            name: recode(F.col(name).cast("string"), mapping).cast("int")
            for name, mapping in self._frequent.items()
        }
        encoded = df
        for name, cardinality in self._sizes.items():
            if cardinality > len(self._frequent[name]):
                # Salt rows that need no lookup with a non-matching key, spreading them across partitions to avoid skew.
                salt = F.when(codes[name].isNull() & F.isnotnull(name), 0).otherwise(
                    F.xxhash64(*df.columns)
                )
                lookup = self.table.filter(F.col("column_name") == name).select(
                    "category", F.lit(0), "code"
                )
                salted = encoded.withColumns(
                    {"_category": F.col(name).cast("string"), "_scatter": salt}
                )
                encoded = salted.join(
                    lookup.toDF("_category", "_scatter", f"_{name}"),
                    ["_category", "_scatter"],
                    "left",
                )
                codes[name] = F.coalesce(codes[name], f"_{name}")
        encoded = encoded.withColumns(codes).select(*df.columns)
        return (
            encoded.fillna({name: self._sizes.get(name, 0) for name in self.columns})
            if code_unseen
            else encoded
        )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that holds each column's mean and population standard deviation."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        def compute_moments(name: str) -> Column:
            # Rounding error can give a constant column a tiny non-zero stddev, so compare min and max to detect it.
            stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(
                0.0
            )
            return F.array(F.coalesce(F.avg(name).cast("double"), F.lit(0.0)), stddev)

        return cls(
            dict(
                zip(columns, map(tuple, df.agg(*map(compute_moments, columns)).first()))
            )
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score. Constant columns become 0, and nulls are preserved."""

        def z_score(name: str, mean: float, stddev: float) -> Column:
            return (
                (F.col(name) - mean) / stddev
                if stddev
                else F.when(F.col(name).isNotNull(), 0.0)
            )

        return df.withColumns(
            {name: z_score(name, *moments) for name, moments in self.moments.items()}
        )
