"""Column helpers for missing values, recoding and other common operations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots (e.g. in CSV headers) are not parsed as nesting."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so a range works and allows Parquet pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinities with null so that missing values have a single representation."""
    return (
        F.when(is_finite(value), value)
        if isinstance(data_type, (DoubleType, FloatType))
        else value
    )


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up values in a small mapping. Unmapped values become null."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), value
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row when selected.

    Predicate pushdown inlines an ordinary projected expression into every filter that references it, but does not
    push filters on a generator's output past the generator.
    """
    return F.explode(F.array(value))
