"""Reshaping and repartitioning helpers that improve parallelism."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.values import column
from tallyworks.session import estimate_size_bytes

_ROW_GROUP_BYTES = 128 * 2**20


def as_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per mapping. Values may be columns or literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``column_name``, and ``value`` cast to ``value_type``."""
    value_cols = [column(name).cast(value_type).alias(name) for name in columns]
    return df.unpivot(
        [column(name) for name in keep], value_cols, "column_name", "value"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a single small file across all cores, so that expensive per-row work does not run in one task.
    Larger inputs are already partitioned well enough by the scan and are returned unchanged.
    """
    if (
        df.isStreaming
        or estimate_size_bytes(df) >= _ROW_GROUP_BYTES
        or len(df.inputFiles()) != 1
    ):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
