"""Row numbers, running totals and top-k that avoid processing an unbounded group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import left_join_null_safe
from tallyworks.session import checkpoint_to_shared_dir

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33

# Keys that differ only in this many low-order bits are numbered in the same block.
_BLOCK_BITS = 12


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1.

    For ``k`` up to 1000, Spark limits each input partition to ``k`` rows per key before the shuffle, so hot keys
    do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(name, row_number)
        .filter(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("long"))
    )


def rank_rows(
    df: DataFrame, order_by: SortOrder, limit: int | None = None, name: str = "place"
) -> DataFrame:
    """Sort the rows and prepend a 1-based row number column, keeping at most ``limit`` rows if given.

    ``order_by`` must have no ties. A full ranking uses a range-partitioned sort, checkpointed to keep its partitions
    stable. Each row number is the row's position in its partition plus the sizes of all preceding partitions.
    """
    if limit is not None:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
        return df.orderBy(*order_by).limit(limit).select(row_number.alias(name), "*")

    sorted_df = checkpoint_to_shared_dir(
        df.orderBy(*order_by).withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", _POSITION_BITS).cast("int")
    num_partitions = sorted_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=1,
        )
    )
    row_number = F.lit(np.array(offsets, np.int64))[partition_id] + F.col(
        "_position"
    ) % (1 << _POSITION_BITS)
    return sorted_df.select(row_number.alias(name), "*").drop("_position")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    total_of: Column | None = None,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` per key, and ``total``, the per-key sum of
    ``total_of``, which defaults to ``weight``.

    ``order_by`` must have no ties within a key. Range partitioning splits large keys into slices, one per partition.
    Each slice is summed independently and offset by the sum of the preceding slices.
    """
    total_of = weight if total_of is None else total_of
    sliced_df = checkpoint_to_shared_dir(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    running = F.sum(weight).over(
        slice_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    total = F.sum(total_of).over(slice_window)
    if sliced_df.rdd.getNumPartitions() > 1:
        sliced_df = left_join_null_safe(
            sliced_df,
            F.broadcast(_slice_offsets(sliced_df, keys, weight, total_of)),
            [*keys, "_slice"],
        )
        running = running + F.coalesce("_before", F.lit(0))
        total = F.coalesce("_total", total)
    return sliced_df.select(*df.columns, running.alias("running"), total.alias("total"))


def _slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], weight: Column, total_of: Column
) -> DataFrame:
    """Return offsets and totals for keys that span multiple slices. Only the first and last key of a slice can do so,
    which bounds the result at two rows per slice regardless of key cardinality."""
    key_window = Window.partitionBy(*keys)
    window_cols = {
        "_before": F.sum("_size").over(key_window.orderBy("_slice")) - F.col("_size"),
        "_total": F.sum("_subtotal").over(key_window),
        "_slices": F.count("*").over(key_window),
    }
    subtotals_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.sum(weight).alias("_size"), F.sum(total_of).alias("_subtotal")
    )
    return subtotals_df.withColumns(window_cols).filter(F.col("_slices") > 1)


def rank_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each key. Scales to groups of any size."""
    return (
        running_total(df, keys, order_by, F.lit(1))
        .withColumnRenamed("running", name)
        .drop("total")
    )


def number_by_key(
    df: DataFrame, key: str, name: str, start: int = 1, tiebreakers: SortOrder = ()
) -> DataFrame:
    """Number rows consecutively from ``start``, ordered by a non-null integer key and then by ``tiebreakers``.

    Avoids both a global sort and a checkpoint of the rows. Keys that differ only in their lowest 12 bits form a
    block, so a block holds at most 4,096 keys regardless of their distribution. Rows are numbered within their block
    and offset by the row count of all preceding blocks. ``df`` is scanned twice, the first time only for its keys.
    """
    keyed_df = df.withColumn(
        "_block", F.shiftright(F.col(key).cast("long"), _BLOCK_BITS)
    )
    block_counts_df = running_total(
        keyed_df.groupBy("_block").count(), [], ["_block"], F.col("count")
    )
    offsets_df = block_counts_df.select(
        "_block", (F.col("running") - F.col("count") + (start - 1)).alias("_before")
    )
    numbered_df = keyed_df.withColumn(
        name,
        F.row_number().over(Window.partitionBy("_block").orderBy(key, *tiebreakers)),
    )
    return (
        numbered_df.join(offsets_df, "_block")
        .withColumn(name, F.col("_before") + F.col(name))
        .drop("_block", "_before")
    )
