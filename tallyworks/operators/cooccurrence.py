"""Count item co-occurrences in baskets without materializing each basket's pairs.

Given the basket-by-item count matrix A, the pair counts are the entries of A^T A. Each task multiplies its own baskets
and emits only partial sums, so the size of that shuffle depends on the catalogue rather than on the baskets.

Items are hashed into blocks, and each task computes the product one tile (a pair of blocks) at a time. No matrix is
therefore wider than two blocks, regardless of basket size.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import add, itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.session import checkpoint_to_shared_dir, stage_as_parquet

BLOCK_ITEMS = 512

# An entry belongs to a tile's left (-1) or right (1) operand, or to both when a block is multiplied by itself.
_BOTH_SIDES = 0

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_counts(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    num_items: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``n``, the number of same-basket row pairs, for each item pair with ``item1`` < ``item2``.

    Baskets and items must be integers, and ``num_items`` is an upper bound on the number of distinct items. Duplicate
    rows multiply the counts.
    """
    return _multiply_tiles(
        _count_basket_items(df, basket_col, item_col),
        math.ceil(num_items / block_items),
    )


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_share: float,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return the rows of :func:`pair_counts` that account for at least ``min_share`` of all pairs.

    Infrequent items are pruned first. A pair's count is bounded by the total pair count of either of its items, which
    can be derived from basket sizes alone. At most ``2 / min_share`` items reach the threshold, regardless of
    catalogue size, and only those are multiplied.
    """
    share = Fraction(str(min_share))
    weights = stage_as_parquet(_count_basket_items(df, basket_col, item_col), "baskets")
    weight = F.col("weight").cast("decimal(19,0)")
    other_items_weight = F.sum("weight").over(Window.partitionBy("basket")) - F.col(
        "weight"
    )
    item_totals = (
        weights.withColumn("pairs", weight * other_items_weight)
        .groupBy("item")
        .agg(F.sum("pairs").alias("pairs"))
    )
    item_totals = checkpoint_to_shared_dir(item_totals)
    threshold = math.ceil(
        share * int(item_totals.agg(F.sum("pairs")).first()[0] or 0) / 2
    )
    candidates = F.broadcast(item_totals.where(F.col("pairs") >= max(threshold, 1)))
    num_blocks = math.ceil(candidates.count() / block_items)
    return _multiply_tiles(
        weights.join(candidates, "item", "left_semi"), num_blocks
    ).where(F.col("n") >= threshold)


def _count_basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return the entries of A. Partial aggregation collapses a hot basket's duplicate rows before the shuffle."""
    basket_items = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).cast("long").alias("item")
    )
    non_null = basket_items.where(
        F.col("basket").isNotNull() & F.col("item").isNotNull()
    )
    return non_null.groupBy("basket", "item").agg(F.count("*").alias("weight"))


def _multiply_tiles(weights: DataFrame, num_blocks: int) -> DataFrame:
    """Partition by basket, assign each entry to its tiles and sides, and sum the per-partition products."""
    block = F.col("block")
    other_block = F.col("other_block")
    with_blocks = weights.withColumn(
        "block", F.pmod(F.xxhash64("item"), max(num_blocks, 1))
    )
    with_blocks = with_blocks.withColumn(
        "blocks", F.collect_set("block").over(Window.partitionBy("basket"))
    )
    tile = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    return (
        with_blocks.withColumn("other_block", F.explode("blocks"))
        .select(
            tile.alias("tile"),
            "basket",
            F.signum(block - other_block).cast("long").alias("side"),
            "item",
            "weight",
        )
        .sortWithinPartitions("tile", "basket")
        .mapInPandas(_multiply_partition, "item1 long, item2 long, n long")
        .groupBy("item1", "item2")
        .agg(F.sum("n").alias("n"))
    )


def _multiply_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one partition's partial pair counts: the non-zero sums above the diagonal of each tile."""
    chunks = (
        chunk
        for entries in _rebatch_by_basket(batches)
        for chunk in entries.groupby("tile")
    )
    for _, tile_chunks in groupby(chunks, key=itemgetter(0)):
        sums = pd.DataFrame(
            index=pd.RangeIndex(0), columns=pd.RangeIndex(0), dtype=np.int64
        )
        for _, entries in tile_chunks:
            sums = add(*sums.align(_pair_matrix(entries), fill_value=0))
        row_idx, col_idx = np.nonzero(np.triu(sums, 1))
        counts = sums.to_numpy()[row_idx, col_idx].astype(np.int64)
        yield pd.DataFrame(
            {"item1": sums.index[row_idx], "item2": sums.index[col_idx], "n": counts}
        )


def _rebatch_by_basket(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align batches to basket boundaries by buffering each batch's last basket, which may continue in the next."""
    pending = None
    for batch in batches:
        entries = pd.concat([pending, batch], ignore_index=True)
        is_last = (entries["tile"] == entries["tile"].iat[-1]) & (
            entries["basket"] == entries["basket"].iat[-1]
        )
        yield entries[~is_last]
        pending = entries[is_last]
    if pending is not None:
        yield pending


def _pair_matrix(entries: pd.DataFrame) -> pd.DataFrame:
    """Compute the symmetric pair-count matrix for a batch of baskets in one tile, as a sparse-dense product."""
    row_idx, baskets = pd.factorize(entries["basket"])
    col_idx, items = pd.factorize(entries["item"], sort=True)
    weights = entries["weight"].to_numpy()
    side = entries["side"].to_numpy()
    if np.square(weights, dtype=float).sum() > 2**40:
        # NumPy integers overflow silently. With Python integers, a count too large for its column fails the job.
        weights = weights.astype(object)
    right = np.zeros((len(baskets), len(items)), weights.dtype)
    right[row_idx, col_idx] = weights * (side >= _BOTH_SIDES)

    sums = np.zeros((len(items), len(items)), weights.dtype)
    indices_by_item = np.split(
        np.argsort(col_idx, kind="stable"), np.cumsum(np.bincount(col_idx))[:-1]
    )
    for item_idx, entry_idx in enumerate(indices_by_item):
        if side[entry_idx[0]] <= _BOTH_SIDES:
            sums[item_idx] = np.einsum(
                "i,ij->j", weights[entry_idx], right[row_idx[entry_idx]]
            )
    return pd.DataFrame(sums if side[0] == _BOTH_SIDES else sums + sums.T, items, items)
