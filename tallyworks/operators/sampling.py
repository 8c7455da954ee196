"""Previews, reproducible random samples and stratified splits.

Sampling uses a seeded hash of each row's unique key, so results do not depend on the order or partitioning of the
input and are deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.errors import InvalidInputError
from tallyworks.functions.values import recode
from tallyworks.operators.ranking import rank_rows
from tallyworks.session import checkpoint_to_shared_dir

# Number of low-order hash bits still unresolved after each pass of the split cutoff search.
_PREFIX_SHIFTS = (52, 39, 26, 13, 0)


def preview(
    df: DataFrame, n: int = 10, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``n`` arbitrary rows, numbered from 1 in ``preview_no``. The scan stops at the limit."""
    limited_df = df.select(*(columns or ["*"])).limit(n)
    return limited_df.select(
        F.row_number().over(Window.orderBy(F.lit(0))).alias("preview_no"), "*"
    )


def head(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first ``n`` rows, ordered by a unique column."""
    return df.orderBy(order_by).limit(n)


def _sampling_hash(key: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash. It is a bijection on 64-bit keys, so distinct keys never collide."""
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("long"))


def sample_exact(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, numbered from 0 in sampling order in ``sample_index``."""
    sample_df = checkpoint_to_shared_dir(
        rank_rows(df, [_sampling_hash(key, seed)], limit=n, name="sample_index")
    )
    if (available := sample_df.count()) < n:
        raise InvalidInputError(
            f"Cannot draw {n} rows without replacement from {available}"
        )
    return sample_df.withColumn("sample_index", F.col("sample_index") - 1)


def class_quotas(class_sizes: Mapping[int, int], fraction: float) -> dict[int, int]:
    """Allocate ``ceil(fraction * n)`` rows to classes by the largest remainder method; ties go to the smaller label."""
    total_rows = sum(class_sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total_rows)
    quotas = {
        label: sample_size * size // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total_rows), label),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    test_fraction: float = 0.3,
    seed: int = 42,
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly each class's quota of random rows, and ``train`` for the rest.

    The test rows of a class are those with the smallest hashes. Instead of sorting the rows, a few counting passes
    find the hash cutoff that fills each quota. Assigning the split is then a comparison that needs no shuffle.
    """
    row_hash = _sampling_hash(key, seed)
    hashes_df = df.filter(F.col(label_col).isin(*classes)).select(
        F.col(label_col).alias("label"), row_hash.alias("draw")
    )
    test_cutoff = recode(F.col(label_col), _find_test_cutoffs(hashes_df, test_fraction))
    return df.withColumn(
        "split", F.when(row_hash <= test_cutoff, "test").otherwise("train")
    )


@dataclass
class _CutoffSearch:
    """Search state for one class: the cutoff has rank ``needed`` among the hashes whose leading bits are ``prefix``."""

    needed: int
    prefix: int = 0

    def narrow(self, prefix_counts: Mapping[int, int]) -> bool:
        """Advance to the longer prefix that contains the cutoff. Return True if the cutoff is its last hash."""
        for self.prefix in sorted(prefix_counts):
            if prefix_counts[self.prefix] >= self.needed:
                break
            self.needed -= prefix_counts[self.prefix]
        return prefix_counts[self.prefix] == self.needed


def _find_test_cutoffs(hashes_df: DataFrame, test_fraction: float) -> dict[int, int]:
    """Find the inclusive hash cutoff for each class's test rows. Each pass counts at most 8,192 prefixes per class,
    so two or three passes are enough for billions of rows."""
    searches, cutoffs = None, {}
    for shift in _PREFIX_SHIFTS:
        prefix_counts: dict[int, dict[int, int]] = {}
        for label, prefix, row_count in (
            hashes_df.groupBy("label", F.shiftright("draw", shift)).count().collect()
        ):
            prefix_counts.setdefault(label, {})[prefix] = row_count
        if searches is None:
            quotas = class_quotas(
                {
                    label: sum(counts.values())
                    for label, counts in prefix_counts.items()
                },
                test_fraction,
            )
            searches = {
                label: _CutoffSearch(quota) for label, quota in quotas.items() if quota
            }
        for label in list(searches):
            if searches[label].narrow(prefix_counts[label]):
                cutoffs[label] = ((searches.pop(label).prefix + 1) << shift) - 1
        if not searches:
            return cutoffs
        pending_prefixes = {label: search.prefix for label, search in searches.items()}
        hashes_df = hashes_df.filter(
            F.shiftright("draw", shift) == recode(F.col("label"), pending_prefixes)
        )
    raise InvalidInputError("An exact split needs a unique key")
