"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import is_broadcastable

MAX_HOT_KEYS = 1000
_MIN_HOT_KEY_ROWS = 2000
_SAMPLE_FRACTION = 0.01


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` with null-safe equality, so that null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, "left").drop(
        *right_keys.values()
    )


def join_many_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join, where ``right`` has at most one row per key.

    Rows of ``left`` with hot keys avoid the shuffle through a broadcast join to at most ``MAX_HOT_KEYS`` rows of
    ``right``. All other rows use a regular join. Hot key detection affects only the join strategy, never the result.
    Adaptive query execution alone is not enough: it detects skew from compressed sizes, and duplicate rows compress
    to almost nothing.
    """
    keys = list(keys)
    if is_broadcastable(right):
        return left.join(right, keys, how)

    # Cast to a common type, since equal keys of different types can hash differently.
    key_schema = left.select(keys).union(right.select(keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    hot_hashes = _find_hot_keys(left, key_hash)
    if not hot_hashes:
        return left.join(right, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = left.filter(is_hot).join(F.broadcast(right.filter(is_hot)), keys, how)
    return left.filter(~is_hot).join(right, keys, how).union(hot_joined)


def _find_hot_keys(df: DataFrame, key: Column) -> list:
    sample_counts = (
        df.select(key.alias("value"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("value")
        .count()
    )
    hot_keys = sample_counts.filter(
        F.col("count") >= _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION
    )
    return [
        row.value
        for row in hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
