"""Candidate filters for an exact Jaccard self-join on sets of hashed words, using only built-in Spark functions.

Every set is sorted by the same global word order, rarest first. Two sets x and y, where x is the smaller, can reach
similarity t only if they pass all of these filters (Xiao et al., 2008; Wang et al., 2012; Sandes et al., 2020):

- length: x has at least t times as many words as y;
- prefix: their prefixes share at least one word, or several for large sets;
- position: after a shared prefix word, both have enough words left to reach the required overlap;
- parity: the Hamming distance of their parity bitmaps (64 bits, or 128 for large sets) does not exceed the number
  of words in which they may differ.

The matches do not depend on the word order. Sorting by rarity only makes the prefixes more selective.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Words are counted in 2^bits hash slots. The lookup table takes eight bytes per slot and is sent to every task.
RARITY_BITS = 18

SUMMARY_COLUMNS = ("size", "parity", "odd_parity")

# Sets of at least this size get a second parity bitmap over their odd hashes, which doubles the filter's width.
LARGE_SET_SIZE = 64

# The bit that a word toggles in each parity bitmap, indexed by the low seven bits of its hash.
_PARITY_MASKS = np.repeat(1 << np.arange(64, dtype=np.int64), 2)
_ODD_PARITY_MASKS = _PARITY_MASKS * np.tile([0, 1], 64)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold and the bounds derived from it, computed with integer arithmetic."""

    threshold: Fraction

    def __post_init__(self):
        if not Fraction(1, 2) <= self.threshold <= 1:
            raise ValueError("The similarity must lie between 0.5 and 1")

    def is_reached(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length a set needs in order to find every smaller matching set."""
        max_distance = 1 - self.threshold
        return F.call_function(
            "div", size * max_distance.numerator, F.lit(max_distance.denominator)
        ) + min_prefix_overlap(size)

    def least_overlap(self, left_size: Column, right_size: Column) -> Column:
        """Return the minimum overlap required for sets of these sizes to match."""
        overlap_ratio = self.threshold / (1 + self.threshold)
        ceil_numerator = (
            (left_size + right_size) * overlap_ratio.numerator
            + overlap_ratio.denominator
            - 1
        )
        return F.call_function("div", ceil_numerator, F.lit(overlap_ratio.denominator))

    def is_within_reach(self, left: Column, right: Column) -> Column:
        """Apply the length and parity filters to two structs with the fields in ``SUMMARY_COLUMNS``."""
        # The first check is implied by the second, but rejects most pairs without any overflow-checked arithmetic.
        max_diff_ratio = float((1 - self.threshold) / (1 + self.threshold))
        max_diff_bits = (
            left["size"].cast("double") + right["size"]
        ) * max_diff_ratio + 0.5
        passes_precheck = (
            F.bit_count(left["parity"].bitwiseXOR(right["parity"])) <= max_diff_bits
        )
        return passes_precheck & self.is_reached(
            overlap_upper_bound(left, right), left["size"], right["size"]
        )


def overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the overlap of two sets, based on their sizes and parity bitmaps."""
    parity_diff, odd_diff = (
        left[name].bitwiseXOR(right[name]) for name in SUMMARY_COLUMNS[1:]
    )
    diff_bits = F.coalesce(
        F.bit_count(odd_diff) + F.bit_count(parity_diff.bitwiseXOR(odd_diff)),
        F.bit_count(parity_diff),
    )
    return F.least(
        left["size"],
        right["size"],
        F.shiftright(left["size"] + right["size"] - diff_bits, 1),
    )


def min_prefix_overlap(size: Column) -> Column:
    """Return how many prefix words a match must share. Large sets need more, as the parity filter is weak for them."""
    return F.call_function("div", size, F.lit(LARGE_SET_SIZE)) + 1


def hashed_set(words: Column | str) -> Column:
    """Return the sorted, distinct 64-bit hashes of an array's non-empty words. All comparisons use these hashes."""
    hashes = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    return F.sort_array(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def slot_counts(sets_df: DataFrame, bits: int = RARITY_BITS) -> DataFrame:
    """Return the word ``count`` per hash ``slot`` across all sets. ``words`` may hold strings or a hashed set."""
    # A plain explode would make Spark evaluate the words a second time to check that the array is non-empty.
    words_df = _ensure_hashed(sets_df).select(F.explode_outer("words").alias("word"))
    return words_df.groupBy(_slot(F.col("word"), bits).alias("slot")).count()


def rarity_table(counts_df: DataFrame, bits: int = RARITY_BITS) -> DataFrame:
    """Build a single-row lookup table: an array with one byte per slot, holding that slot's log-scaled count."""
    all_slots_df = counts_df.sparkSession.range(1 << bits).select(
        F.col("id").alias("slot"), F.lit(1).alias("count")
    )
    level = F.least(F.ceil(F.log2(F.sum("count")) * 3), F.lit(127))
    entries_df = (
        counts_df.unionByName(all_slots_df)
        .groupBy("slot")
        .agg((F.col("slot") * 128 + level).alias("entry"))
    )
    return entries_df.agg(
        F.transform(
            F.sort_array(F.collect_list("entry")),
            lambda entry: (entry % 128).cast("byte"),
        )
    )


def sketch_sets(
    sets_df: DataFrame,
    rarity_df: DataFrame,
    jaccard: JaccardThreshold,
    bits: int = RARITY_BITS,
) -> DataFrame:
    """Replace the non-empty array ``words`` (strings or a hashed set) with the sketch columns the filters use.

    These are ``SUMMARY_COLUMNS``, the size ``band`` (the bit length of the size), the ``prefix``, and two ``anchors``:
    hashes of the words at the end of the prefix, which near-duplicates usually share.
    """

    # Spark evaluates these functions in interpreted mode for every word, so keep their expressions minimal.
    def rarity_sort_key(word: Column) -> Column:
        level = F.coalesce(F.col("rarity")[_slot(word, bits)], F.lit(0))
        return level.bitwiseOR(F.shiftrightunsigned(word, 8))

    def compute_parity(masks: np.ndarray) -> Column:
        def toggle_bit(acc: Column, word: Column) -> Column:
            return acc.bitwiseXOR(F.lit(masks)[word.bitwiseAND(len(masks) - 1)])

        return F.aggregate("words", F.lit(0).cast("long"), toggle_bit)

    size = F.size("words").cast("long")
    prefix_length = jaccard.prefix_length(size).cast("int")
    sketch_columns = {
        "size": size,
        "parity": compute_parity(_PARITY_MASKS),
        "odd_parity": F.when(size >= LARGE_SET_SIZE, compute_parity(_ODD_PARITY_MASKS)),
        "band": F.length(F.bin(size)),
        "prefix": F.transform(
            F.slice("rarest", 1, prefix_length), lambda token: F.hash(token)
        ),
        "anchors": F.array(
            *[F.hash(F.slice("rarest", prefix_length + offset, 2)) for offset in (0, 1)]
        ),
    }
    shifted_levels = F.transform(
        "levels", lambda level: F.shiftleft(level.cast("long"), 56)
    )
    # A scalar subquery makes the table a constant for all rows and, unlike a literal, is not printed in every plan.
    ordered_df = _ensure_hashed(sets_df).withColumn(
        "rarity", rarity_df.toDF("levels").select(shifted_levels).scalar()
    )
    ordered_df = ordered_df.withColumn(
        "rarest",
        F.slice(
            F.sort_array(F.transform("words", rarity_sort_key)), 1, prefix_length + 2
        ),
    )
    return ordered_df.withColumns(sketch_columns).drop("words", "rarity", "rarest")


def index_entries(sketches_df: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Build the index side of the join (the smaller set): one row per prefix word and size band it could match in."""
    size = F.col("size")
    min_partner_size = F.greatest(
        size, F.call_function("shiftleft", F.lit(1), F.col("partner_band") - 1)
    )
    slack = size - jaccard.least_overlap(size, min_partner_size)
    banded_df = sketches_df.withColumn(
        "partner_band", F.explode(F.array("band", F.col("band") + 1))
    ).filter(slack >= 0)
    truncated_df = banded_df.withColumn(
        "prefix", F.slice("prefix", 1, slack + min_prefix_overlap(size))
    )
    return _explode_prefix(truncated_df).withColumn("key", _key("partner_band"))


def probe_entries(sketches_df: DataFrame) -> DataFrame:
    """Build the probe side of the join (the larger set): one row per word of the full prefix, in its own size band."""
    return _explode_prefix(sketches_df).withColumn("key", _key("band"))


def join_prefix_entries(
    index_df: DataFrame, probe_df: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Join index and probe entries, returning the ``smaller`` and ``larger`` pairs that pass the filters.

    A matching pair of sets appears at least ``needed`` times. Hot keys are ordinary join keys here, so adaptive query
    execution can split the skewed partitions.
    """
    smaller = F.col("smaller")
    larger = F.col("larger")
    required_hits = min_prefix_overlap(smaller["size"])
    is_smaller = (smaller["size"] < larger["size"]) | (
        (smaller["size"] == larger["size"]) & (smaller["set_id"] < larger["set_id"])
    )
    max_overlap = F.least(smaller["words_after"], larger["words_after"]) + required_hits
    passes_position_filter = jaccard.is_reached(
        max_overlap, smaller["size"], larger["size"]
    )
    return (
        index_df.alias("smaller")
        .join(probe_df.alias("larger").hint("merge"), "key")
        .select(
            F.struct("smaller.*").alias("smaller"), F.struct("larger.*").alias("larger")
        )
        .filter(
            jaccard.is_within_reach(smaller, larger)
            & is_smaller
            & passes_position_filter
        )
        .withColumn("needed", required_hits)
    )


def _ensure_hashed(sets_df: DataFrame) -> DataFrame:
    is_hashed = sets_df.schema["words"].dataType.elementType == LongType()
    return sets_df if is_hashed else sets_df.withColumn("words", hashed_set("words"))


def _slot(word: Column, bits: int) -> Column:
    return word.bitwiseAND((1 << bits) - 1)


def _key(band_col: str) -> Column:
    return F.col("word").cast("long") * 64 + F.col(band_col)


def _explode_prefix(sketches_df: DataFrame) -> DataFrame:
    entries_df = sketches_df.select(
        "*", F.posexplode_outer("prefix").alias("position", "word")
    )
    return entries_df.withColumn("words_after", F.col("size") - F.col("position") - 1)
