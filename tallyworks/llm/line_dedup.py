"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

Lines with identical word sets are deduplicated first, keeping the earliest. The filters in
:mod:`tallyworks.llm.set_join` generate candidate pairs from the rest, and each pair is verified on its full word sets.

One earlier match is enough to remove a line, so large clusters of near-duplicates are never expanded into all pairs.
Each cluster is first compared with its earliest members (its leaders), and the join skips pairs in which both lines are
already resolved that way. Every other line is verified against its best candidate, and against the remaining candidates
only if that fails. There are no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import set_join
from tallyworks.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    prefilter_by_bitmap,
    join_results,
    workspace,
)
from tallyworks.llm.line_sketches import sketch_lines
from tallyworks.llm.set_join import SUMMARY_COLUMNS, JaccardThreshold
from tallyworks.operators.joins import join_many_to_one
from tallyworks.operators.ranking import first_per_key, top_k_per_key
from tallyworks.session import stage_as_parquet, temporary_settings

# An anchor shared by at least this many sets is a hot key. This is also the number of leaders kept per hot anchor.
_HOT_ANCHOR_THRESHOLD = 16
_OTHER_WHITESPACE = "\t\x0b\x0c\r"

# Size Spark's fast aggregation hash map to fit every slot, so that word counting avoids the slower fallback map.
_AGG_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": set_join.RARITY_BITS
}

# The intermediate tables are mostly hashes, so Parquet would build dictionaries only to fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

StageFn = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class LineDedupConfig:
    """The Jaccard ``similarity`` threshold for matching lines, plus tuning options that do not affect the result.

    The join runs in ``passes`` over disjoint subsets of the words, which reduces peak shuffle disk usage. Increase
    ``rarity_bits`` to distinguish rare words in a larger vocabulary. Only built-in Spark functions are used unless
    ``vectorised`` is set, which sketches the lines with NumPy. That uses less CPU but requires Python workers.
    """

    similarity: float = 0.8
    passes: int = 2
    rarity_bits: int = set_join.RARITY_BITS
    vectorised: bool = False

    def __post_init__(self):
        if self.passes < 1:
            raise ValueError("The join needs at least one pass")


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines``.

    Texts are split on line feeds, and lines are compared as sets of lowercased words split on ASCII whitespace.
    A line is removed if its similarity to any earlier line, removed or not, is at least ``config.similarity``. Lines
    are ordered by ``doc_id`` (nulls last), then by line number.

    Blank lines are kept, a null text stays null with zero lines, and long texts and lines are not truncated. Rows with
    the same ID and text are treated as one document and each gets its result; different texts with the same ID are
    ordered by their hash. An empty table gives an empty result, and other columns are ignored.
    """
    rewritten = _rewrite_documents(docs.select("doc_id", "text"), config)
    return rewritten.select("document.doc_id", "text", "n_lines", "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, preserving other columns. Drop rows that lose all their words."""
    retained_docs = _rewrite_documents(docs, config).filter(
        F.col("has_words") | (F.size("removed_lines") == 0)
    )
    return retained_docs.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _word_set(line: Column | str) -> Column:
    # Splitting on a single character is much faster than on a regex, and checking for one is faster than replacing it.
    has_other_whitespace = reduce(
        or_, [F.contains(line, F.lit(char)) for char in _OTHER_WHITESPACE]
    )
    normalised = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        _OTHER_WHITESPACE,
        F.lower(line),
    )
    return set_join.hashed_set(
        F.split(F.when(has_other_whitespace, normalised).otherwise(F.lower(line)), " ")
    )


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(" " + _OTHER_WHITESPACE)) != ""


def _line_sort_key() -> Column:
    """Return the sort key that orders lines across the corpus."""
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY, "line_no"
    )


def _rewrite_documents(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    retained = _find_retained_lines(docs.select("doc_id", "text"), config)
    lines = F.coalesce(F.split("document.text", "\n"), F.array())
    duplicate_or_blank = F.array_except("line_nos", F.coalesce("original", F.array()))
    remaining_lines = F.transform(
        F.array_except("line_nos", "removed_lines"),
        lambda line_no: F.get("lines", line_no),
    )
    text = F.when(
        F.size("removed_lines") > 0, F.concat_ws("\n", remaining_lines)
    ).otherwise(F.col("document.text"))
    return (
        join_results(docs, retained.hint("shuffle_hash"))
        .withColumn("lines", lines)
        .withColumn("line_nos", F.transform("lines", lambda _, line_no: line_no))
        .withColumn(
            "removed_lines",
            F.filter(
                duplicate_or_blank, lambda line_no: _has_word(F.get("lines", line_no))
            ),
        )
        .select(
            "document",
            text.alias("text"),
            F.size("lines").alias("n_lines"),
            "removed_lines",
            F.col("original").isNotNull().alias("has_words"),
        )
    )


def _drop_exact_duplicates(lines: DataFrame, key_cols: list[str]) -> DataFrame:
    order_by = [F.asc_nulls_last("doc_id"), "text_hash", "line_no"]
    return first_per_key(lines, ["digest", *key_cols], order_by).drop("digest")


def _sketch_with_spark(
    docs: DataFrame, jaccard: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    """Sketch distinct word sets. Texts are split and hashed once, as counting and sketching reuse the dedup shuffle."""
    lines = docs.select(*document_key(), "text")
    lines = lines.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(_has_word(F.col("line"))).select(
        *DOCUMENT_KEY, "line_no", _word_set("line").alias("words")
    )
    sets = _drop_exact_duplicates(
        lines.withColumn("digest", F.xxhash64("words")), ["words"]
    )
    rarity = set_join.rarity_table(set_join.slot_counts(sets, rarity_bits), rarity_bits)
    return set_join.sketch_sets(sets, rarity, jaccard, rarity_bits)


def _sketch_with_numpy(
    docs: DataFrame, jaccard: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    return _drop_exact_duplicates(
        sketch_lines(docs, jaccard, rarity_bits), list(SUMMARY_COLUMNS)
    )


def _find_retained_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return, per document, the line numbers of non-blank lines that match no earlier line."""
    jaccard = JaccardThreshold(Fraction(str(config.similarity)))
    sketches = (_sketch_with_numpy if config.vectorised else _sketch_with_spark)(
        docs, jaccard, config.rarity_bits
    )

    with workspace(docs.sparkSession) as stage, temporary_settings(
        docs.sparkSession, _NO_DICTIONARY_OPTIONS
    ):
        with temporary_settings(docs.sparkSession, _AGG_HASH_MAP_CONF):
            sets = stage(
                sketches.withColumn("set_id", F.monotonically_increasing_id()),
                "line-sets",
            )
        leader_pairs = stage(_pair_with_leaders(sets, jaccard, stage), "line-pairs")
        resolved = stage(
            _verify_pairs(
                leader_pairs,
                _fetch_pair_words(docs, sets, leader_pairs, stage),
                jaccard,
            ),
            "matched-sets",
        )

        pairs = stage(
            _find_candidate_pairs(sets, resolved, jaccard, config.passes, stage),
            "line-pairs",
        )
        words = _fetch_pair_words(docs, sets, pairs, stage)
        best_pairs = pairs.groupBy("later").agg(
            F.max_by("earlier", "meetings").alias("earlier")
        )
        matched = stage(
            _verify_pairs(stage(best_pairs, "line-pairs"), words, jaccard),
            "matched-sets",
        )
        remaining_pairs = stage(
            join_many_to_one(pairs, matched.toDF("later"), ["later"], "left_anti"),
            "line-pairs",
        )
        duplicates = resolved.union(matched).union(
            _verify_pairs(remaining_pairs, words, jaccard)
        )

        retained = sets.join(duplicates.hint("shuffle_hash"), "set_id", "left_anti")
        return stage_as_parquet(
            retained.groupBy(*DOCUMENT_KEY).agg(
                F.collect_list("line_no").alias("original")
            ),
            "originals",
        )


def _pair_with_leaders(
    sets: DataFrame, jaccard: JaccardThreshold, stage: StageFn
) -> DataFrame:
    """Pair each set that has a hot anchor with the earlier leader whose similarity upper bound is highest."""
    line = F.struct(_line_sort_key().alias("place"), "set_id", *SUMMARY_COLUMNS)
    members = sets.select(line.alias("line"), F.explode("anchors").alias("anchor"))
    hot_anchors = stage(
        members.groupBy("anchor")
        .count()
        .filter(F.col("count") >= _HOT_ANCHOR_THRESHOLD)
        .select("anchor"),
        "anchors",
    )
    hot_members = stage(
        join_many_to_one(members, hot_anchors, ["anchor"], "left_semi"), "crowds"
    )
    leaders = top_k_per_key(
        hot_members, ["anchor"], ["line.place"], _HOT_ANCHOR_THRESHOLD
    ).groupBy("anchor")
    with_leaders = join_many_to_one(
        hot_members, leaders.agg(F.collect_list("line").alias("leaders")), ["anchor"]
    )

    def score_leader(leader: Column) -> Column:
        max_overlap = set_join.overlap_upper_bound(leader, F.col("line"))
        max_similarity = max_overlap / (
            leader["size"] + F.col("line.size") - max_overlap
        )
        may_match = (leader["place"] < F.col("line.place")) & jaccard.is_within_reach(
            leader, F.col("line")
        )
        return F.when(
            may_match,
            F.struct(max_similarity.alias("bound"), leader["set_id"].alias("set_id")),
        )

    best_leader_id = F.max(F.array_max(F.transform("leaders", score_leader)))["set_id"]
    return (
        with_leaders.groupBy(F.col("line.set_id").alias("later"))
        .agg(best_leader_id.alias("earlier"))
        .dropna()
    )


def _find_candidate_pairs(
    sets: DataFrame,
    resolved: DataFrame,
    jaccard: JaccardThreshold,
    passes: int,
    stage: StageFn,
) -> DataFrame:
    """Pair each unresolved set, as ``later``, with every set that passes the filters and may be ``earlier``."""
    flagged_sets = sets.join(
        resolved.withColumn("is_open", F.lit(False)), "set_id", "left"
    ).fillna({"is_open": True})
    index_df, probe_df = set_join.index_entries(
        flagged_sets, jaccard
    ), set_join.probe_entries(flagged_sets)

    # Unresolved (``is_open``) sets probe lane 0, which indexes all sets. Resolved sets probe lane 1, which indexes only
    # unresolved sets.
    resolved_keys = stage(
        probe_df.filter(~F.col("is_open")).select("key").distinct(), "settled-keys"
    )
    lanes = F.when(F.col("is_open") & F.col("is_asked"), F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    index_df = index_df.join(
        resolved_keys.withColumn("is_asked", F.lit(True)), "key", "left"
    )
    index_df = index_df.withColumn("lane", F.explode(lanes))
    probe_df = probe_df.withColumn("lane", F.when(F.col("is_open"), 0).otherwise(1))

    def filter_to_pass(entries: DataFrame, pass_idx: int) -> DataFrame:
        pass_entries = entries.filter(F.pmod("word", F.lit(passes)) == pass_idx)
        return pass_entries.withColumn("key", F.col("key") * 2 + F.col("lane"))

    match_dfs = (
        set_join.join_prefix_entries(
            filter_to_pass(index_df, i), filter_to_pass(probe_df, i), jaccard
        )
        for i in range(passes)
    )
    counts = reduce(
        DataFrame.union,
        [stage(_count_ordered_pairs(df), "meetings") for df in match_dfs],
    )
    totals = counts.groupBy("earlier", "later", "needed").agg(
        F.sum("count").alias("meetings")
    )
    return totals.filter(F.col("meetings") >= F.col("needed")).drop("needed")


def _count_ordered_pairs(prefix_matches: DataFrame) -> DataFrame:
    """Count prefix matches per ordered pair. Entries carry only ``doc_id`` for ordering, so ties and nulls count both ways."""
    smaller = F.col("smaller")
    larger = F.col("larger")
    conditions, pairs = [], []
    for earlier, later in ((smaller, larger), (larger, smaller)):
        conditions.append(
            later["is_open"]
            & F.coalesce(earlier["doc_id"] <= later["doc_id"], F.lit(True))
        )
        pairs.append(
            F.when(
                conditions[-1],
                F.struct(
                    earlier["set_id"].alias("earlier"), later["set_id"].alias("later")
                ),
            )
        )
    ordered_pairs = (
        prefix_matches.filter(conditions[0] | conditions[1])
        .select(F.inline(F.array(*pairs)), "needed")
        .dropna()
    )
    return ordered_pairs.groupBy("earlier", "later", "needed").count()


def _fetch_pair_words(
    docs: DataFrame, sets: DataFrame, pairs: DataFrame, stage: StageFn
) -> DataFrame:
    """Recompute the word sets of paired lines from their documents, which is cheaper than storing them for all lines."""
    paired_ids = stage(
        pairs.select("earlier").union(pairs.select("later")).toDF("set_id").distinct(),
        "paired-sets",
    )
    line_refs = (
        prefilter_by_bitmap(sets, paired_ids, "set_id")
        .join(paired_ids, "set_id", "left_semi")
        .groupBy(*DOCUMENT_KEY)
    )
    line_refs = stage(
        line_refs.agg(F.collect_list(F.struct("set_id", "line_no")).alias("wanted")),
        "wanted-lines",
    )
    fetched = join_results(
        prefilter_by_bitmap(docs, line_refs), line_refs.hint("shuffle_hash")
    ).filter(F.col("wanted").isNotNull())
    # Select the lines before exploding, otherwise each row would carry a copy of its whole document.
    selected_lines = F.transform(
        "wanted", lambda ref: ref.withField("line", F.get("lines", ref["line_no"]))
    )
    fetched = fetched.withColumn("lines", F.split("document.text", "\n")).select(
        *DOCUMENT_KEY, F.inline(selected_lines)
    )
    words = _word_set("line")
    return stage(
        fetched.select(
            "set_id", _line_sort_key().alias("place"), words.alias("words")
        ).distinct(),
        "line-words",
    )


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the ``set_id`` of each ``later`` line that sorts after its candidate and meets the Jaccard threshold."""
    for side in ("earlier", "later"):
        pairs = join_many_to_one(
            pairs, words.toDF(side, f"{side}_place", f"{side}_words"), [side]
        )
    intersection = F.array_intersect("earlier_words", "later_words")
    sizes = (
        F.size(word_set).cast("long")
        for word_set in (intersection, "earlier_words", "later_words")
    )
    matches = pairs.filter(
        (F.col("earlier_place") < F.col("later_place")) & jaccard.is_reached(*sizes)
    )
    return matches.select(F.col("later").alias("set_id")).distinct()
