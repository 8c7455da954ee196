"""Demand rankings for job titles and skills, including skill co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cooccurrence import frequent_pairs, pair_counts
from tallyworks.operators.joins import join_many_to_one
from tallyworks.operators.ranking import rank_rows, rank_per_key, top_k_per_key
from tallyworks.plans.jobs.market import REMOTE, SKILL, TITLE, JobMarket, ranking_order

# Default short titles for the per-role skill demand report.
DATA_ROLES = (
    "Data Analyst",
    "Data Engineer",
    "Data Scientist",
    "Machine Learning Engineer",
    "Business Analyst",
)


def get_distinct_titles(market: JobMarket) -> DataFrame:
    return rank_rows(
        market.postings.select(TITLE).distinct(), [F.asc_nulls_last(TITLE)]
    )


def rank_titles_by_demand(market: JobMarket) -> DataFrame:
    """Rank all short titles by posting count."""
    counts_df = market.postings.groupBy(TITLE).agg(F.count("*").alias("demand_count"))
    return rank_rows(counts_df, ranking_order("demand_count", TITLE))


def count_skill_catalog_entries(market: JobMarket) -> DataFrame:
    """Count catalog entries per skill name and type. A count above 1 indicates a duplicate."""
    counts_df = market.skills.groupBy(SKILL, "type").agg(
        F.count("*").alias("demand_count")
    )
    return counts_df.orderBy(*ranking_order("demand_count", SKILL, "type"))


def rank_skills_by_demand(market: JobMarket, limit: int | None = None) -> DataFrame:
    """Rank skills by mention count. Postings are not joined, so links to missing postings are included."""
    per_id_df = market.with_skill_names(market.links.groupBy("skill_id").count())
    counts_df = per_id_df.groupBy(SKILL).agg(F.sum("count").alias("demand_count"))
    return rank_rows(counts_df, ranking_order("demand_count", SKILL), limit)


def rank_posted_skills_by_demand(
    market: JobMarket, limit: int | None = None
) -> DataFrame:
    """Rank skills by mention count, excluding links to missing postings."""
    return rank_rows(market.mentions(), ranking_order("demand_count", SKILL), limit)


def rank_skills_by_role(
    market: JobMarket, roles: Sequence[str] = DATA_ROLES, limit: int | None = None
) -> DataFrame:
    """Rank skills by mention count within each role. Roles must match the short title exactly."""
    counts_df = market.mentions(TITLE).filter(F.col(TITLE).isin(*roles))
    order_by = ranking_order("demand_count", SKILL)
    ranked_df = (
        rank_per_key(counts_df, [TITLE], order_by)
        if limit is None
        else top_k_per_key(counts_df, [TITLE], order_by, limit)
    )
    return ranked_df.select(TITLE, "place", SKILL, "demand_count")


def count_skill_demand_by_remote(
    market: JobMarket, limit: int | None = None
) -> DataFrame:
    """Count mentions per skill and work-from-home flag, ordered by skill name, then flag (null, remote, on-site)."""
    return rank_rows(
        market.mentions(REMOTE),
        [F.asc_nulls_last(SKILL), F.desc_nulls_first(REMOTE)],
        limit,
    )


def rank_skill_pairs(market: JobMarket, limit: int | None = 20) -> DataFrame:
    """Rank skill name pairs by co-occurrence within a posting. The skill with the smaller id is ``skill1``."""
    pairs_df = _with_pair_names(
        market,
        pair_counts(
            _filter_known_skill_links(market),
            "job_id",
            "skill_id",
            market.skills.count(),
        ),
    )
    counts_df = pairs_df.groupBy("skill1", "skill2").agg(
        F.sum("n").alias("co_occurrence_count")
    )
    return rank_rows(
        counts_df, ranking_order("co_occurrence_count", "skill1", "skill2"), limit
    )


def find_frequent_skill_pairs(market: JobMarket, min_share: float = 0.002) -> DataFrame:
    """Return the skill id pairs that account for at least ``min_share`` of all co-occurrences."""
    pairs_df = frequent_pairs(
        _filter_known_skill_links(market), "job_id", "skill_id", min_share
    )
    named_pairs_df = _with_pair_names(market, pairs_df)
    return named_pairs_df.select(
        "skill_id1", "skill_id2", "skill1", "skill2", F.col("n").alias("pair_count")
    )


def _filter_known_skill_links(market: JobMarket) -> DataFrame:
    return join_many_to_one(market.links, market.skills, ["skill_id"], "left_semi")


def _with_pair_names(market: JobMarket, pairs_df: DataFrame) -> DataFrame:
    for suffix in "12":
        names_df = market.skills.select(
            F.col("skill_id").alias(f"skill_id{suffix}"),
            F.col(SKILL).alias(f"skill{suffix}"),
        )
        pairs_df = pairs_df.withColumnRenamed(
            f"item{suffix}", f"skill_id{suffix}"
        ).join(names_df, f"skill_id{suffix}")
    return pairs_df
