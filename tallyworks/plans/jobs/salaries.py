"""Salary statistics by title, company, work type and skill.

Only postings with a finite salary are included. Metrics are rounded (half away from zero) before ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_many_to_one
from tallyworks.operators.quantiles import (
    approximate_quantiles,
    cumulative_counts,
    quantile_bounds,
)
from tallyworks.operators.ranking import rank_rows
from tallyworks.operators.totals import (
    mean,
    midpoint,
    percent_change,
    roll_up_totals,
    total_columns,
)
from tallyworks.plans.jobs.market import (
    REMOTE,
    SALARY,
    SKILL,
    TITLE,
    JobMarket,
    has_salary,
    ranking_order,
)


def aggregate_salaries_by_title(market: JobMarket) -> DataFrame:
    """Compute salary totals and the lower and upper median per title, as input for the two summaries below."""
    lower_median, upper_median = quantile_bounds(0.5)
    grouped_salaries = cumulative_counts(market.postings, [TITLE], SALARY).groupBy(
        TITLE
    )
    return grouped_salaries.agg(
        *total_columns(F.col("value"), F.col("n")),
        lower_median.alias("below"),
        upper_median.alias("above")
    )


def summarize_by_seniority(totals_df: DataFrame) -> DataFrame:
    """Return the mean and median salary per title, rounded to whole numbers, with senior titles sorted last."""
    titles_df = totals_df.select(
        TITLE, F.col("n").alias("num_postings"), _mean_salary(0), _median_salary(0)
    )
    return rank_rows(
        titles_df, [_is_senior().eqNullSafe(True), F.asc_nulls_last(TITLE)]
    )


def summarize_by_title(totals_df: DataFrame) -> DataFrame:
    """Return the salary count, mean, range and exact median per title, ranked by mean salary descending."""
    return rank_rows(
        totals_df.select(TITLE, *_salary_stats_columns(), _median_salary(2)),
        ranking_order("avg_salary", TITLE),
    )


def compute_senior_premium(market: JobMarket) -> DataFrame:
    """Compute the percentage salary premium of senior over non-senior titles in each role family.

    The premium is computed from the rounded means so that it can be reproduced from the output columns.
    """
    titles_df = (
        market.salaried_postings()
        .groupBy(TITLE)
        .agg(*total_columns(F.col(SALARY)))
        .select(TITLE, _mean_salary(0))
    )
    families_df = titles_df.groupBy(
        F.replace(TITLE, F.lit("Senior "), F.lit("")).alias("role_family")
    ).agg(
        F.max(F.when(~_is_senior(), F.col("avg_salary"))).alias("junior_avg_salary"),
        F.max(F.when(_is_senior(), F.col("avg_salary"))).alias("senior_avg_salary"),
    )
    premium = percent_change(F.col("junior_avg_salary"), F.col("senior_avg_salary"), 1)
    families_df = families_df.withColumn("senior_premium_pct", premium)
    return families_df.orderBy(
        F.desc_nulls_first("senior_premium_pct"), F.asc_nulls_last("role_family")
    )


def summarize_by_company(
    market: JobMarket, min_jobs: int = 5, limit: int | None = 20
) -> DataFrame:
    """Rank company names with at least ``min_jobs`` salaried postings by mean salary."""
    per_id_df = (
        market.salaried_postings()
        .groupBy("company_id")
        .agg(*total_columns(F.col(SALARY)))
    )
    per_name_df = roll_up_totals(
        per_id_df.join(market.companies, "company_id"), ["name"]
    ).filter(F.col("n") >= min_jobs)
    companies_df = per_name_df.select(
        F.col("name").alias("company_name"), *_salary_stats_columns()
    )
    return rank_rows(companies_df, ranking_order("avg_salary", "company_name"), limit)


def summarize_by_work_type(market: JobMarket) -> DataFrame:
    """Return remote and on-site salary statistics, highest mean first. A null remote flag counts as on-site."""
    work_type = F.when(F.col(REMOTE), "Remote").otherwise("On-site").alias("work_type")
    totals_df = (
        market.salaried_postings().groupBy(work_type).agg(*total_columns(F.col(SALARY)))
    )
    return rank_rows(
        totals_df.select("work_type", *_salary_stats_columns()),
        ranking_order("avg_salary", "work_type"),
        limit=2,
    )


def summarize_by_skill(
    market: JobMarket,
    rank_by: str = "num_jobs",
    min_jobs: int = 5,
    limit: int | None = 20,
) -> DataFrame:
    """Rank skills with at least ``min_jobs`` mentions by mention count (``num_jobs``) or ``avg_salary``."""
    per_name_df = _aggregate_by_skill(
        market, market.posted_links().filter(has_salary())
    ).filter(F.col("n") >= min_jobs)
    return rank_rows(
        per_name_df.select(SKILL, F.col("n").alias("num_jobs"), _mean_salary(2)),
        ranking_order(rank_by, SKILL),
        limit,
    )


def rank_skill_salary_points(
    market: JobMarket, mention_threshold: int = 10, limit: int | None = 10
) -> DataFrame:
    """Rank (skill, salary) pairs with more than ``mention_threshold`` mentions by salary descending."""
    points_df = market.mentions(SALARY).filter(
        has_salary() & (F.col("demand_count") > mention_threshold)
    )
    return rank_rows(points_df, ranking_order(SALARY, SKILL), limit).select(
        "place",
        SKILL,
        F.round(SALARY, 2).alias("avg_salary"),
        F.col("demand_count").alias("num_jobs"),
    )


def compute_skill_remote_share(market: JobMarket) -> DataFrame:
    """Compare remote and on-site mentions and mean salary per skill. Mentions without a salary count as demand."""
    links_df = market.posted_links().withColumns(
        {
            "remote": F.col(REMOTE).eqNullSafe(True),
            SALARY: F.when(has_salary(), F.col(SALARY)),
        }
    )
    per_work_type_df = _aggregate_by_skill(market, links_df, "remote").select(
        SKILL, "remote", "mentions", _mean_salary(2)
    )
    is_remote = F.col("remote")
    mentions = F.col("mentions")
    avg_salary = F.col("avg_salary")
    remote_count = F.sum(F.when(is_remote, mentions).otherwise(0))
    return per_work_type_df.groupBy(SKILL).agg(
        remote_count.alias("remote_count"),
        (F.sum(mentions) - remote_count).alias("onsite_count"),
        (remote_count / F.sum(mentions)).alias("remote_share"),
        F.max(F.when(is_remote, avg_salary)).alias("remote_avg_salary"),
        F.max(F.when(~is_remote, avg_salary)).alias("onsite_avg_salary"),
    )


def approximate_medians(market: JobMarket, rank_error: float = 0.001) -> DataFrame:
    """Estimate median salary per title and per skill with quantile sketches, to within a relative ``rank_error``."""

    def estimate_group_medians(
        df: DataFrame, group_kind: str, label_col: str
    ) -> DataFrame:
        median = approximate_quantiles(F.col(SALARY), [0.5], rank_error)[0]
        grouped = df.groupBy(
            F.lit(group_kind).alias("group_kind"), F.col(label_col).alias("label")
        )
        return grouped.agg(F.count("*").alias("n"), median.alias("median_salary"))

    postings_df = market.salaried_postings()
    mentions_df = join_many_to_one(
        join_many_to_one(market.links, market.skills, ["skill_id"]),
        postings_df,
        ["job_id"],
    )
    return estimate_group_medians(postings_df, "title", TITLE).unionByName(
        estimate_group_medians(mentions_df, "skill", SKILL)
    )


def _aggregate_by_skill(
    market: JobMarket, links_df: DataFrame, *group_cols: str
) -> DataFrame:
    total_mentions = F.sum("mentions").alias("mentions")
    per_id_df = links_df.groupBy("skill_id", *group_cols).agg(
        *total_columns(F.col(SALARY), F.col("mentions")), total_mentions
    )
    return roll_up_totals(
        market.with_skill_names(per_id_df), [SKILL, *group_cols], total_mentions
    )


def _is_senior() -> Column:
    return F.col(TITLE).startswith("Senior")


def _mean_salary(scale: int) -> Column:
    return mean(scale).alias("avg_salary")


def _median_salary(scale: int) -> Column:
    return midpoint(F.col("below"), F.col("above"), scale).alias("median_salary")


def _salary_stats_columns() -> list[Column]:
    min_max_cols = [
        F.round("low", 2).alias("min_salary"),
        F.round("high", 2).alias("max_salary"),
    ]
    return [F.col("n").alias("num_jobs"), _mean_salary(2), *min_max_cols]
