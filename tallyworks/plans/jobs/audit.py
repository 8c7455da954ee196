"""Data quality checks for rows that the job-market reports drop or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_many_to_one
from tallyworks.operators.reshape import as_rows
from tallyworks.plans.jobs.market import JobMarket, has_salary

# Maps each finding to the table whose row count is reported as its total.
_FINDING_TABLES = {
    "link_without_posting": "links",
    "link_without_skill": "links",
    "repeated_link": "links",
    "posting_without_company": "postings",
    "posting_without_skill": "postings",
    "posting_without_salary": "postings",
}


def _sum_where(column: str, condition: Column | None = None) -> Column:
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, F.col(column))),
        F.lit(0),
    )


def audit_links(market: JobMarket) -> DataFrame:
    """Return six findings, each with its affected row count ``n`` and its table's row count ``total``.

    Counts are pre-aggregated from links to postings to companies to avoid join skew: a posting with many links or
    a company with many postings is reduced to a single row before its join.
    """
    match_flag = F.lit(True).alias("known")
    per_posting_df = (
        join_many_to_one(
            market.links,
            market.skills.select("skill_id", match_flag),
            ["skill_id"],
            "left",
        )
        .groupBy("job_id", "skill_id", "known")
        .count()
        .groupBy("job_id")
        .agg(
            F.sum("count").alias("links"),
            _sum_where("count", F.isnull("known")).alias("link_without_skill"),
            F.sum(F.col("count") - 1).alias("repeated_link"),
            F.max("known").alias("has_skill"),
        )
    )
    postings_df = market.postings.select(
        "job_id", "company_id", F.lit(1).alias("postings"), has_salary().alias("paid")
    )
    per_company_df = (
        per_posting_df.join(postings_df, "job_id", "full")
        .groupBy("company_id")
        .agg(
            *[
                _sum_where(name).alias(name)
                for name in ("links", "postings", "link_without_skill", "repeated_link")
            ],
            _sum_where("links", F.isnull("postings")).alias("link_without_posting"),
            _sum_where("postings", F.isnull("has_skill")).alias(
                "posting_without_skill"
            ),
            _sum_where("postings", ~F.col("paid").eqNullSafe(True)).alias(
                "posting_without_salary"
            ),
        )
    )
    audit_df = per_company_df.join(
        market.companies.select("company_id", match_flag), "company_id", "left"
    )
    audit_df = audit_df.withColumn(
        "posting_without_company", F.when(F.isnull("known"), F.col("postings"))
    )
    return audit_df.select(
        as_rows(
            {"finding": name, "n": _sum_where(name), "total": _sum_where(table)}
            for name, table in _FINDING_TABLES.items()
        )
    )
