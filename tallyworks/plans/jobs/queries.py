"""Entry points that run the job-market reports with default parameters against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.sampling import preview
from tallyworks.plans.jobs import audit, demand, salaries
from tallyworks.plans.jobs.market import JobMarket
from tallyworks.session import new_scratch_path
from tallyworks.sources.datasets import read_table


def jobs_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview ten arbitrary postings."""
    return preview(read_table(spark, sf_dir, "job_postings_fact"))


def jobs_distinct_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct short titles in alphabetical order."""
    return demand.get_distinct_titles(JobMarket.read(spark, sf_dir))


def jobs_title_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all short titles by posting count."""
    return demand.rank_titles_by_demand(JobMarket.read(spark, sf_dir))


def jobs_skill_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count catalog entries per skill name and type to identify duplicates."""
    return demand.count_skill_catalog_entries(JobMarket.read(spark, sf_dir))


def jobs_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all skills by mention count."""
    return demand.rank_skills_by_demand(JobMarket.read(spark, sf_dir))


def jobs_posted_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all skills by mention count, excluding links to missing postings."""
    return demand.rank_posted_skills_by_demand(JobMarket.read(spark, sf_dir))


def jobs_top_skills_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most requested skills for each of the five data roles."""
    return demand.rank_skills_by_role(JobMarket.read(spark, sf_dir), limit=10)


def jobs_role_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all skills by demand within the Data Analyst and Data Engineer roles."""
    return demand.rank_skills_by_role(
        JobMarket.read(spark, sf_dir), roles=["Data Analyst", "Data Engineer"]
    )


def jobs_skill_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top twenty skill pairs by co-occurrence count."""
    return demand.rank_skill_pairs(JobMarket.read(spark, sf_dir))


def jobs_skill_pairs_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return skill pairs with at least 0.2% of all co-occurrences, for catalogs too large to count every pair."""
    return demand.find_frequent_skill_pairs(JobMarket.read(spark, sf_dir))


def jobs_skill_remote_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mentions per skill and work-from-home flag."""
    return demand.count_skill_demand_by_remote(JobMarket.read(spark, sf_dir))


def jobs_salary_by_seniority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean and median salary per title, with senior titles sorted last."""
    return salaries.summarize_by_seniority(
        salaries.aggregate_salaries_by_title(JobMarket.read(spark, sf_dir))
    )


def jobs_senior_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the salary premium of senior over non-senior postings in each role family."""
    return salaries.compute_senior_premium(JobMarket.read(spark, sf_dir))


def jobs_salary_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the salary count, mean, range and exact median per title."""
    return salaries.summarize_by_title(
        salaries.aggregate_salaries_by_title(JobMarket.read(spark, sf_dir))
    )


def jobs_company_salaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top twenty companies by mean salary, among those with at least five salaried postings."""
    return salaries.summarize_by_company(JobMarket.read(spark, sf_dir))


def jobs_remote_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return salary statistics for remote and on-site postings."""
    return salaries.summarize_by_work_type(JobMarket.read(spark, sf_dir)).drop("place")


def jobs_skill_salaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean salary for the twenty most mentioned skills in salaried postings."""
    return salaries.summarize_by_skill(
        JobMarket.read(spark, sf_dir), rank_by="num_jobs"
    )


def jobs_top_paying_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top twenty skills by mean salary."""
    return salaries.summarize_by_skill(
        JobMarket.read(spark, sf_dir), rank_by="avg_salary"
    )


def jobs_skill_salary_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten (skill, salary) pairs by salary, among those with more than ten mentions."""
    return salaries.rank_skill_salary_points(JobMarket.read(spark, sf_dir))


def jobs_skill_remote_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare remote and on-site demand and mean salary for each skill."""
    return salaries.compute_skill_remote_share(JobMarket.read(spark, sf_dir))


def jobs_salary_median_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median salary per title and per skill in a single pass."""
    return salaries.approximate_medians(JobMarket.read(spark, sf_dir))


def jobs_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that the reports drop or double-count."""
    return audit.audit_links(JobMarket.read(spark, sf_dir))
