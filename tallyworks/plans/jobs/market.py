"""The job postings star schema and the joins shared by its reports.

A *link* is a row in the posting-skill bridge table. A *mention* is a link whose skill is in the catalog; duplicate
links each count. Strings are grouped by exact match, nulls form their own group, and ids that share a name are merged.

Facts are pre-aggregated by id before joining to dimension names, so common skills or companies do not skew the join.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.values import is_finite
from tallyworks.operators.joins import join_many_to_one
from tallyworks.session import stage_as_parquet
from tallyworks.sources.datasets import read_table

TABLES = ("job_postings_fact", "skills_job_dim", "skills_dim", "company_dim")

TITLE = "job_title_short"
REMOTE = "job_work_from_home"
SALARY = "salary_year_avg"
SKILL = "skills"


def has_salary() -> Column:
    return is_finite(F.col(SALARY))


def ranking_order(metric_col: str, *tiebreak_cols: str) -> list[Column]:
    """Return the standard ranking order: metric descending, then tiebreakers ascending with nulls last."""
    return [F.desc(metric_col), *map(F.asc_nulls_last, tiebreak_cols)]


@dataclass(frozen=True)
class JobMarket:
    postings: DataFrame
    links: DataFrame
    skills: DataFrame
    companies: DataFrame
    joined_links: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, verify: bool = False
    ) -> "JobMarket":
        return cls(*[read_table(spark, data_dir, table, verify) for table in TABLES])

    def salaried_postings(self) -> DataFrame:
        return self.postings.filter(has_salary())

    def posted_links(self) -> DataFrame:
        """Return links inner-joined to postings. ``mentions`` is the number of links that each row represents."""
        if self.joined_links is not None:
            return self.joined_links
        return join_many_to_one(self.links, self.postings, ["job_id"]).withColumn(
            "mentions", F.lit(1)
        )

    def joined_once(self, *columns: str) -> "JobMarket":
        """Return a copy with the large link-posting join materialized, for reports that use only ``columns``."""
        return replace(
            self,
            joined_links=stage_as_parquet(self._links_per_skill(*columns), "links"),
        )

    def with_skill_names(self, df: DataFrame) -> DataFrame:
        """Add the skill name, dropping rows whose ``skill_id`` is not in the catalog."""
        return df.join(self.skills.select("skill_id", SKILL), "skill_id")

    def mentions(self, *columns: str) -> DataFrame:
        """Count mentions in existing postings as ``demand_count``, by skill name and the given posting columns."""
        per_id_df = self.with_skill_names(self._links_per_skill(*columns))
        return per_id_df.groupBy(SKILL, *columns).agg(
            F.sum("mentions").alias("demand_count")
        )

    def _links_per_skill(self, *columns: str) -> DataFrame:
        return (
            self.posted_links()
            .groupBy("skill_id", *columns)
            .agg(F.sum("mentions").alias("mentions"))
        )
