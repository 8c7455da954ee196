"""Entry points that run the admissions jobs with default parameters against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.health import admissions
from tallyworks.session import new_scratch_path
from tallyworks.sources.datasets import read_table


def health_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first ten valid admissions."""
    return admissions.get_first_admissions(read_table(spark, sf_dir, "health_csv"))


def health_csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's type from all of its values."""
    return admissions.infer_column_types(read_table(spark, sf_dir, "health_csv"))


def health_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid records into a typed, sequentially indexed table and return it. Invalid records are quarantined."""
    results = admissions.load(
        read_table(spark, sf_dir, "health_csv"), new_scratch_path(spark, "admissions")
    )
    return results.read("admissions")


def health_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a reproducible sample of exactly 200 admissions as CSV and return it."""
    return admissions.sample(
        read_table(spark, sf_dir, "health_csv"),
        new_scratch_path(spark, "admissions-sample"),
    )
