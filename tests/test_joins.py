import pytest
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_many_to_one
from tallyworks.plans.jobs.market import JobMarket
from tests.comparing import assert_rows, rows_of

ROWS = 24_000


@pytest.fixture
def many(spark):
    """Return skewed rows: a third share a matching join key, a sixth an unmatched key, and a sixth a null key."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 0)
        .when(row_id % 6 == 1, -1)
        .when(row_id % 6 == 2, None)
        .otherwise(row_id)
    )
    return spark.range(ROWS, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture
def one(spark):
    return spark.range(0, ROWS, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("partner")
    )


def max_partition_row_count(df) -> int:
    return max(
        row_count
        for _, row_count in rows_of(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_many_to_one_matches_builtin_join(many, one, distributed, how):
    assert_rows(
        join_many_to_one(many, one, ["key"], how), rows_of(many.join(one, "key", how))
    )


def test_composite_join_keys_match_across_different_types(many, one, any_size):
    many = many.withColumn("odd", F.col("id") % 2)
    one = one.withColumn("odd", F.lit(0))
    join_keys = ["key", "odd"]
    assert_rows(
        join_many_to_one(many, one, join_keys, "left_anti"),
        rows_of(many.join(one, join_keys, "left_anti")),
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_key_is_spread_across_partitions(many, one, distributed, how):
    assert (
        max_partition_row_count(join_many_to_one(many, one, ["key"], how)) < ROWS / 10
    )


def test_skewed_posting_links_are_spread_across_partitions(many, one, distributed):
    market = JobMarket(
        one.toDF("job_id", "company_id"),
        many.toDF("skill_id", "job_id"),
        skills=None,
        companies=None,
    )
    assert max_partition_row_count(market.posted_links()) < ROWS / 10
