from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.errors import InvalidInputError
from tallyworks.operators.sampling import (
    class_quotas,
    preview,
    sample_exact,
    stratified_split,
)
from tests.comparing import rows_of


def labelled(spark, num_rows: int, num_positives: int):
    return spark.range(num_rows).withColumn(
        "label", (F.col("id") < num_positives).cast("int")
    )


def test_preview_returns_numbered_distinct_rows_with_selected_columns(spark):
    preview_rows = rows_of(preview(labelled(spark, 50, 5), columns=["id"]))
    assert [row_number for row_number, _ in preview_rows] == list(range(1, 11))
    assert len({row_id for _, row_id in preview_rows}) == 10
    assert preview(spark.range(3)).count() == 3


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(10_000)
    sampled_rows = rows_of(sample_exact(df, 1000, "id", seed=42))
    assert [index for index, _ in sampled_rows] == list(range(1000))
    assert len({row_id for _, row_id in sampled_rows}) == 1000
    assert all(
        60 < count < 140
        for count in Counter(row_id // 1000 for _, row_id in sampled_rows).values()
    )
    assert (
        rows_of(
            sample_exact(df.orderBy(F.desc("id")).repartition(3), 1000, "id", seed=42)
        )
        == sampled_rows
    )
    assert (
        len(
            {row_id for _, row_id in sampled_rows}
            & {row_id for _, row_id in rows_of(sample_exact(df, 1000, "id", seed=43))}
        )
        < 160
    )


def test_sample_size_can_equal_but_not_exceed_row_count(spark):
    assert sample_exact(spark.range(5), 5, "id", seed=1).count() == 5
    with pytest.raises(InvalidInputError, match="6 rows .* from 5"):
        sample_exact(spark.range(5), 6, "id", seed=1)


@settings(database=None)
@given(st.dictionaries(st.integers(0, 3), st.integers(1, 10**13), min_size=1))
def test_class_quotas_sum_to_target_and_are_proportional_within_one_row(class_sizes):
    quotas = class_quotas(class_sizes, 0.3)
    num_rows = sum(class_sizes.values())
    target_size = -(-3 * num_rows // 10)
    assert sum(quotas.values()) == target_size
    assert all(
        abs(quotas[label] * num_rows - target_size * size) < num_rows
        for label, size in class_sizes.items()
    )


@pytest.mark.parametrize(
    ("rows", "positives", "tested"),
    [
        (200_000, 24_001, {0: 52_800, 1: 7_200}),
        (10, 5, {0: 2, 1: 1}),
        (10, 1, {0: 3}),
        (1, 1, {1: 1}),
        (0, 0, {}),
    ],
    ids=["several passes", "tied remainders", "class too small", "one row", "no rows"],
)
def test_split_holds_out_exact_quota_per_class(spark, rows, positives, tested):
    split_df = stratified_split(labelled(spark, rows, positives), "label", "id")
    counts = {
        (split, label): n
        for split, label, n in rows_of(split_df.groupBy("split", "label").count())
    }
    assert {
        label: n for (split, label), n in counts.items() if split == "test"
    } == tested
    assert sum(counts.values()) == rows


def test_split_is_deterministic_and_independent_of_row_order(spark):
    def get_test_ids(df, seed=42):
        return {
            row_id
            for row_id, _, split in rows_of(
                stratified_split(df, "label", "id", seed=seed)
            )
            if split == "test"
        }

    df = labelled(spark, 5000, 1000)
    baseline_ids = get_test_ids(df)
    assert get_test_ids(df.repartition(7)) == baseline_ids
    assert get_test_ids(df, seed=1) != baseline_ids
    assert all(
        250 < count < 350
        for count in Counter(row_id // 1000 for row_id in baseline_ids).values()
    )


def test_split_rejects_non_unique_key(spark):
    with pytest.raises(InvalidInputError, match="unique key"):
        stratified_split(
            labelled(spark, 10, 0).withColumn("id", F.lit(1)), "label", "id"
        )
