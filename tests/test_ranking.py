import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.ranking import (
    number_by_key,
    rank_rows,
    rank_per_key,
    running_total,
    top_k_per_key,
)
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("any_size")

_rng = random.Random(2)
ROWS = [
    (_rng.choice(["hot"] * 6 + ["a", "b", None]), _rng.randint(0, 20), row_id)
    for row_id in range(600)
]
ROWS += [("lone", 5, 600), ("pair", 5, 601), ("pair", 6, 602)]
SCHEMA = "key string, score long, id long"


def sort_by_score_desc(rows):
    return sorted(rows, key=lambda row: (-row[1], row[2]))


def get_sorted_groups():
    return [
        sort_by_score_desc(row for row in ROWS if row[0] == key)
        for key in {row[0] for row in ROWS}
    ]


@pytest.fixture
def scores(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA).repartition(5)


@pytest.mark.parametrize("limit", [None, 7])
def test_rank_rows_assigns_ranks_and_sorts_output(scores, limit):
    expected = [
        (rank, *row) for rank, row in enumerate(sort_by_score_desc(ROWS), start=1)
    ]
    assert_rows(
        rank_rows(scores, [F.desc("score"), "id"], limit),
        expected[:limit],
        ordered=True,
    )


def test_per_key_ranking_treats_null_as_a_key(scores):
    expected = [
        (*row, rank)
        for group in get_sorted_groups()
        for rank, row in enumerate(group, start=1)
    ]
    assert_rows(rank_per_key(scores, ["key"], [F.desc("score"), "id"]), expected)
    assert_rows(
        top_k_per_key(scores, ["key"], [F.desc("score"), "id"], 3),
        [row for row in expected if row[3] <= 3],
    )


def test_running_total_accumulates_across_partitions(scores):
    expected = [
        (*row, cumulative_sum, sum(group_row[1] for group_row in group))
        for group in get_sorted_groups()
        for row, cumulative_sum in zip(group, accumulate(row[1] for row in group))
    ]
    assert_rows(
        running_total(scores, ["key"], [F.desc("score"), "id"], F.col("score")),
        expected,
    )


def test_number_by_key_handles_dense_sparse_and_extreme_keys(spark):
    rng = random.Random(3)
    sparse_keys = [rng.getrandbits(63) - 2**62 for _ in range(200)]
    keys = {-(2**63), 2**63 - 1, *range(-3, 4), *range(65530, 65540), *sparse_keys}
    numbered_df = number_by_key(
        create_small_dataframe(spark, [(key,) for key in keys], "key long"),
        "key",
        "number",
        start=2**40,
    )
    assert_rows(
        numbered_df,
        [(key, number) for number, key in enumerate(sorted(keys), start=2**40)],
    )


def test_empty_input_returns_no_rows(scores):
    empty_df = scores.filter(F.col("id") < 0)
    assert rank_rows(empty_df, ["id"]).isEmpty()
    assert number_by_key(empty_df, "id", "number").isEmpty()
