import random
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.operators.cooccurrence import (
    _multiply_partition,
    frequent_pairs,
    pair_counts,
)
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_rows

SCHEMA = "basket long, item long"
NUM_ITEMS = 40


def count_pairs_brute_force(rows) -> Counter:
    non_null_rows = [row for row in rows if None not in row]
    return Counter(
        (a, b)
        for basket_a, a in non_null_rows
        for basket_b, b in non_null_rows
        if basket_a == basket_b and a < b
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base_rows = [
        (rng.randint(1, 150), min(int(rng.expovariate(0.2)), NUM_ITEMS - 1) * 1000 - 7)
        for _ in range(600)
    ]
    hot_key_rows = [(0, item) for _, item in base_rows[:300]]
    return base_rows + hot_key_rows + [(None, -7), (None, 993), (1, None)]


@pytest.mark.parametrize("block_items", [512, 7], ids=["one block", "many blocks"])
def test_pair_counts_match_brute_force(spark, configure, any_size, rows, block_items):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    counts_df = pair_counts(
        create_small_dataframe(spark, rows, SCHEMA),
        "basket",
        "item",
        NUM_ITEMS,
        block_items,
    )
    assert_rows(
        counts_df, [(*pair, n) for pair, n in count_pairs_brute_force(rows).items()]
    )


@pytest.mark.parametrize("block_items", [512, 7], ids=["one block", "many blocks"])
def test_frequent_pairs_returns_only_pairs_meeting_frequency_threshold(
    spark, rows, block_items
):
    counts = count_pairs_brute_force(rows)
    expected = [(*pair, n) for pair, n in counts.items() if n * 50 >= counts.total()]
    assert 0 < len(expected) < len(counts)
    assert_rows(
        frequent_pairs(
            create_small_dataframe(spark, rows, SCHEMA),
            "basket",
            "item",
            0.02,
            block_items,
        ),
        expected,
    )


@pytest.mark.parametrize(
    "lonely", [[], [(1, 5), (1, 5), (2, 6)]], ids=["no rows", "no pairs"]
)
def test_baskets_with_fewer_than_two_distinct_items_yield_no_pairs(spark, lonely):
    df = create_small_dataframe(spark, lonely, SCHEMA)
    assert pair_counts(df, "basket", "item", len(lonely)).isEmpty()
    assert frequent_pairs(df, "basket", "item", 0.1, block_items=2).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(-5, 5), st.integers(1, 8 * 10**8), min_size=1),
        min_size=1,
        max_size=12,
    )
)
def test_multiply_partition_is_exact_beyond_double_precision(baskets):
    rows = [
        (0, basket_id, 0, *entry)
        for basket_id, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    entries_pdf = pd.DataFrame(
        rows, columns=["tile", "basket", "side", "item", "weight"]
    )
    expected = Counter()
    for basket in baskets:
        expected.update(
            {(a, b): basket[a] * basket[b] for a in basket for b in basket if a < b}
        )
    (counts_pdf,) = _multiply_partition(
        entries_pdf[start : start + 3] for start in range(0, len(entries_pdf), 3)
    )
    assert {(a, b): n for a, b, n in counts_pdf.itertuples(index=False)} == expected


def test_multiply_partition_raises_on_int64_overflow():
    entries_pdf = pd.DataFrame(
        {"tile": 0, "basket": 1, "side": 0, "item": [1, 2], "weight": 10**10}
    )
    with pytest.raises(OverflowError):
        list(_multiply_partition([entries_pdf]))
