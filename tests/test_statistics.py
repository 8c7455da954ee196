"""Tests for quantiles, exact means, profiling, distributions and categorical statistics against NumPy and pandas."""

import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import distributions
from tallyworks.operators.categories import (
    category_shares,
    distinct_by_first_occurrence,
    column_modes,
    outcome_rates,
)
from tallyworks.operators.profiling import describe, approx_describe, table_profile
from tallyworks.operators.quantiles import cumulative_counts, quantile
from tallyworks.operators.totals import (
    mean,
    midpoint,
    percent_change,
    roll_up_totals,
    total_columns,
)
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_rows, assert_within_rank_error, rows_of


def make_values_df(spark, values, data_type="double"):
    return create_small_dataframe(
        spark, list(enumerate(values)), f"id long, x {data_type}"
    )


def test_quantiles_match_numpy_in_every_group(spark, any_size):
    rng = np.random.default_rng(5)
    groups = {
        "hot": rng.normal(size=900).round(2),
        None: [1.0, 2.0, 3.0, 10.0],
        "one": [7.0],
        "tied": [2.0] * 5,
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows += [("hot", math.nan), ("one", math.inf), ("empty", None)]
    probabilities = [0, 0.1, 0.25, 0.5, 1]
    counts_df = cumulative_counts(
        create_small_dataframe(spark, rows, "key string, x double"), ["key"], "x"
    )
    quantiles_df = counts_df.groupBy("key").agg(*map(quantile, probabilities))
    assert_rows(
        quantiles_df,
        [
            (key, *np.quantile(values, probabilities).tolist())
            for key, values in groups.items()
        ],
    )


def test_means_are_rounded_using_decimal_representation(spark):
    amounts = {"half": [1.0, 1.01], "negative": [-1.0, -1.01], "cents": [0.1] * 3}
    amounts |= {"huge": [1e300, 3e300], "none": [None]}
    rows = [
        (key, part, value)
        for key, values in amounts.items()
        for part, value in enumerate(values)
    ]
    grouped = create_small_dataframe(
        spark, rows, "key string, part int, x double"
    ).groupBy("key", "part")
    means_df = roll_up_totals(grouped.agg(*total_columns(F.col("x"))), ["key"]).select(
        "key", mean(2)
    )
    assert dict(rows_of(means_df)) == {
        "half": 1.01,
        "negative": -1.01,
        "huge": 2e300,
        "none": None,
        "cents": 0.1,
    }


def test_means_and_midpoints_avoid_double_rounding_and_stay_within_min_max(spark):
    def exact_mean(values):
        cents = sum(Fraction(repr(value)) for value in values) / len(values) * 100
        return math.copysign(math.floor(abs(cents) + Fraction(1, 2)) / 100, cents)

    rng = random.Random(9)
    rounding_edge_cases = [
        100.0049999999,
        100.005,
        0.004999999999999999,
        -7.005,
        -7.00500000000001,
        3.0,
        1e12 + 0.005,
    ]
    groups = [[100.0049999999], [2e15, -2e15, 3.015]]
    groups += [
        rng.choices(rounding_edge_cases, k=rng.randint(1, 4)) for _ in range(300)
    ]
    df = create_small_dataframe(
        spark,
        [(key, x) for key, values in enumerate(groups) for x in values],
        "key int, x double",
    )
    totals_df = df.groupBy("key").agg(*total_columns(F.col("x"), F.lit(3)))
    min_max_cols = F.round("low", 2), F.round("high", 2)
    stats_df = totals_df.select(
        "key", mean(2), midpoint(F.col("low"), F.col("high"), 2), *min_max_cols
    )
    for key, actual_mean, actual_midpoint, low, high in rows_of(stats_df):
        assert (actual_mean, actual_midpoint) == (
            exact_mean(groups[key]),
            exact_mean([min(groups[key]), max(groups[key])]),
        )
        assert low <= actual_mean <= high


def test_midpoints_and_percent_changes_round_half_away_from_zero(spark):
    pairs = [
        (100.01, 100.02),
        (2000.0, 2001.0),
        (2000.0, 1999.0),
        (0.0, 5.0),
        (1e300, 3e300),
        (None, 1.0),
    ]
    a, b = F.col("a"), F.col("b")
    result_df = create_small_dataframe(spark, pairs, "a double, b double").select(
        midpoint(a, b, 2), percent_change(a, b, 1)
    )
    assert rows_of(result_df) == [
        (100.02, 0.0),
        (2000.5, 0.1),
        (1999.5, -0.1),
        (2.5, None),
        (2e300, 200.0),
        (None, None),
    ]


def test_describe_matches_pandas(spark, any_size):
    rows = [
        (1, 1e9 + 0.5, None, 4, "a"),
        (2, math.nan, None, None, "b"),
        (3, 1e9 + 1.5, None, None, ""),
        (10, 1e9, None, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "`a.b` int, large double, empty double, single int, text string"
    )
    pandas_df = pd.DataFrame(
        [row[:4] for row in rows], columns=df.columns[:4], dtype=float
    )
    actual = {name: stats for name, *stats in rows_of(describe(df))}
    assert sorted(actual) == sorted(pandas_df)
    for name, expected in pandas_df.describe().items():
        assert [
            math.nan if stat is None else stat for stat in actual[name]
        ] == pytest.approx(list(expected), nan_ok=True)


def test_approximate_quartiles_are_within_rank_error_across_many_partitions(spark):
    df = spark.range(200_000, numPartitions=24).select(
        F.exp(F.col("id") / 20_000).alias("x")
    )
    values = np.exp(np.arange(200_000) / 20_000)
    summary = approx_describe(df).first()
    assert (summary.n, summary.mean) == (200_000, pytest.approx(values.mean()))
    for p, estimate in {
        0.25: summary.q1,
        0.5: summary.median,
        0.75: summary.q3,
    }.items():
        assert_within_rank_error(estimate, values, p)


def test_profile_counts_nan_but_not_blank_strings_as_missing(spark):
    df = create_small_dataframe(
        spark, [("", math.nan), (None, math.inf), (" ", 1.0)], "`a.b` string, x double"
    )
    assert_rows(
        table_profile(df),
        [("table", "a.b", 1, "string", 3, 2, 1), ("table", "x", 2, "double", 3, 2, 2)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([-50, 1, 2, 3, 4, 5, 11, 11, 60, None], (9, 2.0, 4.0, 11.0, 1.0, 11.0, 1, 1)),
        ([0, 100, 100, 100], (4, 75.0, 100.0, 100.0, 75.0, 100.0, 1, 0)),
        ([-2, 1, 2, 3, 6], (5, 1.0, 2.0, 3.0, -2.0, 6.0, 0, 0)),
        ([None], (0, None, None, None, None, None, 0, 0)),
    ],
    ids=["outliers", "whisker ends at the box", "values on the fences", "no values"],
)
def test_box_plot(spark, values, expected):
    assert_rows(
        distributions.box_plot(make_values_df(spark, values, "int"), "x"), [expected]
    )


def test_zero_iqr_flags_all_non_median_finite_values_as_outliers(spark):
    df = make_values_df(spark, [4.0, 5.0, 5.0, 5.0, 5.0, 5.0, 6.0, math.inf, math.nan])
    df = df.withColumn("empty", F.lit(None).cast("int"))
    assert_rows(
        distributions.find_outliers(df, "id", ["x", "empty"]),
        [(0, "x", 4.0, "low"), (6, "x", 6.0, "high")],
    )


@pytest.mark.parametrize(
    "values",
    [[18.0, 23.0, 23.0, 28.0, 93.0], [step / 10 for step in range(31)], [40.0, 40.0]],
    ids=["on the edges", "fractions", "constant"],
)
def test_histogram_counts_are_consistent_with_bin_edges(spark, values):
    _, lower_edges, upper_edges, counts = zip(
        *rows_of(distributions.histogram(make_values_df(spark, values), "x"))
    )
    assert [*lower_edges, upper_edges[-1]] == pytest.approx(np.histogram(values, 15)[1])
    assert (
        list(counts)
        == np.histogram(values, [*lower_edges, upper_edges[-1]])[0].tolist()
    )


def test_kernel_density_matches_mean_of_gaussian_kernels(spark):
    values = np.array([20.0, 21, 21, 35, 50, 80])
    grid = np.linspace(20, 80, 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    densities = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * math.sqrt(2 * math.pi))
    expected = zip(
        range(200), grid.tolist(), densities.tolist(), (densities * 6 * 4).tolist()
    )
    assert_rows(
        distributions.kernel_density(make_values_df(spark, values.tolist()), "x"),
        expected,
        ordered=True,
    )


def test_histogram_and_kernel_density_are_empty_for_degenerate_input(spark):
    assert distributions.histogram(make_values_df(spark, [None]), "x").isEmpty()
    assert distributions.kernel_density(make_values_df(spark, [None]), "x").isEmpty()
    assert distributions.kernel_density(
        make_values_df(spark, [3.0, 3.0]), "x"
    ).isEmpty()


@pytest.fixture
def answers(spark):
    rows = [
        (5, "b", None, "yes"),
        (4, "b", None, "Yes"),
        (3, "B", None, "no"),
        (9, "B", None, None),
    ]
    rows += [
        (1, None, None, "no"),
        (2, None, None, "no"),
        (7, None, None, "no"),
        (8, "", None, None),
    ]
    return create_small_dataframe(
        spark, rows, "id long, kind string, empty string, y string"
    )


def test_mode_breaks_ties_by_smallest_value(answers):
    assert column_modes(answers, ["kind", "empty"]) == {"kind": "B"}


def test_category_shares_exclude_nulls(answers, any_size):
    expected = [
        ("kind", "B", 1, 2, 40.0, "40.0%"),
        ("kind", "b", 2, 2, 40.0, "40.0%"),
        ("kind", "", 3, 1, 20.0, "20.0%"),
    ]
    assert_rows(category_shares(answers, ["kind", "empty"]), expected)


def test_outcome_rates_count_unknown_labels_as_other_and_skip_nulls(answers):
    expected = [
        ("kind", "b", 2, 0.0, 0.5, 0.5, "0%", "50%"),
        ("kind", "B", 1, 1.0, 0.0, 0.0, "100%", "0%"),
    ]
    assert_rows(outcome_rates(answers, ["kind"], "y", ["no", "yes"]), expected)


def test_distinct_values_are_ordered_by_first_occurrence(answers):
    expected = [(1, None, 1), (2, "B", 3), (3, "b", 4), (4, "", 8)]
    assert_rows(
        distinct_by_first_occurrence(answers, "kind", "id"), expected, ordered=True
    )
