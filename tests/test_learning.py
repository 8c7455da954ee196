"""Tests for categorical encoding, feature scaling, logistic regression and model evaluation."""

import numpy as np
import pytest

from tallyworks.errors import InvalidInputError
from tallyworks.operators.encoding import CodeBook, Scaler
from tallyworks.operators.evaluation import (
    classification_report,
    confusion_counts,
    gains_curve,
)
from tallyworks.operators.logistic import fit_logistic
from tallyworks.session import create_small_dataframe
from tests.brute_force import fit_logistic_regression, predict_probabilities
from tests.comparing import assert_rows, rows_of

CATEGORIES_SCHEMA = "id int, word string, day int"


@pytest.mark.parametrize("frequent", [100, 2], ids=["all frequent", "some joined"])
def test_encoding_orders_strings_by_code_point_and_numbers_by_value(
    spark, distributed, frequent
):
    train_df = create_small_dataframe(
        spark,
        [(0, "b", 10), (1, "B", 2), (2, "\U0001f600", 2), (3, "\uff5e", -1)],
        CATEGORIES_SCHEMA,
    )
    encoder = CodeBook.fit(train_df, ["word", "day"], frequent)
    assert_rows(encoder.encode(train_df), [(0, 1, 2), (1, 0, 1), (2, 3, 1), (3, 2, 0)])
    unseen_df = create_small_dataframe(spark, [(4, "b ", 3)], CATEGORIES_SCHEMA)
    assert_rows(encoder.encode(unseen_df), [(4, None, None)])
    assert_rows(encoder.encode(unseen_df, code_unseen=True), [(4, 4, 3)])


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(1, 0.1), (3, 0.1)] * 7 + [(None, None)], "x int, constant double"
    ).repartition(4)
    assert_rows(
        Scaler.fit(df, df.columns).scale(df),
        [(-1.0, 0.0), (1.0, 0.0)] * 7 + [(None, None)],
    )


@pytest.mark.parametrize(
    ("rows", "noise", "c"), [(500, 2.0, 1.0), (30, 0.0, 1.0), (500, 2.0, 0.01)]
)
def test_fit_logistic_converges_to_regularized_optimum(spark, rows, noise, c):
    rng = np.random.default_rng(6)
    features = np.column_stack([rng.normal(size=(rows, 2)), np.zeros(rows)])
    labels = (features @ [2, -1, 0] + noise * rng.normal(size=rows) > 1).astype(int)
    df = create_small_dataframe(
        spark,
        zip(*features.T.tolist(), labels.tolist()),
        "a double, b double, flat double, y int",
    )

    model = fit_logistic(df, ["a", "b", "flat"], "y", c)
    expected_coefficients = fit_logistic_regression(features, labels, c)
    assert model.converged
    assert [*model.weights.values(), model.intercept] == pytest.approx(
        expected_coefficients, abs=1e-5
    )
    probabilities, predictions = zip(
        *rows_of(model.predict(df).select("probability", "predicted"))
    )
    assert probabilities == pytest.approx(
        predict_probabilities(features, expected_coefficients), abs=1e-5
    )
    assert list(predictions) == [
        int(probability > 0.5) for probability in probabilities
    ]


def test_fit_logistic_reports_non_convergence_at_max_iterations(spark):
    df = create_small_dataframe(
        spark, [(x, int(x > 6)) for x in range(10)], "x int, y int"
    )
    assert not fit_logistic(df, ["x"], "y", max_iterations=1).converged


def test_fit_logistic_requires_both_classes(spark):
    with pytest.raises(InvalidInputError, match="both classes"):
        fit_logistic(
            create_small_dataframe(spark, [(1.0, 0), (2.0, 0)], "x double, y int"),
            ["x"],
            "y",
        )


def test_metrics_for_informative_and_constant_predictors(spark):
    df = create_small_dataframe(
        spark,
        [(0, 0, 0)] * 5 + [(0, 1, 0), (1, 1, 0), (1, 0, 0)],
        "y int, fair int, blind int",
    )
    assert_rows(
        confusion_counts(df, "y", ["blind"]).drop("predictor"),
        [(0, 0, 6), (0, 1, 0), (1, 0, 2), (1, 1, 0)],
    )
    assert_rows(
        classification_report(df, "y", ["fair", "blind"]),
        [
            ("fair", "0", 5 / 6, 5 / 6, 5 / 6, 6, 0.75),
            ("fair", "1", 0.5, 0.5, 0.5, 2, 0.75),
            ("fair", "macro avg", 2 / 3, 2 / 3, 2 / 3, 8, 0.75),
            ("fair", "weighted avg", 0.75, 0.75, 0.75, 8, 0.75),
            ("blind", "0", 0.75, 1.0, 6 / 7, 6, 0.75),
            ("blind", "1", 0.0, 0.0, 0.0, 2, 0.75),
            ("blind", "macro avg", 0.375, 0.5, 3 / 7, 8, 0.75),
            ("blind", "weighted avg", 0.5625, 0.75, 9 / 14, 8, 0.75),
        ],
    )


def test_metrics_are_zero_for_empty_input(spark):
    report_df = classification_report(
        create_small_dataframe(spark, [], "y int, p int"), "y", ["p"]
    )
    assert_rows(report_df.drop("predictor", "label"), [(0.0, 0.0, 0.0, 0, 0.0)] * 4)


def test_gains_curve_orders_by_score_and_breaks_ties_by_key(spark, distributed):
    rows = [(3, 1, 0.5), (2, 0, 0.5), (4, 1, 0.9), (1, 0, 0.1)]
    scored_df = create_small_dataframe(spark, rows, "key long, label int, score double")
    curve_df = gains_curve(scored_df, "label", "score", "key").drop("label", "score")
    top_rows = [(1, 4, 0.25, 1, 1.0, 0.5, 2.0), (2, 2, 0.5, 1, 0.5, 0.5, 1.0)]
    assert_rows(
        curve_df,
        [*top_rows, (3, 3, 0.75, 2, 2 / 3, 1.0, 4 / 3), (4, 1, 1.0, 2, 0.5, 1.0, 1.0)],
    )
    assert_rows(
        gains_curve(scored_df.filter("key = 1"), "label", "score", "key").select(
            "recall", "lift"
        ),
        [(0.0, 0.0)],
    )
