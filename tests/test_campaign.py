"""End-to-end tests of the subscription model against a pandas and NumPy reference implementation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.plans.campaign import model, queries, sql
from tallyworks.plans.campaign.clients import Campaign, run_cleaning
from tallyworks.session import create_small_dataframe
from tests.brute_force import fit_logistic_regression, predict_probabilities
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_within_rank_error,
    rows_of,
    run_sql,
)
from tests.examples import table


@pytest.fixture(scope="module")
def clients(sample_tables) -> pd.DataFrame:
    query = "SELECT * EXCLUDE (contact, poutcome) FROM campaign_features LEFT JOIN campaign_targets USING (row_id)"
    pdf = run_sql(sample_tables, query).to_pandas().set_index("row_id").sort_index()
    return pdf.assign(
        y=pdf.y.map(model.LABEL_ENCODING),
        balance=pdf.balance.where(np.isfinite(pdf.balance)),
    )


def impute_with_mode(pdf: pd.DataFrame, fit_pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.fillna(
        {column: fit_pdf[column].mode()[0] for column in ("job", "education")}
    )


def preprocess_features(
    pdf: pd.DataFrame, fit_pdf: pd.DataFrame, encode_unseen: bool = False
) -> np.ndarray:
    def encode_categoricals(features: pd.DataFrame) -> pd.DataFrame:
        features = features.drop(columns="y")
        for column in model.CATEGORICAL_FEATURES:
            codes = {
                value: code
                for code, value in enumerate(sorted(fit_pdf[column].unique()))
            }
            features[column] = (
                features[column]
                .map(codes)
                .fillna(len(codes) if encode_unseen else math.nan)
            )
        return features

    return (
        (encode_categoricals(pdf) - encode_categoricals(fit_pdf).mean())
        / encode_categoricals(fit_pdf).std(ddof=0)
    ).to_numpy()


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("row_id").sort_index()


def assert_stratified(split_pdf: pd.DataFrame) -> None:
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert len(test_pdf) == math.ceil(3 * len(split_pdf) / 10)
    assert abs(test_pdf.label.sum() - len(test_pdf) * split_pdf.label.mean()) <= 0.5


def test_cleaning_imputes_only_job_and_education_and_keeps_all_clients(spark, root):
    rows = [
        {"row_id": 1, "job": "b", "balance": math.nan},
        {"row_id": 2, "job": "", "marital": "single"},
        {"row_id": 3},
    ]
    targets_df = create_small_dataframe(
        spark, [(1, "Yes"), (9, "no")], "row_id long, y string"
    )
    result = run_cleaning(
        Campaign(table(spark, "campaign_features", rows), targets_df), root
    )
    expected = [
        (1, "b", None, None, None, "Yes"),
        (2, "", None, "single", None, None),
        (3, "", None, None, None, None),
    ]
    assert_rows(
        result.read("clients").select(
            "row_id", "job", "education", "marital", "balance", "y"
        ),
        expected,
    )
    assert_rows(result.read("fills"), [("job", ""), ("education", None)])
    missing_jobs_df = (
        result.read("profile").where("column_name = 'job'").select("stage", "missing")
    )
    assert_rows(missing_jobs_df, [("raw", 1), ("clean", 0)])


def test_stratified_split_covers_all_complete_rows(spark, sample_tables, clients):
    split_pdf = to_pandas_by_row_id(
        queries.campaign_stratified_split(spark, sample_tables)
    )
    assert (
        split_pdf.label.to_dict()
        == impute_with_mode(clients, clients).dropna().y.to_dict()
    )
    assert_stratified(split_pdf)


def test_fitted_weights_match_reference_optimum(spark, sample_tables, clients):
    complete_pdf = impute_with_mode(clients, clients).dropna()
    expected_weights = dict(
        zip(
            [*complete_pdf.columns[:-1], "intercept"],
            fit_logistic_regression(
                preprocess_features(complete_pdf, complete_pdf),
                complete_pdf.y.to_numpy(),
            ),
        )
    )
    actual = rows_of(queries.campaign_logistic_fit(spark, sample_tables))
    assert {term: weight for term, weight, _ in actual} == pytest.approx(
        expected_weights, abs=1e-5
    )
    assert all(odds_ratio == math.exp(weight) for _, weight, odds_ratio in actual)


def test_saved_model_scores_all_clients(spark, sample_tables, clients):
    imputed_pdf = impute_with_mode(clients, clients)
    complete_pdf = imputed_pdf.dropna()
    expected = predict_probabilities(
        preprocess_features(imputed_pdf, complete_pdf),
        fit_logistic_regression(
            preprocess_features(complete_pdf, complete_pdf), complete_pdf.y.to_numpy()
        ),
    )
    scores_pdf = to_pandas_by_row_id(
        queries.campaign_score_clients(spark, sample_tables)
    )
    assert scores_pdf.probability.to_numpy() == pytest.approx(
        expected, rel=1e-4, nan_ok=True
    )
    assert scores_pdf.predicted.isna().tolist() == np.isnan(expected).tolist()


def test_classification_report_matches_holdout_predictions(
    spark, sample_tables, clients, root
):
    campaign = Campaign.read(spark, sample_tables)
    evaluation = model.evaluate(campaign, root)
    predictions_pdf = to_pandas_by_row_id(evaluation.read("predictions"))
    complete_pdf = impute_with_mode(clients, clients).dropna()
    assert_stratified(predictions_pdf)
    train_pdf = complete_pdf[predictions_pdf.split == "train"]
    weights = fit_logistic_regression(
        preprocess_features(train_pdf, complete_pdf), train_pdf.y.to_numpy()
    )
    assert predictions_pdf.probability.to_numpy() == pytest.approx(
        predict_probabilities(preprocess_features(complete_pdf, complete_pdf), weights),
        abs=1e-5,
    )

    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    positive_metrics = evaluation.read("report").where("label = '1'").first()
    assert positive_metrics.support == test_pdf.label.sum()
    assert positive_metrics.recall == pytest.approx(
        test_pdf.predicted[test_pdf.label == 1].mean()
    )
    assert positive_metrics.accuracy == pytest.approx(
        (test_pdf.label == test_pdf.predicted).mean()
    )
    assert positive_metrics.accuracy > 1 - test_pdf.label.mean()

    features = preprocess_features(complete_pdf, complete_pdf)
    in_sample_predictions = (
        predict_probabilities(
            features, fit_logistic_regression(features, complete_pdf.y.to_numpy())
        )
        > 0.5
    )
    for row in evaluation.read("report").where("label IN ('0', '1')").collect():
        in_sample_recall = np.mean(
            in_sample_predictions[complete_pdf.y == int(row.label)] == int(row.label)
        )
        assert abs(row.recall - in_sample_recall) <= 2 / math.sqrt(row.support)

    unseen_category_df = campaign.features.limit(3).withColumn(
        "month", F.lit("never seen")
    )
    assert_rows(
        model.ResponseModel.load(spark, root).score(unseen_category_df).drop("row_id"),
        [(None, None)] * 3,
    )


def test_strict_evaluation_does_not_leak_test_data(spark, sample_tables, clients):
    predictions_pdf = to_pandas_by_row_id(
        queries.campaign_holdout_predictions(spark, sample_tables)
    )
    eligible_pdf = clients.dropna(subset=clients.columns.drop(["job", "education"]))
    assert predictions_pdf.label.to_dict() == eligible_pdf.y.to_dict()
    assert_stratified(predictions_pdf)
    eligible_pdf = impute_with_mode(
        eligible_pdf, eligible_pdf[predictions_pdf.split == "train"]
    )
    train_pdf = eligible_pdf[predictions_pdf.split == "train"]
    weights = fit_logistic_regression(
        preprocess_features(train_pdf, train_pdf), train_pdf.y.to_numpy()
    )
    assert predictions_pdf.probability.to_numpy() == pytest.approx(
        predict_probabilities(
            preprocess_features(eligible_pdf, train_pdf, True), weights
        ),
        abs=1e-5,
    )


def test_approximate_summary_is_exact_except_for_quartiles(
    spark, sample_tables, clients
):
    summary_df = queries.campaign_describe_approx(spark, sample_tables)
    exact_stats_sql = f"SELECT * EXCLUDE (q1, median, q3) FROM ({sql.NUMERIC_SUMMARY})"
    assert_matches_sql(
        summary_df.drop("q1", "median", "q3"), sample_tables, exact_stats_sql
    )
    for row in summary_df.collect():
        for p, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert_within_rank_error(estimate, clients[row.column_name].dropna(), p)
