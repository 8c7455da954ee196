"""Entry points that run the campaign reports and jobs with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import distributions
from tallyworks.operators.encoding import CodeBook
from tallyworks.operators.evaluation import gains_curve
from tallyworks.operators.profiling import describe, approx_describe
from tallyworks.operators.sampling import stratified_split
from tallyworks.plans.campaign import model, study
from tallyworks.plans.campaign.clients import KEY, Campaign, run_cleaning
from tallyworks.session import new_scratch_path, stage_as_parquet
from tallyworks.sources.datasets import read_table


def campaign_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 300 clients in source order, with their outcomes."""
    return Campaign.read(spark, sf_dir).first(300).labelled()


def campaign_table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the table's shape, schema and missing values before and after cleaning."""
    return Campaign.read(spark, sf_dir).profile()


def campaign_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join, clean and publish the client data, and return the published table."""
    return run_cleaning(
        Campaign.read(spark, sf_dir, verify=True), new_scratch_path(spark, "clients")
    ).read("clients")


def campaign_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column."""
    campaign = Campaign.read(spark, sf_dir)
    return describe(campaign.features, campaign.numeric)


def campaign_describe_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column in one pass, with approximate quartiles."""
    campaign = Campaign.read(spark, sf_dir)
    return approx_describe(campaign.features, campaign.numeric)


def campaign_outlier_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the box plot outliers of every numeric column."""
    campaign = Campaign.read(spark, sf_dir)
    return distributions.find_outliers(campaign.features, KEY, campaign.numeric)


def campaign_age_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, min, max, exact median and sample standard deviation of client age."""
    summary_df = describe(read_table(spark, sf_dir, "campaign_features"), ["age"])
    return summary_df.select("mean", "min_value", "max_value", "median", "std")


def campaign_age_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of client age."""
    return distributions.box_plot(read_table(spark, sf_dir, "campaign_features"), "age")


def campaign_age_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of client age with 15 equal-width bins."""
    return distributions.histogram(
        read_table(spark, sf_dir, "campaign_features"), "age"
    )


def campaign_age_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a kernel density estimate of client age, scaled to overlay the histogram."""
    return distributions.kernel_density(
        read_table(spark, sf_dir, "campaign_features"), "age"
    )


def campaign_distinct_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct client occupations in order of first appearance."""
    return study.get_distinct_occupations(Campaign.read(spark, sf_dir))


def campaign_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute client counts and proportions by job, education, housing loan and marital status."""
    return study.count_segments(Campaign.read(spark, sf_dir))


def campaign_conversion_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute subscription rates by job, education and marital status."""
    return study.compute_conversion_rates(Campaign.read(spark, sf_dir))


def campaign_study_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and publish the full descriptive analysis, and return its key metrics."""
    campaign = Campaign.read(spark, sf_dir, verify=True)
    return study.run_study(campaign, new_scratch_path(spark, "campaign-study")).read(
        "report"
    )


def campaign_label_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the category-to-code mapping for each categorical feature."""
    codebook = CodeBook.fit(
        model.get_model_rows(Campaign.read(spark, sf_dir)), model.CATEGORICAL_FEATURES
    )
    return codebook.table.select("column_name", "category", "code")


def campaign_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the encoded, standardised features and the label used for training."""
    return model.build_feature_matrix(Campaign.read(spark, sf_dir))


def campaign_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the labelled clients 70/30 into training and test sets, stratified by label."""
    labels_df = model.get_model_rows(Campaign.read(spark, sf_dir)).select(
        KEY, model.LABEL
    )
    return stratified_split(stage_as_parquet(labels_df, "labels"), model.LABEL, KEY)


def campaign_logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the subscription model on all labelled clients and return its coefficients and odds ratios."""
    return model.train(Campaign.read(spark, sf_dir)).weights()


def campaign_response_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, encode, scale, split and fit, and return the classification report for the test set."""
    return model.evaluate(
        Campaign.read(spark, sf_dir), new_scratch_path(spark, "evaluation")
    ).read("report")


def campaign_holdout_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predictions from a model fitted on the training set only, including its imputation and scaling."""
    evaluation = model.evaluate(
        Campaign.read(spark, sf_dir), new_scratch_path(spark, "evaluation"), strict=True
    )
    return evaluation.read("predictions")


def campaign_gains_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative gains curve on the test set: subscribers reached and lift by number of calls."""
    test_df = (
        campaign_holdout_predictions(spark, sf_dir)
        .filter("split = 'test'")
        .select(KEY, model.LABEL, "probability")
    )
    gains_df = gains_curve(test_df, model.LABEL, "probability", KEY)
    return gains_df.withColumnsRenamed(
        {"picked_share": "called_share", "hits": "subscribers"}
    )


def campaign_score_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the model, then publish and return every client's subscription probability."""
    campaign = Campaign.read(spark, sf_dir)
    model_root = new_scratch_path(spark, "model")
    model.train(campaign).save(model_root)
    return model.score_clients(
        campaign.features, model_root, new_scratch_path(spark, "scores")
    ).read("scores")
