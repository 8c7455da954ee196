"""Client demographics and conversion rates for the campaign charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.categories import (
    category_shares,
    distinct_by_first_occurrence,
    outcome_rates,
)
from tallyworks.operators.distributions import box_plot, kernel_density, histogram
from tallyworks.operators.profiling import describe
from tallyworks.operators.reshape import as_rows
from tallyworks.plans.campaign.clients import KEY, OUTCOME, Campaign
from tallyworks.session import checkpoint_to_shared_dir
from tallyworks.sources.results import Results, publish

# Categorical columns used for segment counts, percentage shares and conversion rates, respectively.
SEGMENT_COLUMNS = ("job", "education", "housing", "marital")
SHARE_COLUMNS = ("housing", "marital")
CONVERSION_COLUMNS = ("job", "education", "marital")


def count_segments(campaign: Campaign) -> DataFrame:
    return category_shares(campaign.cleaned_features(), SEGMENT_COLUMNS)


def compute_conversion_rates(campaign: Campaign) -> DataFrame:
    return outcome_rates(campaign.cleaned(), CONVERSION_COLUMNS, OUTCOME, ["no", "yes"])


def get_distinct_occupations(campaign: Campaign) -> DataFrame:
    return distinct_by_first_occurrence(campaign.cleaned_features(), "job", KEY)


def run_study(campaign: Campaign, output_path: str) -> Results:
    """Publish the data profile, numeric summary, age distributions, segment counts, conversion rates and a
    ``report`` of the key metrics."""
    summary_df = checkpoint_to_shared_dir(describe(campaign.features, campaign.numeric))
    counts_df = count_segments(campaign)
    rates_df = checkpoint_to_shared_dir(compute_conversion_rates(campaign))
    tables = {
        "report": _build_report(summary_df, counts_df, rates_df),
        "profile": campaign.profile(),
        "summary": summary_df,
        "age_box": box_plot(campaign.features, "age"),
        "age_histogram": histogram(campaign.features, "age"),
        "age_density": kernel_density(campaign.features, "age"),
        "segments": counts_df,
        "conversion_rates": rates_df,
    }
    return publish(output_path, tables)


def _build_report(
    summary_df: DataFrame, counts_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    subject = F.col("column_name")
    stat_columns = {
        "mean": "mean",
        "min": "min_value",
        "max": "max_value",
        "median": "median",
        "std": "std",
    }
    age_stats = as_rows(
        {"item": stat, "figure": F.col(name)} for stat, name in stat_columns.items()
    )
    return (
        summary_df.filter(subject == "age")
        .select(F.lit("summary").alias("section"), subject.alias("subject"), age_stats)
        .union(counts_df.select(F.lit("count"), subject, "segment", "n"))
        .union(
            counts_df.filter(subject.isin(*SHARE_COLUMNS)).select(
                F.lit("share"), subject, "segment", "share_pct"
            )
        )
        .union(rates_df.select(F.lit("yes_rate"), subject, "segment", "yes_rate"))
    )
