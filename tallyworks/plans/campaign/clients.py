"""Load, join and clean the campaign's feature and target tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.values import recode, finite_or_null
from tallyworks.operators.categories import column_modes
from tallyworks.operators.profiling import numeric_columns, table_profile
from tallyworks.operators.sampling import head
from tallyworks.session import checkpoint_to_shared_dir, create_small_dataframe
from tallyworks.sources.datasets import read_table
from tallyworks.sources.results import Results, publish

log = logging.getLogger(__name__)

KEY = "row_id"
OUTCOME = "y"
# Sparse columns have too many missing values to be useful; imputed columns have missing values filled with the mode.
SPARSE_COLUMNS = ("contact", "poutcome")
IMPUTED_COLUMNS = ("job", "education")


@dataclass(frozen=True)
class Campaign:
    """Client features and, where available, call outcomes."""

    features: DataFrame
    targets: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, verify: bool = False
    ) -> "Campaign":
        return cls(
            *[
                read_table(spark, data_dir, name, verify)
                for name in ("campaign_features", "campaign_targets")
            ]
        )

    def first(self, n: int) -> "Campaign":
        """Return the first ``n`` clients in source order, as a subset that any job can use in place of the full data."""
        features_df = checkpoint_to_shared_dir(head(self.features, n, KEY))
        min_id, max_id = features_df.agg(F.min(KEY), F.max(KEY)).first()
        return Campaign(
            features_df, self.targets.filter(F.col(KEY).between(min_id, max_id))
        )

    @property
    def numeric(self) -> list[str]:
        return numeric_columns(self.features.drop(KEY))

    @cached_property
    def fills(self) -> dict[str, str]:
        """Imputation values: the mode of job and education across all clients."""
        return column_modes(self.features, IMPUTED_COLUMNS)

    def labelled(self) -> DataFrame:
        """Left join the raw features to the targets, adding the outcome as the last column."""
        return self.features.join(self.targets, KEY, "left")

    def cleaned_features(self) -> DataFrame:
        return clean_clients(self.features, self.fills)

    def cleaned(self) -> DataFrame:
        return clean_clients(self.labelled(), self.fills)

    def profile(self) -> DataFrame:
        """Return the shape and missing value counts of the ``raw`` and ``clean`` stages."""
        raw_df = self.features.drop(KEY)
        stages = {"raw": raw_df.columns, "clean": _clean_columns(raw_df, self.fills)}
        column_count = recode(
            F.col("stage"),
            {stage: len(columns) + 1 for stage, columns in stages.items()},
        )
        # Profile the outcome separately so that the join only needs the key column of the features.
        outcome_profile_df = table_profile(
            self.labelled(), dict.fromkeys(stages, [OUTCOME])
        ).withColumn("column_no", column_count)
        return (
            table_profile(raw_df, stages)
            .unionByName(outcome_profile_df)
            .withColumn("column_count", column_count)
        )


def clean_clients(clients_df: DataFrame, fills: Mapping[str, str]) -> DataFrame:
    """Drop the sparse columns, impute missing values from ``fills``, and replace NaN and infinities with null."""
    return clients_df.select(*_clean_columns(clients_df, fills))


def run_cleaning(campaign: Campaign, output_dir: str) -> Results:
    """Publish the cleaned ``clients``, the imputation values (``fills``), and the before/after ``profile``."""
    log.info("Filling gaps with %s", campaign.fills)
    fill_rows = [(name, campaign.fills.get(name)) for name in IMPUTED_COLUMNS]
    tables = {
        "clients": campaign.cleaned(),
        "profile": campaign.profile(),
        "fills": create_small_dataframe(
            campaign.features.sparkSession,
            fill_rows,
            "column_name string, fill_value string",
        ),
    }
    return publish(output_dir, tables)


def _clean_columns(clients_df: DataFrame, fills: Mapping[str, str]) -> Sequence[Column]:
    def clean_column(name: str) -> Column:
        value = finite_or_null(F.col(name), clients_df.schema[name].dataType)
        return (
            F.coalesce(value, F.lit(fills[name])) if name in fills else value
        ).alias(name)

    return [
        clean_column(name) for name in clients_df.columns if name not in SPARSE_COLUMNS
    ]
