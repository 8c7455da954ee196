"""Migrate readings from the loosely typed legacy layout to the typed store."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import EPOCH, parse_utc_text
from tallyworks.operators.joins import join_many_to_one
from tallyworks.plans.weather.layouts import LEGACY_LAYOUT, MEASURES, TYPED_LAYOUT
from tallyworks.plans.weather.store import MIGRATION_REJECTS, READINGS, WeatherStore
from tallyworks.session import cached, create_small_dataframe, staged_briefly
from tallyworks.sources.datasets import read_parquet
from tallyworks.sources.folders import HadoopDirectory
from tallyworks.sources.manifest import TableChange, has_manifest

log = logging.getLogger(__name__)

_POLL_KEY = ("city", "fetched_at")


class Migrated(NamedTuple):
    """Result of a migration. Each legacy row is appended, quarantined or skipped."""

    readings: TableChange
    rejects: TableChange
    skipped: int


def read_legacy(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy readings from a store or plain Parquet files. Return an empty DataFrame if the path does not exist."""
    if not HadoopDirectory(spark, path).exists():
        log.warning("There are no legacy readings at %s", path)
        return create_small_dataframe(spark, [], LEGACY_LAYOUT.schema)
    if has_manifest(spark, path):
        return WeatherStore(spark, path, LEGACY_LAYOUT, views=False).readings()
    return read_parquet(spark, path, "weather_legacy")


def migrate(
    store: WeatherStore,
    legacy_df: DataFrame,
    only_missing: bool = False,
    source: str = "legacy",
) -> Migrated:
    """Convert legacy rows and append them atomically, assigning new ids in the order of the original ids.

    Rows with a missing city, an unparseable timestamp or an out-of-range measure are quarantined. Rerunning duplicates
    the readings; ``only_missing`` makes it idempotent by skipping rows whose city and timestamp are already stored.
    """
    conversions = {
        name: F.col(name).try_cast(TYPED_LAYOUT.measure_type) for name in MEASURES
    }
    conversions["fetched_at"] = parse_utc_text(F.col("fetched_at"))
    reason = F.coalesce(
        F.when(F.isnull("city"), "city is missing"),
        F.when(F.isnull("new_fetched_at"), "fetched_at is not a time"),
        *[
            F.when(
                F.isnotnull(name) & F.isnull(f"new_{name}"), f"{name} is out of range"
            )
            for name in MEASURES
        ],
    )
    converted_df = legacy_df.withColumns(
        {f"new_{name}": expr for name, expr in conversions.items()}
    )

    with cached(converted_df.withColumn("reason", reason)) as converted_df:
        epoch_seconds = F.unix_seconds("new_fetched_at")
        row_count, *time_range = converted_df.agg(
            F.count("*"), F.min(epoch_seconds), F.max(epoch_seconds)
        ).first()
        if not row_count:
            return Migrated(
                TableChange(READINGS), TableChange(MIGRATION_REJECTS), skipped=0
            )
        rejects = store.stage_migration_rejects(
            converted_df.filter(F.isnotnull("reason")), source
        )
        valid_df = converted_df.filter(F.isnull("reason")).withColumns(
            {name: F.col(f"new_{name}") for name in conversions}
        )
        valid_df = valid_df.select(*TYPED_LAYOUT.schema.names)
        if only_missing:
            existing_df = store.readings(
                *[EPOCH + timedelta(seconds=bound or 0) for bound in time_range]
            )
            missing_df = join_many_to_one(
                valid_df,
                existing_df.select(*_POLL_KEY).distinct(),
                _POLL_KEY,
                "left_anti",
            )
            with staged_briefly(missing_df, "missing") as staged_df:
                readings = store.stage_readings(staged_df, order="id")
        else:
            readings = store.stage_readings(valid_df, order="id")

    store.commit(readings, rejects)
    result = Migrated(
        readings, rejects, skipped=row_count - readings.rows - rejects.rows
    )
    log.info(
        "Migrated %d readings, skipped %d and quarantined %d",
        readings.rows,
        result.skipped,
        rejects.rows,
    )
    return result
