"""Weather job entry point: initialize the store, then run the mode selected by the flags."""

from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import ConfigurationError
from tallyworks.plans.weather import reports
from tallyworks.plans.weather.ingest import ingest
from tallyworks.plans.weather.layouts import LEGACY_LAYOUT, TYPED_LAYOUT, ReadingsLayout
from tallyworks.plans.weather.migration import migrate, read_legacy
from tallyworks.plans.weather.publishing import export_history
from tallyworks.plans.weather.store import WeatherStore
from tallyworks.session import (
    SETTINGS_PREFIX,
    checkpoint_to_shared_dir,
    get_optional_setting,
)
from tallyworks.sources.datasets import read_parquet


@dataclass(frozen=True)
class Locations:
    """Input and output paths for the job. Each run requires ``store`` and the path used by its mode."""

    store: str | None = None
    legacy: str | None = None
    responses: str | None = None
    export: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Locations":
        """Read each location from its ``weather.<name>`` setting."""
        return cls(
            *[
                get_optional_setting(spark, f"weather.{field.name}")
                for field in fields(cls)
            ]
        )

    def require(self, name: str) -> str:
        if location := getattr(self, name):
            return location
        raise ConfigurationError(
            f"This run needs the setting {SETTINGS_PREFIX}weather.{name}"
        )


class Flags(NamedTuple):
    """Flags that select the run mode. The first flag set takes precedence, and the default mode is ingest."""

    migrate: bool = False
    query: bool = False
    export: bool = False

    @property
    def mode(self) -> str:
        return next(
            (name for name, is_set in self._asdict().items() if is_set), "ingest"
        )


class RunResult(NamedTuple):
    """Result of a run. ``rows_out`` counts rows appended, reported or exported; ``table_rows`` is the final table size.

    ``rows_skipped`` counts rows that were already ingested, and ``folder`` contains only the files of this export.
    """

    mode: str
    rows_out: int
    rows_rejected: int
    table_rows: int
    rows_skipped: int = 0
    report: DataFrame | None = None
    folder: str | None = None


def run(
    spark: SparkSession,
    locations: Locations,
    flags: Flags,
    layout: ReadingsLayout = TYPED_LAYOUT,
    only_missing: bool = False,
) -> RunResult:
    """Ensure the store and its views exist, then migrate, report, export or ingest."""
    if flags.migrate and layout is LEGACY_LAYOUT:
        raise ConfigurationError("Readings can only be migrated into a typed store")
    store = WeatherStore(spark, locations.require("store"), layout)
    rows_rejected = 0
    rows_skipped = 0
    report = None
    folder = None
    match flags.mode:
        case "migrate":
            result = migrate(
                store,
                read_legacy(spark, locations.require("legacy")),
                only_missing,
                locations.legacy,
            )
            rows_out = result.readings.rows
            rows_rejected = result.rejects.rows
            rows_skipped = result.skipped
        case "query":
            build_report = (
                reports.conditions_by_city
                if layout is LEGACY_LAYOUT
                else reports.conditions_by_warmth
            )
            report = checkpoint_to_shared_dir(
                build_report(spark.table(f"latest_{layout.view}"))
            )
            rows_out = report.count()
        case "export":
            export = export_history(store.readings(), locations.require("export"))
            rows_out, folder = export.rows, export.folder
        case _:
            result = ingest(
                store,
                read_parquet(
                    spark, locations.require("responses"), "weather_responses"
                ),
            )
            rows_out = result.readings.rows
            rows_rejected = result.rejects.rows
            rows_skipped = result.skipped
    return RunResult(
        flags.mode,
        rows_out,
        rows_rejected,
        store.readings().count(),
        rows_skipped,
        report,
        folder,
    )
