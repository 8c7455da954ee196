"""Entry points that run the weather reports and jobs with default parameters on the tables in a data directory.

The data directory is read-only. Jobs that modify a table work on their own copy under the session's shared directory.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import SECONDS_PER_DAY
from tallyworks.operators.joins import join_many_to_one
from tallyworks.plans.weather import job, live, reports
from tallyworks.plans.weather.conditions import CurrentConditionsTable
from tallyworks.plans.weather.ingest import (
    ingest,
    summarize_poll_outcomes,
    get_rejected_responses,
)
from tallyworks.plans.weather.layouts import (
    ORDER_BY_ARRIVAL,
    ORDER_BY_TIME,
    LEGACY_LAYOUT,
    TYPED_LAYOUT,
    ReadingsLayout,
)
from tallyworks.plans.weather.migration import migrate, read_legacy
from tallyworks.plans.weather.store import READINGS, WeatherStore
from tallyworks.plans.weather.upkeep import compact, run_maintenance
from tallyworks.session import new_scratch_path, create_small_dataframe
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.datasets import read_table, table_path

# A fixed reference time and city make these runs reproducible. The underlying functions take both as parameters.
REPORT_TIME = datetime(2025, 2, 15, tzinfo=timezone.utc)
REPORT_CITY = "Nairobi"


def _load_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "weather_readings")


def _load_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "weather_responses")


def _load_latest_readings(
    spark: SparkSession, sf_dir: str, recency: Sequence[str]
) -> DataFrame:
    return reports.get_latest_readings(_load_readings(spark, sf_dir), recency)


def _copy_to_store(
    spark: SparkSession, sf_dir: str, layout: ReadingsLayout = TYPED_LAYOUT
) -> WeatherStore:
    store = WeatherStore(spark, new_scratch_path(spark, layout.view), layout)
    store.load(
        read_table(
            spark,
            sf_dir,
            "weather_legacy" if layout is LEGACY_LAYOUT else "weather_readings",
        )
    )
    return store


def _ingest_and_get_rows(
    spark: SparkSession, sf_dir: str, layout: ReadingsLayout
) -> DataFrame:
    store = _copy_to_store(spark, sf_dir, layout)
    return store.rows_of(ingest(store, _load_responses(spark, sf_dir)).readings).drop(
        "response_id"
    )


def _migrate_and_get_rows(
    spark: SparkSession, sf_dir: str, only_missing: bool
) -> DataFrame:
    store = _copy_to_store(spark, sf_dir)
    result = migrate(
        store, read_legacy(spark, table_path(sf_dir, "weather_legacy")), only_missing
    )
    return store.rows_of(result.readings).drop("response_id")


def weather_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and flatten the raw responses, append them to the readings table, and return the new rows."""
    return _ingest_and_get_rows(spark, sf_dir, TYPED_LAYOUT)


def weather_ingest_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the raw responses to the legacy store, unrounded and with string timestamps, and return the new rows."""
    return _ingest_and_get_rows(spark, sf_dir, LEGACY_LAYOUT)


def weather_poll_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count successes and failures by type for each requested city."""
    return summarize_poll_outcomes(_load_responses(spark, sf_dir))


def weather_migrate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the legacy store into the typed readings table and return the new rows."""
    return _migrate_and_get_rows(spark, sf_dir, only_missing=False)


def weather_migrate_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate only the legacy readings missing from the typed table and return the new rows."""
    return _migrate_and_get_rows(spark, sf_dir, only_missing=True)


def weather_retention_30d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge readings older than 30 days and return the retained rows."""
    store = _copy_to_store(spark, sf_dir)
    store.purge(30, REPORT_TIME)
    return store.readings()


def weather_retention_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge legacy readings older than 7 days, comparing timestamps as strings, and return the retained rows."""
    store = _copy_to_store(spark, sf_dir, LEGACY_LAYOUT)
    store.purge(7, REPORT_TIME)
    return store.readings()


def weather_scheduled_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one maintenance cycle and return each city's row counts before and after."""
    return run_maintenance(
        _copy_to_store(spark, sf_dir), _load_responses(spark, sf_dir), 30, REPORT_TIME
    )


def weather_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current conditions table, upsert the raw responses, and return each city's row and merge action."""
    conditions = CurrentConditionsTable(spark, new_scratch_path(spark, "conditions"))
    conditions.rebuild(_load_readings(spark, sf_dir))
    conditions.merge(_load_responses(spark, sf_dir))
    return conditions.read()


def weather_store_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw responses, publish the main reports from the updated store, and return the overview."""
    store = _copy_to_store(spark, sf_dir)
    ingest(store, _load_responses(spark, sf_dir))
    options = live.ReportOptions(REPORT_CITY, now=REPORT_TIME)
    return live.publish_reports(
        store, options, new_scratch_path(spark, "reports")
    ).read("overview")


def weather_store_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the readings in three-hour time-of-day buckets, compact them, and return them with daily file counts."""
    readings = _load_readings(spark, sf_dir)
    store = WeatherStore(spark, new_scratch_path(spark, "weather"), views=False)
    time_bucket = F.floor(
        F.pmod(F.unix_seconds("fetched_at"), F.lit(SECONDS_PER_DAY)) / (3 * 3600)
    )
    store.load(*[readings.filter(time_bucket == bucket_id) for bucket_id in range(8)])
    stats_before = store.file_stats(READINGS)
    compact(store)
    daily_stats = [
        (date.fromisoformat(day), *stats_before[day], file_count)
        for day, (file_count, _) in store.file_stats(READINGS).items()
    ]
    daily_stats = create_small_dataframe(
        spark,
        daily_stats,
        "fetch_day date, files_before long, bytes_before long, files_after long",
    )
    readings_with_day = store.readings().withColumn(
        "fetch_day", F.expr(TYPED_LAYOUT.day)
    )
    return join_many_to_one(readings_with_day, daily_stats, ["fetch_day"]).select(
        *TYPED_LAYOUT.schema.names, *daily_stats.columns
    )


def weather_entry_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weather job once in each of its four modes against a new store and return a summary of each run."""
    locations = job.Locations(
        store=new_scratch_path(spark, "weather"),
        legacy=table_path(sf_dir, "weather_legacy"),
        responses=table_path(sf_dir, "weather_responses"),
        export=new_scratch_path(spark, "export"),
    )
    flags_per_run = [
        job.Flags(migrate=True, query=True, export=True),
        job.Flags(),
        job.Flags(query=True, export=True),
        job.Flags(export=True),
    ]
    runs = [job.run(spark, locations, flags) for flags in flags_per_run]
    rows = [
        (run_no, run.mode, run.rows_out, run.rows_rejected, run.table_rows)
        for run_no, run in enumerate(runs, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "run_no int, mode string, rows_out long, rows_rejected long, table_rows long",
    )


def weather_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all readings, newest first."""
    return reports.get_history(_load_readings(spark, sf_dir))


def weather_latest_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the ``latest_weather`` view and return each city's current conditions from it, warmest first."""
    escaped_path = table_path(sf_dir, "weather_readings").replace("`", "``")
    return reports.conditions_by_warmth(
        reports.create_latest_view(spark, f"parquet.`{escaped_path}`", "latest_weather")
    )


def weather_latest_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last ingested reading for each city in the legacy store."""
    return reports.conditions_by_city(
        reports.get_latest_readings(
            read_table(spark, sf_dir, "weather_legacy"), ORDER_BY_ARRIVAL
        )
    )


def weather_hottest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the city whose last ingested reading has the highest temperature."""
    return reports.get_hottest_city(
        _load_latest_readings(spark, sf_dir, ORDER_BY_ARRIVAL)
    )


def weather_warm_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities whose last ingested reading is above 25 degrees Celsius."""
    return reports.warm_cities(_load_latest_readings(spark, sf_dir, ORDER_BY_ARRIVAL))


def weather_wind_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all cities by the wind speed of their last ingested reading."""
    return reports.rank_by_wind_speed(
        _load_latest_readings(spark, sf_dir, ORDER_BY_ARRIVAL)
    )


def weather_humidity_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities whose newest reading has humidity above 80 percent."""
    return reports.get_humidity_alerts(
        _load_latest_readings(spark, sf_dir, ORDER_BY_TIME)
    )


def weather_legacy_humidity_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities whose last ingested reading in the legacy store has humidity above 80 percent."""
    return reports.get_humidity_alerts(
        reports.get_latest_readings(
            read_table(spark, sf_dir, "weather_legacy"), ORDER_BY_ARRIVAL
        )
    )


def weather_wind_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities whose newest reading has a wind speed above 10 metres per second."""
    return reports.get_wind_alerts(_load_latest_readings(spark, sf_dir, ORDER_BY_TIME))


def weather_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hottest and coldest cities based on their newest readings."""
    return reports.get_temperature_extremes(
        _load_latest_readings(spark, sf_dir, ORDER_BY_TIME)
    )


def weather_city_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's mean, min and max temperature over its full history."""
    return reports.compute_city_stats(_load_readings(spark, sf_dir))


def weather_legacy_city_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's mean, min and max temperature in the legacy store, rounded to one decimal place."""
    return reports.compute_legacy_city_stats(
        read_table(spark, sf_dir, "weather_legacy")
    )


def weather_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fetch count and time range covered for each city."""
    return reports.compute_coverage(_load_readings(spark, sf_dir))


def weather_legacy_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fetch count and the min and max timestamp strings for each city in the legacy store."""
    return reports.compute_fetch_periods(read_table(spark, sf_dir, "weather_legacy"))


def weather_city_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full temperature and humidity history for one city."""
    return reports.get_city_trend(_load_readings(spark, sf_dir), REPORT_CITY)


def weather_hourly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly mean temperature and humidity for one city over the last 24 hours."""
    return reports.hourly_trend(
        _load_readings(spark, sf_dir), REPORT_CITY, 24, REPORT_TIME
    )


def weather_temp_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the temperature change between each city's oldest and newest readings."""
    return reports.compute_temperature_change(_load_readings(spark, sf_dir))


def weather_backfill_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities whose last ingested reading differs from their newest because of a backfill."""
    return reports.audit_backfills(_load_readings(spark, sf_dir))


def weather_table_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and storage size of the readings table."""
    return reports.compute_table_stats(
        _load_readings(spark, sf_dir), [table_path(sf_dir, "weather_readings")]
    )
