"""Backfill entry points: each replays an input table through a streaming job and returns the output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import new_scratch_path
from tallyworks.sources.datasets import table_path
from tallyworks.streaming import weather
from tallyworks.streaming.runner import StreamJob, replay

_READINGS_TABLE = "weather_readings"


def _backfill(
    spark: SparkSession,
    sf_dir: str,
    table: str,
    job: Callable[..., StreamJob],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    root = new_scratch_path(spark, job.__name__)
    return replay(
        spark,
        table_path(sf_dir, table),
        table,
        lambda stream_df: job(stream_df, root),
        columns,
    )


def stream_weather_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten incoming responses into a new readings table with exactly-once semantics."""
    return _backfill(spark, sf_dir, "weather_responses", weather.ingestion)


def stream_weather_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest reading for each city."""
    return _backfill(spark, sf_dir, _READINGS_TABLE, weather.latest_readings)


def stream_weather_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the active heat, humidity and wind alerts."""
    return _backfill(
        spark, sf_dir, _READINGS_TABLE, weather.active_alerts, weather.ALERT_COLUMNS
    )


def stream_weather_city_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each city's coverage, temperature statistics and change since its first reading."""
    return _backfill(
        spark, sf_dir, _READINGS_TABLE, weather.city_summaries, weather.SUMMARY_COLUMNS
    )


def stream_weather_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly means for each city, updating past windows when late readings arrive."""
    return _backfill(
        spark, sf_dir, _READINGS_TABLE, weather.hourly_means, weather.HOURLY_COLUMNS
    )


def stream_weather_hourly_closed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit finalized hourly means for each city, using a two-hour watermark for late readings."""
    return _backfill(
        spark, sf_dir, _READINGS_TABLE, weather.closed_hours, weather.HOURLY_COLUMNS
    )
