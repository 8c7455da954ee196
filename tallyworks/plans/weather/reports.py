"""Reports on weather readings.

Cities are keyed by exact name, regardless of country. A city's *latest* reading has two definitions, which differ after
a backfill: the newest by fetch time (``ORDER_BY_TIME``) and the last ingested (``ORDER_BY_ARRIVAL``). Reports that take
``current`` expect one reading per city, from :func:`get_latest_readings` or the latest-per-city view, so thresholds are
never applied to older readings.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import hour_start, hours_between, in_utc, instant
from tallyworks.functions.rounding import rounded_mean, size_label
from tallyworks.functions.values import is_finite
from tallyworks.operators.ranking import first_per_key, rank_rows
from tallyworks.operators.totals import mean, total_columns
from tallyworks.plans.weather.layouts import ORDER_BY_ARRIVAL, ORDER_BY_TIME

# Thresholds above which a reading counts as warm (Celsius), humid (percent) or windy (metres per second).
WARM_THRESHOLD = 25
HUMIDITY_THRESHOLD = 80
WIND_THRESHOLD = 10

CONDITION_COLUMNS = (
    "city",
    "country",
    "temperature",
    "humidity",
    "description",
    "wind_speed",
    "fetched_at",
)


def get_latest_readings(
    readings: DataFrame, recency: Sequence[str] = ORDER_BY_TIME
) -> DataFrame:
    """Return the latest reading for each city, with all columns."""
    return first_per_key(readings, ["city"], [F.desc(column) for column in recency])


def create_latest_view(
    spark: SparkSession,
    table: str,
    view_name: str,
    recency: Sequence[str] = ORDER_BY_TIME,
) -> DataFrame:
    """Create or replace a temporary view equivalent to :func:`get_latest_readings` on ``table``.

    The view is stored as SQL and resolves the table on each query, so it includes readings appended later.
    """
    order_by = ", ".join(f"{column} DESC" for column in recency)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {view_name} AS
            SELECT * EXCEPT (place)
            FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY {order_by}) AS place FROM {table})
            WHERE place = 1""")
    return spark.table(view_name)


def get_history(readings: DataFrame) -> DataFrame:
    """Return all readings, newest first."""
    return readings.orderBy(*map(F.desc, ORDER_BY_TIME))


def conditions_by_warmth(current: DataFrame) -> DataFrame:
    """Return current conditions by descending temperature. Nulls sort first because those cities need attention."""
    return current.select(*CONDITION_COLUMNS).orderBy(
        F.desc_nulls_first("temperature"), "city"
    )


def conditions_by_city(current: DataFrame) -> DataFrame:
    return current.select(*CONDITION_COLUMNS).orderBy("city")


def get_hottest_city(current: DataFrame) -> DataFrame:
    warmest_first = current.orderBy(F.desc_nulls_last("temperature"), "city")
    return warmest_first.select("city", "country", "temperature", "description").limit(
        1
    )


def get_temperature_extremes(current: DataFrame) -> DataFrame:
    """Return the ``Hottest`` and ``Coldest`` cities, ignoring those with a null current temperature."""
    non_null_readings = current.filter(F.col("temperature").isNotNull())

    def select_extreme(label: str, order_by: Column) -> DataFrame:
        top_row = non_null_readings.orderBy(order_by, "city").limit(1)
        return top_row.select(
            F.lit(label).alias("extreme"), "city", "temperature", "description"
        )

    return select_extreme("Hottest", F.desc("temperature")).unionByName(
        select_extreme("Coldest", F.asc("temperature"))
    )


def warm_cities(current: DataFrame, threshold: float = WARM_THRESHOLD) -> DataFrame:
    return _filter_above_threshold(current, "temperature", threshold).select(
        "city", "temperature", "description"
    )


def get_humidity_alerts(
    current: DataFrame, threshold: float = HUMIDITY_THRESHOLD
) -> DataFrame:
    return _filter_above_threshold(current, "humidity", threshold).select(
        "city", "humidity", "temperature", "description", "fetched_at"
    )


def get_wind_alerts(current: DataFrame, threshold: float = WIND_THRESHOLD) -> DataFrame:
    return _filter_above_threshold(current, "wind_speed", threshold).select(
        "city", "wind_speed", "wind_deg", "description", "fetched_at"
    )


def rank_by_wind_speed(current: DataFrame) -> DataFrame:
    wind_readings = current.select("city", "wind_speed", "wind_deg", "description")
    return rank_rows(wind_readings, [F.desc_nulls_last("wind_speed"), "city"])


def compute_city_stats(readings: DataFrame) -> DataFrame:
    """Compute the mean, min and max temperature and the reading count per city and country, warmest first."""
    stats = readings.groupBy("city", "country").agg(
        rounded_mean(widened_temperature(), 1).alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count("*").alias("total_readings"),
    )
    return stats.orderBy(F.desc_nulls_first("avg_temp"), "city", "country")


def compute_legacy_city_stats(legacy_readings: DataFrame) -> DataFrame:
    """Like :func:`compute_city_stats` for unrounded data: round mean, min and max to one decimal; sort nulls last."""
    finite_temp = F.when(is_finite(F.col("temperature")), F.col("temperature"))
    totals = legacy_readings.groupBy("city", "country").agg(
        *total_columns(finite_temp), F.count("*").alias("total_readings")
    )
    stat_columns = [
        mean(1).alias("avg_temp"),
        F.round("low", 1).alias("min_temp"),
        F.round("high", 1).alias("max_temp"),
    ]
    stats = totals.select("city", "country", *stat_columns, "total_readings")
    return stats.orderBy(F.desc_nulls_last("avg_temp"), "city", "country")


def compute_fetch_periods(readings: DataFrame) -> DataFrame:
    """Compute each city's fetch count and first and last fetch times. String timestamps compare lexicographically."""
    periods = readings.groupBy("city").agg(
        F.count("*").alias("total_fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return periods.orderBy("city")


def compute_coverage(readings: DataFrame) -> DataFrame:
    """Extend :func:`compute_fetch_periods` with the duration of each period in hours."""
    return compute_fetch_periods(readings).withColumn(
        "hours_covered", hours_between(F.col("first_fetch"), F.col("last_fetch"))
    )


def get_city_trend(readings: DataFrame, city: str) -> DataFrame:
    """Return all readings for one city, oldest first."""
    oldest_first = readings.filter(F.col("city") == city).orderBy(*ORDER_BY_TIME)
    return oldest_first.select("fetched_at", "temperature", "humidity", "description")


def hourly_trend(
    readings: DataFrame, city: str, hours: int = 24, now: datetime | None = None
) -> DataFrame:
    """Compute a city's mean temperature and humidity per UTC hour since ``hours`` ago. Empty hours are omitted."""
    return compute_hourly_trend_with_counts(readings, city, hours, now).drop("readings")


def compute_hourly_trend_with_counts(
    readings: DataFrame, city: str, hours: int = 24, now: datetime | None = None
) -> DataFrame:
    """Like :func:`hourly_trend`, with each hour's row count in a ``readings`` column."""
    is_recent_for_city = (F.col("city") == city) & (
        F.col("fetched_at") >= instant(in_utc(now) - timedelta(hours=hours))
    )
    return (
        readings.filter(is_recent_for_city)
        .groupBy(hour_start(F.col("fetched_at")).alias("hour_start"))
        .agg(
            rounded_mean(widened_temperature(), 2).alias("avg_temp"),
            rounded_mean(F.col("humidity"), 1).alias("avg_humidity"),
            F.count("*").alias("readings"),
        )
        .orderBy("hour_start")
    )


def compute_temperature_change(readings: DataFrame) -> DataFrame:
    """Return each city's first and latest temperatures and their difference, largest increase first."""
    first_temp, latest_temp = first_and_last_temperature()
    changes = readings.groupBy("city").agg(
        first_temp.alias("first_temp"),
        latest_temp.alias("latest_temp"),
        (latest_temp - first_temp).alias("change_c"),
    )
    return changes.orderBy(F.desc_nulls_first("change_c"), "city")


def audit_backfills(readings: DataFrame) -> DataFrame:
    """Return the cities whose last ingested reading is not their newest by fetch time."""

    def build_latest_struct(prefix: str, recency: Sequence[str]) -> Column:
        column_suffixes = {"id": "id", "fetched_at": "at", "temperature": "temp"}
        reading = F.struct(
            *[
                F.col(column).alias(f"{prefix}_{suffix}")
                for column, suffix in column_suffixes.items()
            ]
        )
        return F.max_by(reading, F.struct(*recency)).alias(prefix)

    latest_per_city = readings.groupBy("city").agg(
        build_latest_struct("stored", ORDER_BY_ARRIVAL),
        build_latest_struct("newest", ORDER_BY_TIME),
    )
    return latest_per_city.select("city", "stored.*", "newest.*").filter(
        F.col("stored_id") != F.col("newest_id")
    )


def compute_table_stats(readings: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return a table's row count and data file size under ``paths``, reading only Parquet footers and file listings."""
    partial_stats = readings.agg(
        F.count("*").alias("rows"), F.lit(0).cast("long").alias("length")
    )
    if paths:
        file_sizes = (
            readings.sparkSession.read.format("binaryFile")
            .load(list(paths))
            .select("length")
        )
        partial_stats = partial_stats.unionByName(file_sizes, allowMissingColumns=True)
    size_bytes = F.sum("length")
    return partial_stats.agg(
        F.sum("rows").alias("total_rows"),
        size_bytes.alias("size_bytes"),
        size_label(size_bytes).alias("table_size"),
    )


def widened_temperature() -> Column:
    """Cast temperature to a wider decimal whose sum can span trillions of rows and still fit in a 64-bit integer."""
    return F.col("temperature").cast("decimal(8,2)")


def first_and_last_temperature() -> tuple[Column, Column]:
    """Return aggregate expressions for the temperatures of the oldest and newest readings, without skipping nulls."""
    sort_key = F.struct(*ORDER_BY_TIME)
    return F.min_by("temperature", sort_key), F.max_by("temperature", sort_key)


def _filter_above_threshold(
    current: DataFrame, column: str, threshold: float
) -> DataFrame:
    return current.filter(F.col(column) > threshold).orderBy(F.desc(column), "city")
