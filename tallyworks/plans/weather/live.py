"""Read-only weather reports on a live store, parameterized by city, thresholds and reference time."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.clock import in_utc
from tallyworks.plans.weather import reports
from tallyworks.plans.weather.layouts import ORDER_BY_TIME, TYPED_LAYOUT
from tallyworks.plans.weather.store import WeatherStore
from tallyworks.session import stage_as_parquet
from tallyworks.sources.results import Results, publish


@dataclass(frozen=True)
class ReportOptions:
    """Report parameters: the city for trend reports, alert thresholds, lookback window and reference time."""

    city: str
    warm_above: float = reports.WARM_THRESHOLD
    humid_above: float = reports.HUMIDITY_THRESHOLD
    windy_above: float = reports.WIND_THRESHOLD
    hours: int = 24
    now: datetime = field(default_factory=in_utc)


def hourly_trend(store: WeatherStore, options: ReportOptions) -> DataFrame:
    """Return the city's hourly averages over the lookback window. Earlier date partitions are pruned."""
    recent_df = store.readings(first=options.now - timedelta(hours=options.hours))
    return reports.compute_hourly_trend_with_counts(
        recent_df, options.city, options.hours, options.now
    )


def overview(store: WeatherStore, options: ReportOptions) -> DataFrame:
    """Build a combined report labeled by ``section``: the selected city's ``hourly`` averages, each city's ``current``
    reading, any ``humidity_alert`` or ``wind_alert`` on that reading, and the ``hottest`` and ``coldest`` cities.

    ``n`` is the reading count per hour or city, and ``change_c`` is the temperature change since the city's first reading.
    """
    first_temp, last_temp = reports.first_and_last_temperature()
    humidity = F.col("humidity").cast("double").alias("humidity")
    reading_struct = F.struct(
        F.col("fetched_at").alias("moment"),
        "temperature",
        humidity,
        "wind_speed",
        "description",
    )
    cities = store.readings().groupBy("city")
    cities = cities.agg(
        F.count("*").alias("n"),
        F.max_by(reading_struct, F.struct(*ORDER_BY_TIME)).alias("newest"),
        (last_temp - first_temp).alias("change_c"),
    )
    cities = stage_as_parquet(
        cities.select("city", "n", "newest.*", "change_c"), "cities"
    )

    def get_top_city(section: str, order_by: Column) -> DataFrame:
        return (
            cities.dropna(subset="temperature")
            .orderBy(order_by, "city")
            .limit(1)
            .withColumn("section", F.lit(section))
        )

    sections = F.array(
        F.lit("current"),
        F.when(F.col("humidity") > options.humid_above, "humidity_alert"),
        F.when(F.col("wind_speed") > options.windy_above, "wind_alert"),
    )
    hourly_df = hourly_trend(store, options).select(
        F.lit("hourly").alias("section"),
        F.lit(options.city).alias("city"),
        F.col("hour_start").alias("moment"),
        F.col("readings").alias("n"),
        F.col("avg_temp").cast(TYPED_LAYOUT.measure_type).alias("temperature"),
        F.col("avg_humidity").alias("humidity"),
    )
    return (
        hourly_df.unionByName(
            cities.withColumn("section", F.explode(F.array_compact(sections))),
            allowMissingColumns=True,
        )
        .unionByName(get_top_city("hottest", F.desc("temperature")))
        .unionByName(get_top_city("coldest", F.asc("temperature")))
    )


def _get_current_conditions(store: WeatherStore) -> DataFrame:
    return reports.get_latest_readings(store.readings())


REPORTS: dict[str, Callable[[WeatherStore, ReportOptions], DataFrame]] = {
    "overview": overview,
    "hourly_trend": hourly_trend,
    "city_trend": lambda store, options: reports.get_city_trend(
        store.readings(), options.city
    ),
    "city_stats": lambda store, _: reports.compute_city_stats(store.readings()),
    "coverage": lambda store, _: reports.compute_coverage(store.readings()),
    "temperature_change": lambda store, _: reports.compute_temperature_change(
        store.readings()
    ),
    "extremes": lambda store, _: reports.get_temperature_extremes(
        _get_current_conditions(store)
    ),
    "wind_ranking": lambda store, _: reports.rank_by_wind_speed(
        _get_current_conditions(store)
    ),
    "warm_cities": lambda store, options: reports.warm_cities(
        _get_current_conditions(store), options.warm_above
    ),
    "humidity_alert": lambda store, options: reports.get_humidity_alerts(
        _get_current_conditions(store), options.humid_above
    ),
    "wind_alert": lambda store, options: reports.get_wind_alerts(
        _get_current_conditions(store), options.windy_above
    ),
}

MAIN_REPORTS = ("overview", "city_trend", "city_stats", "coverage")


def publish_reports(
    store: WeatherStore,
    options: ReportOptions,
    output_path: str,
    report_names: tuple[str, ...] = MAIN_REPORTS,
) -> Results:
    """Publish the selected :data:`REPORTS` together, all computed from the same snapshot of the store."""
    return publish(
        output_path, {name: REPORTS[name](store, options) for name in report_names}
    )
