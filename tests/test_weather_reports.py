import os
from decimal import Decimal

import pytest

from tallyworks.plans.weather import queries, reports
from tallyworks.plans.weather.layouts import ORDER_BY_ARRIVAL
from tallyworks.sources.datasets import table_path
from tests.comparing import assert_rows, rows_of
from tests.examples import timestamp_at, make_reading, readings


@pytest.fixture
def history(spark):
    return readings(
        spark,
        make_reading(1, "Backfilled", 5, 10),
        make_reading(2, "Backfilled", 1, 30),
        make_reading(3, "Tied", 2, 1.1, country="XA"),
        make_reading(4, "Tied", 2, 1.2, country="XB"),
        make_reading(5, "Calmed", 1, 40, humidity=99, wind_speed=20),
        make_reading(6, "Calmed", 2, 25, humidity=80, wind_speed=10),
        make_reading(7, "Silent", 1, 50),
        make_reading(8, "Silent", 2, None, humidity=81, wind_speed=10.01),
    )


def collect_cities(df) -> list[str]:
    return [city for (city,) in rows_of(df.select("city"))]


def test_latest_by_time_and_by_arrival_differ_after_backfill(history):
    assert_rows(
        reports.get_latest_readings(history).select("id"), [(1,), (4,), (6,), (8,)]
    )
    assert_rows(
        reports.get_latest_readings(history, ORDER_BY_ARRIVAL).select("id"),
        [(2,), (4,), (6,), (8,)],
    )
    assert_rows(
        reports.audit_backfills(history),
        [("Backfilled", 2, timestamp_at(1), 30, 1, timestamp_at(5), 10)],
    )


def test_thresholds_are_exclusive_and_apply_only_to_latest_reading(history):
    latest_df = reports.get_latest_readings(history)
    assert collect_cities(reports.warm_cities(latest_df)) == []
    assert (
        collect_cities(reports.get_humidity_alerts(latest_df))
        == collect_cities(reports.get_wind_alerts(latest_df))
        == ["Silent"]
    )


def test_null_temperature_sorts_first_but_is_excluded_from_extremes(history):
    latest_df = reports.get_latest_readings(history)
    assert collect_cities(reports.conditions_by_warmth(latest_df)) == [
        "Silent",
        "Calmed",
        "Backfilled",
        "Tied",
    ]
    assert collect_cities(reports.get_hottest_city(latest_df)) == ["Calmed"]
    assert_rows(
        reports.get_temperature_extremes(latest_df).select("extreme", "city"),
        [("Hottest", "Calmed"), ("Coldest", "Tied")],
    )


def test_temperature_extremes_break_ties_by_city_name_ascending(spark):
    tied_df = readings(spark, make_reading(1, "b", 0, 3), make_reading(2, "B", 0, 3))
    assert collect_cities(reports.get_temperature_extremes(tied_df)) == ["B", "B"]
    assert reports.get_temperature_extremes(readings(spark)).isEmpty()


def test_wind_ranking_sorts_null_speeds_last(history):
    ranking_df = reports.rank_by_wind_speed(
        reports.get_latest_readings(history)
    ).select("place", "city")
    assert_rows(
        ranking_df,
        enumerate(["Silent", "Calmed", "Backfilled", "Tied"], start=1),
        ordered=True,
    )


def test_temperature_change_does_not_skip_nulls(history):
    expected = [
        ("Silent", None),
        ("Tied", Decimal("0.1")),
        ("Calmed", -15),
        ("Backfilled", -20),
    ]
    assert_rows(
        reports.compute_temperature_change(history).select("city", "change_c"),
        expected,
        ordered=True,
    )


def test_hourly_trend_has_inclusive_lower_bound_and_no_upper_bound(spark):
    temperatures = {-0.001: 50, 0: -1.0, 0.99: -1.01, 30: None}
    readings_df = readings(
        spark,
        *[
            make_reading(1, "Alby", hours, value)
            for hours, value in temperatures.items()
        ]
    )
    expected = [(timestamp_at(0), -1.01, None), (timestamp_at(30), None, None)]
    assert_rows(
        reports.hourly_trend(readings_df, "Alby", now=timestamp_at(24)),
        expected,
        ordered=True,
    )


def test_latest_view_reflects_appended_readings(spark, root):
    path = table_path(root, "weather_readings")
    readings(spark, make_reading(1, "Alby", 0)).write.parquet(path)
    queries.weather_latest_by_time(spark, root)
    readings(spark, make_reading(2, "Alby", 1)).write.mode("append").parquet(path)
    assert_rows(spark.sql("SELECT id FROM latest_weather"), [(2,)])


def test_table_stats_include_empty_data_files(spark, root, history):
    path = table_path(root, "weather_readings")
    for batch_df, expected_count in [(readings(spark), 0), (history.repartition(2), 8)]:
        batch_df.write.mode("append").parquet(path)
        expected_bytes = sum(
            entry.stat().st_size
            for entry in os.scandir(path)
            if entry.name.endswith(".parquet")
        )
        assert_rows(
            queries.weather_table_stats(spark, root).drop("table_size"),
            [(expected_count, expected_bytes)],
        )
