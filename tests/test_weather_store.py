"""Tests for jobs that modify stored readings, including recovery from interrupted runs."""

import math
from decimal import Decimal
from pathlib import Path

import pytest

from tallyworks.errors import InvalidInputError
from tallyworks.functions.clock import in_utc
from tallyworks.plans.weather import live, queries
from tallyworks.plans.weather.conditions import CurrentConditionsTable
from tallyworks.plans.weather.ingest import ingest
from tallyworks.plans.weather.layouts import LEGACY_LAYOUT
from tallyworks.plans.weather.migration import migrate, read_legacy
from tallyworks.plans.weather.store import (
    MIGRATION_REJECTS,
    READINGS,
    REJECTS,
    WeatherStore,
)
from tallyworks.plans.weather.upkeep import compact, run_maintenance
from tests.comparing import assert_matches_sql, assert_rows
from tests.examples import (
    timestamp_at,
    make_reading,
    readings,
    make_response,
    make_responses_df,
    stop_at_commit,
    table,
)


def legacy(spark, *rows):
    columns = ("id", "city", "fetched_at", "temperature")
    return table(spark, "weather_legacy", [dict(zip(columns, row)) for row in rows])


def assert_stored(store, expected):
    assert_rows(store.readings().select("id", "city"), expected)


@pytest.fixture
def store(spark, root) -> WeatherStore:
    store = WeatherStore(spark, root)
    store.load(readings(spark, make_reading(10, "Alby", 0, 5)))
    return store


def test_ingestion_resumes_after_interruption_without_duplicates(spark, root, store):
    responses = [
        make_response(7, "Brel"),
        make_response(3, "Alby", hours=1),
        make_response(8, http_status=500),
    ]
    with stop_at_commit():
        ingest(store, make_responses_df(spark, *responses))
    store = WeatherStore(spark, root)
    assert_stored(store, [(10, "Alby")])

    runs = [ingest(store, make_responses_df(spark, *responses)) for _ in range(2)]
    assert [(run.readings.rows, run.rejects.rows, run.skipped) for run in runs] == [
        (2, 1, 0),
        (0, 0, 3),
    ]
    ingest(store, make_responses_df(spark, *responses, make_response(9, "Brel")))
    assert_stored(store, [(10, "Alby"), (11, "Alby"), (12, "Brel"), (13, "Brel")])
    assert_rows(
        store.read(REJECTS).select("response_id", "reason", "body"),
        [(8, "http", responses[2]["body"])],
    )
    assert_rows(
        spark.sql("SELECT city, id FROM latest_weather"), [("Alby", 11), ("Brel", 13)]
    )


def test_rejects_readings_with_null_city_or_preassigned_ids(spark, store):
    with pytest.raises(InvalidInputError, match="1 readings lack"):
        store.stage_readings(readings(spark, make_reading(1, None, 0)), order="id")
    with pytest.raises(InvalidInputError, match="given out ids"):
        store.load(readings(spark, make_reading(10, "Brel", 0)))


def test_purge_retains_rows_at_cutoff_and_never_reuses_ids(spark, root):
    store = WeatherStore(spark, root)
    hours_by_id = {1: 12, 2: 30, 3: 2000, 4: 12 - 1e-6 / 3600, 99: -50}
    store.load(
        readings(
            spark,
            *[make_reading(id, "Alby", hours) for id, hours in hours_by_id.items()]
        )
    )
    retained_partition_dirs = store.manifest.folders(READINGS, ["2025-03-02"])
    with stop_at_commit():
        store.purge(2, now=timestamp_at(60))
    assert WeatherStore(spark, root).readings().count() == 5

    store = WeatherStore(spark, root)
    assert [
        store.purge(2, now=timestamp_at(60)),
        store.purge(2, now=timestamp_at(60)),
    ] == [2, 0]
    assert store.manifest.folders(READINGS, ["2025-03-02"]) == retained_partition_dirs
    store = WeatherStore(spark, root)
    ingest(store, make_responses_df(spark, make_response(1, "Brel", 40)))
    assert_stored(store, [(1, "Alby"), (2, "Alby"), (3, "Alby"), (100, "Brel")])
    assert_rows(store.readings(timestamp_at(30), timestamp_at(39)).select("id"), [(2,)])


def test_purge_deletes_expired_files_written_in_same_run(root, store):
    assert list(Path(root).rglob("*.parquet"))
    store.purge(0, now=timestamp_at(1))
    assert not list(Path(root).rglob("*.parquet"))


def test_missing_fetched_at_defaults_to_current_time(spark, store):
    start_time = in_utc()
    store.commit(
        store.stage_readings(
            readings(spark, make_reading(1, "Brel", 0)).drop("fetched_at"), order="id"
        )
    )
    assert_rows(
        store.readings(start_time, in_utc()).select("id", "city"), [(11, "Brel")]
    )


def test_legacy_purge_compares_timestamps_as_strings(spark, root):
    purged = [
        "",
        " 2025-03-05",
        "07/04/2025",
        "2025-02-30 00:00:00",
        "2025-03-01 11:59:59",
        "2025-03-01 12",
    ]
    retained = [
        "2025-03-01 12:00:00",
        "2025-03-01T00",
        "2025-04-31 00:00:00",
        "23/01/2020",
        "unknown",
    ]
    store = WeatherStore(spark, root, LEGACY_LAYOUT)
    store.load(
        legacy(
            spark, *[(id, "Alby", text) for id, text in enumerate(purged + retained)]
        )
    )
    store.purge(2, now=timestamp_at(60))
    assert_rows(
        spark.table("legacy_weather").select("fetched_at"),
        [(text,) for text in retained],
    )


def test_migration_is_atomic_and_preserves_legacy_id_order(spark, root, store):
    fetched_at = "2025-03-01 00:00:00"
    legacy_df = legacy(
        spark,
        (5, "Brel", fetched_at, 1.005),
        (2, "Alby", fetched_at, None),
        (3, "Corm", fetched_at, 999.995),
        (4, "Corm", fetched_at, math.nan),
        (6, "Corm", "2025-02-30 00:00:00", 1.0),
    )
    with stop_at_commit():
        migrate(store, legacy_df)
    store = WeatherStore(spark, root)
    assert_stored(store, [(10, "Alby")])

    migrated_df = store.rows_of(migrate(store, legacy_df).readings).select(
        "id", "city", "temperature", "fetched_at"
    )
    assert_rows(
        migrated_df,
        [
            (11, "Alby", None, timestamp_at(0)),
            (12, "Brel", Decimal("1.01"), timestamp_at(0)),
        ],
    )
    assert_rows(
        store.read(MIGRATION_REJECTS).select("id", "reason"),
        [
            (3, "temperature is out of range"),
            (4, "temperature is out of range"),
            (6, "fetched_at is not a time"),
        ],
    )


def test_migration_with_only_missing_is_idempotent(spark, store, any_size):
    fetched_at = "2025-03-01 00:00:00"
    legacy_df = legacy(
        spark,
        (1, "Alby", fetched_at, 9.0),
        (2, "alby", fetched_at),
        (3, "alby", fetched_at),
        (4, "Alby", ""),
    )
    runs = [migrate(store, legacy_df, only_missing=True) for _ in range(2)]
    assert [(run.readings.rows, run.skipped, run.rejects.rows) for run in runs] == [
        (2, 1, 1),
        (0, 3, 1),
    ]
    assert_stored(store, [(10, "Alby"), (11, "alby"), (12, "alby")])
    assert store.read(MIGRATION_REJECTS).count() == 1


def test_migration_quarantines_rejects_per_source(spark, store):
    migrate(store, legacy(spark, (1, "Alby", "")), source="first")
    second_run = migrate(store, legacy(spark, (2, "Brel", "")), source="second")
    assert (second_run.rejects.rows, second_run.skipped) == (1, 0)
    assert_rows(
        store.read(MIGRATION_REJECTS).select("id", "source"),
        [(1, "first"), (2, "second")],
    )


def test_migration_reads_legacy_store_and_treats_missing_store_as_empty(
    spark, tmp_path, store
):
    legacy_root = str(tmp_path / "old")
    assert migrate(store, read_legacy(spark, legacy_root)).readings.rows == 0
    ingest(
        WeatherStore(spark, legacy_root, LEGACY_LAYOUT),
        make_responses_df(spark, make_response(1, "Brel")),
    )
    migrate(store, read_legacy(spark, legacy_root))
    assert_stored(store, [(10, "Alby"), (11, "Brel")])


@pytest.mark.parametrize("commits_done", [1, 2])
def test_maintenance_recovers_from_interruption_after_any_commit(
    spark, root, store, commits_done
):
    responses_df = make_responses_df(
        spark, make_response(1, "Brel", hours=1), make_response(2, "Corm", hours=100)
    )
    with stop_at_commit(commits_done, after=True):
        run_maintenance(store, responses_df, keep_days=1, now=timestamp_at(110))
    run_maintenance(
        WeatherStore(spark, root), responses_df, keep_days=1, now=timestamp_at(110)
    )
    assert_rows(spark.sql("SELECT id, city FROM latest_weather"), [(12, "Corm")])
    assert_stored(WeatherStore(spark, root), [(12, "Corm")])


@pytest.mark.parametrize("buckets", [1, 4])
def test_current_conditions_upsert_ignores_stale_responses(spark, root, buckets):
    conditions = CurrentConditionsTable(spark, root, buckets)
    conditions.rebuild(
        readings(
            spark,
            *[
                make_reading(id, city, 5, 1, humidity=50)
                for id, city in enumerate("ABCD")
            ]
        )
    )
    responses_df = make_responses_df(
        spark,
        make_response(1, "A", 5, 2),
        make_response(2, "A", 5, 3),
        make_response(3, "B", 4, 9),
        make_response(4, "C", 6, 9, http_status=500),
        make_response(5, "E", 0, 4),
    )
    with stop_at_commit():
        conditions.merge(responses_df)
    conditions = CurrentConditionsTable(spark, root, buckets)
    assert conditions.read().count() == 4

    for new_city_action in ("inserted", "updated"):
        conditions.merge(responses_df)
        expected = [
            ("A", "updated", 3, None),
            *[(city, "kept", 1, 50) for city in "BCD"],
            ("E", new_city_action, 4, None),
        ]
        assert_rows(
            conditions.read().select("city", "action", "temperature", "humidity"),
            expected,
        )


def test_live_hourly_trend_prunes_date_partitions(spark, root):
    store = WeatherStore(spark, root)
    store.load(
        readings(
            spark, *[make_reading(day, "Alby", 24 * day + 1, day) for day in range(5)]
        )
    )
    trend_df = live.hourly_trend(
        store, live.ReportOptions("Alby", now=timestamp_at(97))
    )
    assert_rows(
        trend_df, [(timestamp_at(73), 3.0, None, 1), (timestamp_at(97), 4.0, None, 1)]
    )
    assert len(trend_df.inputFiles()) == 2


def test_id_sequence_continues_after_multi_batch_load_and_interrupted_compaction(
    spark, root
):
    store = WeatherStore(spark, root)
    store.load(
        readings(spark, make_reading(9, "Alby", 0)),
        readings(spark, make_reading(2, "Brel", 1)),
    )
    with stop_at_commit():
        compact(store)
    store = WeatherStore(spark, root)
    compact(store)
    assert len(store.readings().inputFiles()) == 1
    ingest(store, make_responses_df(spark, make_response(1, "Brel", 2)))
    assert_stored(store, [(9, "Alby"), (2, "Brel"), (10, "Brel")])


def test_compaction_writes_one_file_per_small_partition_and_preserves_readings(
    spark, sample_tables
):
    compacted_df = queries.weather_store_compaction(spark, sample_tables)
    expected_sql = "SELECT *, CAST(fetched_at AS DATE) AS fetch_day, 1::BIGINT AS files_after FROM weather_readings"
    assert_matches_sql(
        compacted_df.drop("files_before", "bytes_before"), sample_tables, expected_sql
    )
    assert not compacted_df.filter("files_before >= 8").isEmpty()
