"""Tests for streaming jobs across micro-batches and restarts. Each ``deliver`` call starts a new job."""

from collections import Counter
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.weather.store import REJECTS, WeatherStore
from tallyworks.session import create_small_dataframe
from tallyworks.sources.datasets import build_schema
from tallyworks.sources.store import Store
from tallyworks.streaming import queries, sql, weather
from tallyworks.streaming.changes import KeyedTable
from tallyworks.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    StreamJob,
    read_stream,
    replay,
)
from tests.comparing import assert_matches_sql, assert_rows, rows_of, run_sql
from tests.examples import (
    timestamp_at,
    make_reading,
    readings,
    make_response,
    stop_at_commit,
    table,
)

TWO_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 2}


@pytest.fixture
def deliver(spark, tmp_path, root):
    def run(job_factory, *rows, source="weather_readings"):
        landing_dir = str(tmp_path / "landing")
        if rows:
            table(spark, source, rows).coalesce(1).write.mode("append").parquet(
                landing_dir
            )
        job = job_factory(read_stream(spark, landing_dir, source), root)
        run.last_progress = job.catch_up(TWO_PARTITIONS_CONF).lastProgress
        return job.read()

    return run


@pytest.mark.parametrize("committed", [False, True])
def test_replayed_response_batch_is_stored_exactly_once(
    spark, root, deliver, committed
):
    WeatherStore(spark, root)
    with stop_at_commit(after=committed):
        deliver(
            weather.ingestion,
            make_response(9),
            make_response(8, http_status=503),
            source="weather_responses",
        )
    stored_df = deliver(
        weather.ingestion, make_response(1, "Brel"), source="weather_responses"
    )
    assert_rows(
        stored_df.select("response_id", "id", "city"), [(9, 1, "Alby"), (1, 2, "Brel")]
    )
    assert WeatherStore(spark, root).read(REJECTS).count() == 1


def test_late_reading_does_not_overwrite_newer_reading(deliver):
    first_batch = [
        make_reading(1, "Alby", 5, 10),
        make_reading(2, "Brel", 5, 10),
        make_reading(3, "Corm", 0),
    ]
    deliver(weather.latest_readings, *first_batch)
    with stop_at_commit():
        deliver(
            weather.latest_readings,
            make_reading(4, "Alby", 4, 20),
            make_reading(5, "Brel", 5, None),
        )
    latest_df = deliver(weather.latest_readings).select("city", "id", "temperature")
    assert_rows(latest_df, [("Alby", 1, 10), ("Brel", 5, None), ("Corm", 3, None)])


def test_alerts_are_raised_and_cleared_by_newer_readings_only(deliver):
    warm_humid_reading = make_reading(1, "Alby", 5, 25.01, humidity=81, wind_speed=10)
    initial_df = deliver(
        weather.active_alerts,
        warm_humid_reading,
        make_reading(2, "Brel", 5, 0),
        make_reading(3, "Corm", 5, 30),
    )
    expected_alerts = [
        ("Alby", "warm", 25.01),
        ("Alby", "humidity", 81.0),
        ("Corm", "warm", 30.0),
    ]
    assert_rows(initial_df.select("city", "alert", "observed"), expected_alerts)
    updated_df = deliver(
        weather.active_alerts,
        make_reading(4, "Alby", 6),
        make_reading(5, "Brel", 4, 40),
        make_reading(6, "Corm", 4, 0),
    )
    assert_rows(updated_df, [("Corm", "warm", 30.0, 3, timestamp_at(5))])


def test_late_reading_can_become_earliest_in_city_summary(deliver):
    deliver(weather.city_summaries, make_reading(1, "Alby", 5, 10.1))
    with stop_at_commit(after=True):
        deliver(weather.city_summaries, make_reading(2, "Alby", 1, 4))
    expected = (
        "Alby",
        2,
        timestamp_at(1),
        timestamp_at(5),
        4,
        Decimal("10.1"),
        7.1,
        Decimal("6.1"),
    )
    assert_rows(deliver(weather.city_summaries), [expected])


def test_late_readings_update_hourly_means_exactly_once(deliver):
    deliver(
        weather.hourly_means,
        make_reading(1, "Alby", 0.5, 1),
        make_reading(2, "Alby", 500, 7, humidity=50),
    )
    with stop_at_commit(after=True):
        deliver(
            weather.hourly_means,
            make_reading(3, "Alby", 0, 1.01),
            make_reading(4, "Alby", 0.2),
        )
    assert_rows(
        deliver(weather.hourly_means),
        [
            ("Alby", timestamp_at(0), 3, 1.01, None),
            ("Alby", timestamp_at(500), 1, 7.0, 50.0),
        ],
    )


def test_hourly_merge_parallelism_grows_with_stored_data(spark, deliver, monkeypatch):
    partition_counts, original_stage = [], Store.stage

    def stage_spy(store, name, rows, **kwargs):
        partition_counts.append(rows.rdd.getNumPartitions())
        return original_stage(store, name, rows, **kwargs)

    monkeypatch.setattr(Store, "stage", stage_spy)
    for first_id in (0, 10):
        daily_readings = [
            make_reading(first_id + day, "Alby", 24 * day, first_id)
            for day in range(10)
        ]
        means_df = deliver(
            partial(weather.hourly_means, task_bytes=200), *daily_readings
        )
    assert partition_counts[1] > partition_counts[0]
    assert_rows(
        means_df, [("Alby", timestamp_at(24 * day), 2, 5.0, None) for day in range(10)]
    )


def test_hourly_window_is_emitted_once_after_two_hour_watermark_delay(deliver):
    assert deliver(
        weather.closed_hours,
        make_reading(1, "Alby", 0.5, 1),
        make_reading(2, "Brel", 2.999),
    ).isEmpty()
    expected = [("Alby", timestamp_at(0), 2, 2.0, None)]
    assert_rows(
        deliver(
            weather.closed_hours,
            make_reading(3, "Alby", 0.999, 3),
            make_reading(4, "Brel", 3),
        ),
        expected,
    )
    assert_rows(
        deliver(weather.closed_hours, make_reading(5, "Alby", 0.1, 90)), expected
    )
    assert deliver.last_progress.stateOperators[0].numRowsTotal == 2


def test_running_job_processes_new_files_with_rocksdb_state_store(
    spark, tmp_path, root
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = weather.latest_readings(
        read_stream(spark, str(landing_dir), "weather_readings"), root
    )
    query = job.start(
        "100 milliseconds", TWO_PARTITIONS_CONF | ROCKSDB_STATE_STORE_CONF
    )
    try:
        for reading_id, hours in enumerate([1, 3, 2]):
            readings(spark, make_reading(reading_id, "Alby", hours)).write.mode(
                "append"
            ).parquet(str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read().select("id"), [(1,)])
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_upsert_writes_only_changed_keys_and_eventually_deletes_old_versions(
    spark, root
):
    schema = build_schema(key="long", value="long")
    keyed_table = KeyedTable(spark, root, schema, "key", compact_every=1)
    keyed_table.upsert(
        create_small_dataframe(spark, [(key, 0) for key in range(50)], schema)
    )
    for change in [(1, 1), (2, None), (1, 2)]:
        assert (
            keyed_table.upsert(
                create_small_dataframe(spark, [change], schema), F.isnotnull("value")
            )
            == 1
        )
    assert_rows(
        keyed_table.read(), [(0, 0), (1, 2), *[(key, 0) for key in range(3, 50)]]
    )
    assert len(list(Path(root, "data").iterdir())) == 4


def test_replay_preserves_order_respects_batch_size_and_prunes_columns(
    spark, tmp_path, root
):
    path, batches = tmp_path / "readings", []
    readings(
        spark, *[make_reading(i, "Alby", i % 5, 1) for i in range(60)]
    ).repartition(2).write.parquet(str(path))
    batch_bytes = sum(file.stat().st_size for file in path.iterdir()) // 5 + 1

    def make_recording_job(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(rows_of(batch_df.select("id", "city")))
        )
        return StreamJob(spark, writer.option("checkpointLocation", root), lambda: None)

    replay(
        spark,
        str(path),
        "weather_readings",
        make_recording_job,
        ["id"],
        batch_bytes=batch_bytes,
    )
    assert len(batches) == 5
    assert [row for batch in batches for row in sorted(batch)] == [
        (i, None) for i in range(60)
    ]


def test_replay_splits_each_batch_into_small_files_processed_together(
    spark, tmp_path, root
):
    path, batches = tmp_path / "readings", []
    readings(spark, *[make_reading(i, "Alby", 0) for i in range(120)]).repartition(
        2
    ).write.parquet(str(path))
    file_bytes = sum(file.stat().st_size for file in path.iterdir()) // 12 + 1

    def make_recording_job(stream_df):
        with_file_name_df = stream_df.select("id", "_metadata.file_name")
        writer = with_file_name_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(rows_of(batch_df))
        )
        return StreamJob(spark, writer.option("checkpointLocation", root), lambda: None)

    replay(
        spark,
        str(path),
        "weather_readings",
        make_recording_job,
        batch_bytes=4 * file_bytes,
        piece_bytes=file_bytes,
    )
    assert [sorted(reading_id for reading_id, _ in batch) for batch in batches] == [
        [*range(start, start + 40)] for start in (0, 40, 80)
    ]
    assert [list(Counter(file for _, file in batch).values()) for batch in batches] == [
        [10] * 4
    ] * 3


def test_replay_does_not_pack_small_files_into_one_partition(
    spark, configure, tmp_path, root
):
    configure({"spark.sql.files.minPartitionNum": 1})
    path, partition_counts = tmp_path / "readings", []
    readings(spark, *[make_reading(i, "Alby", i) for i in range(120)]).repartition(
        2
    ).write.parquet(str(path))
    file_bytes = sum(file.stat().st_size for file in path.iterdir()) // 12 + 1

    def make_recording_job(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
        )
        return StreamJob(spark, writer.option("checkpointLocation", root), lambda: None)

    replay(
        spark,
        str(path),
        "weather_readings",
        make_recording_job,
        ["id"],
        piece_bytes=file_bytes,
    )
    assert partition_counts == [4, 4, 4]


def test_hourly_window_state_partitions_scale_with_batch_size(spark, tmp_path, root):
    path = tmp_path / "readings"
    files_per_batch = spark.sparkContext.defaultParallelism + 1
    readings(spark, *[make_reading(i, "Alby", i, 1) for i in range(120)]).repartition(
        2
    ).write.parquet(str(path))
    file_bytes = (
        sum(file.stat().st_size for file in path.iterdir()) // (3 * files_per_batch) + 1
    )
    job_factory = partial(weather.closed_hours, root=root)
    result_df = replay(
        spark,
        str(path),
        "weather_readings",
        job_factory,
        weather.HOURLY_COLUMNS,
        piece_bytes=file_bytes,
    )
    assert_rows(
        result_df, [("Alby", timestamp_at(hour), 1, 1.0, None) for hour in range(117)]
    )
    assert len(list(Path(root, "progress/state/0").glob("[0-9]*"))) == files_per_batch


def test_streaming_ingest_matches_reference_sql_and_assigns_unique_ids(
    spark, sample_tables
):
    stored_df = queries.stream_weather_ingest(spark, sample_tables)
    assert_matches_sql(stored_df.drop("id"), sample_tables, sql.STREAMED_READINGS)
    assert_rows(
        stored_df.select("id"),
        [(reading_id,) for reading_id in range(1, stored_df.count() + 1)],
    )


def test_closed_hourly_windows_drop_only_late_readings(spark, sample_tables):
    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.stream_weather_hourly_closed(spark, sample_tables))
    }
    reference = {
        row[:2]: row[2:]
        for row in rows_of(run_sql(sample_tables, sql.CLOSED_HOURS_WITH_LATE_COUNTS))
    }
    assert actual.keys() <= reference.keys()
    for city_hour, (count, temperature, humidity, late_count) in reference.items():
        if late_count:
            assert count - late_count <= actual.get(city_hour, [0])[0] <= count
        else:
            assert actual[city_hour] == (count, temperature, humidity)
