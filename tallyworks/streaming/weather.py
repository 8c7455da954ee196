"""Streaming jobs over weather responses and readings. Each stores one table and its own checkpoint under ``root``.

Apart from :func:`closed_hours`, their results do not depend on arrival order, batch boundaries or restarts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.clock import SECONDS_PER_DAY, hour_start
from tallyworks.functions.rounding import rounded_mean, rounded_ratio
from tallyworks.operators.reshape import as_rows
from tallyworks.plans.weather import reports
from tallyworks.plans.weather.ingest import ingest_batch
from tallyworks.plans.weather.layouts import ORDER_BY_TIME, TYPED_LAYOUT
from tallyworks.plans.weather.store import READINGS, WeatherStore
from tallyworks.plans.weather.upkeep import MAX_EXTRA_FILES, compact
from tallyworks.session import estimate_size_bytes
from tallyworks.sources.datasets import build_schema
from tallyworks.sources.store import Store, Table
from tallyworks.streaming.changes import KeyedTable
from tallyworks.streaming.runner import StreamJob

# Maps each alert to the measure it monitors and the threshold above which it is raised.
ALERT_THRESHOLDS = {
    "warm": ("temperature", reports.WARM_THRESHOLD),
    "humidity": ("humidity", reports.HUMIDITY_THRESHOLD),
    "wind": ("wind_speed", reports.WIND_THRESHOLD),
}

# Column projections for the jobs that do not need the full reading.
ALERT_COLUMNS = (
    "city",
    *ORDER_BY_TIME,
    *[measure for measure, _ in ALERT_THRESHOLDS.values()],
)
SUMMARY_COLUMNS = ("city", *ORDER_BY_TIME, "temperature")
HOURLY_COLUMNS = ("city", "fetched_at", "temperature", "humidity")

# Parquet bytes of hourly sums to merge per task. Each row is an aggregation group, which is far larger in memory.
HOURLY_TASK_BYTES = 2**22

_DAY_PARTITION_EXPR = (
    f"date_from_unix_date(floor(unix_seconds(hour_start) / {SECONDS_PER_DAY}))"
)
_HOURLY_SUMS_SCHEMA = build_schema(
    city="string",
    hour_start="timestamp",
    readings="long",
    temperatures="long",
    temperature_sum="decimal(18,2)",
    humidities="long",
    humidity_sum="long",
)


def ingestion(responses: DataFrame, root: str, compact_every: int = 32) -> StreamJob:
    """Append valid responses as readings to the weather store at ``root`` and quarantine the rest, exactly once.

    Small files are compacted after every ``compact_every`` batches.
    """
    store = WeatherStore(responses.sparkSession, root, views=False)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A maintenance job may have purged the store since the last batch.
        store.refresh()
        ingest_batch(store, batch_df, _get_batch_key(batch_df), batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(store, spare_files=MAX_EXTRA_FILES)

    return _build_foreach_batch_job(
        responses,
        root,
        append_batch,
        lambda: store.read(READINGS).select("response_id", *TYPED_LAYOUT.schema.names),
    )


def latest_readings(readings: DataFrame, root: str) -> StreamJob:
    """Maintain the latest reading for each city, with all columns. A late-arriving older reading never replaces it."""
    return _build_city_upsert_job(_newest(readings), root)


def active_alerts(readings: DataFrame, root: str) -> StreamJob:
    """Maintain the alerts raised by each city's latest reading. A newer reading within the thresholds clears them."""
    measures_df = readings.select(*ALERT_COLUMNS)
    alert_checks = as_rows(
        {
            "alert": alert,
            "observed": F.col(measure).cast("double"),
            "raised": F.col(measure) > threshold,
        }
        for alert, (measure, threshold) in ALERT_THRESHOLDS.items()
    )
    alerts_df = _newest(measures_df).select(
        "city", alert_checks, F.col("id").alias("reading_id"), "fetched_at"
    )
    return _build_city_upsert_job(alerts_df, root, keep="raised")


def city_summaries(readings: DataFrame, root: str) -> StreamJob:
    """Maintain each city's coverage, temperature statistics and change in temperature since its first reading."""
    first_temp, last_temp = reports.first_and_last_temperature()
    summaries_df = readings.groupBy("city").agg(
        F.count("*").alias("total_readings"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        rounded_mean(reports.widened_temperature(), 1).alias("avg_temp"),
        (last_temp - first_temp).alias("change_c"),
    )
    return _build_city_upsert_job(summaries_df, root)


def hourly_means(
    readings: DataFrame, root: str, task_bytes: int = HOURLY_TASK_BYTES
) -> StreamJob:
    """Maintain the mean temperature and humidity per city and UTC hour, updating past hours for late readings.

    No hour is ever final, so streaming state would be unbounded. The sums are stored in the table instead, and each
    batch is merged into the day partitions it affects. A task merges about ``task_bytes``, whatever the partition size.
    """
    store = Store(
        readings.sparkSession,
        root,
        Table(
            "hours", _HOURLY_SUMS_SCHEMA, _DAY_PARTITION_EXPR, ["city", "hour_start"]
        ),
    )

    def merge_sums(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _HOURLY_SUMS_SCHEMA.names[2:]]
        combined_df = existing_df.unionByName(new_df)
        num_partitions = max(
            combined_df.sparkSession.sparkContext.defaultParallelism,
            estimate_size_bytes(combined_df) // task_bytes + 1,
        )
        # Each key appears at most twice, so partial aggregation before the shuffle would fill memory for no benefit.
        return (
            combined_df.repartition(num_partitions, "city", "hour_start")
            .groupBy("city", "hour_start")
            .agg(*sum_exprs)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = _get_batch_key(batch_df)
        if not store.has_reached(batch_key, batch_id):
            sums_df = batch_df.groupBy(
                "city", hour_start(F.col("fetched_at")).alias("hour_start")
            ).agg(*_hourly_sum_columns())
            store.manifest.reclaim()
            store.merge("hours", sums_df, merge_sums, marks={batch_key: batch_id})

    return _build_foreach_batch_job(
        readings.select(*HOURLY_COLUMNS),
        root,
        merge_batch,
        lambda: _compute_hourly_means(store.read("hours")),
    )


def closed_hours(
    readings: DataFrame, root: str, watermark_delay: str = "2 hours"
) -> StreamJob:
    """Emit the means per city and UTC hour once, when the latest reading is ``watermark_delay`` past the hour's end.

    An emitted hour is never updated and its state is evicted; readings that arrive for it later are dropped.
    """
    hourly_groups = readings.withWatermark("fetched_at", watermark_delay).groupBy(
        "city", F.window("fetched_at", "1 hour")
    )
    means_df = _compute_hourly_means(
        hourly_groups.agg(*_hourly_sum_columns()).withColumn(
            "hour_start", F.col("window.start")
        )
    )
    output_path = f"{root}/hours"
    writer = means_df.writeStream.format("parquet").options(
        path=output_path, checkpointLocation=f"{root}/progress"
    )
    spark = readings.sparkSession
    return StreamJob(
        spark, writer, lambda: spark.read.schema(means_df.schema).parquet(output_path)
    )


def _newest(readings: DataFrame) -> DataFrame:
    latest_df = readings.groupBy("city").agg(
        F.max_by(F.struct("*"), F.struct(*ORDER_BY_TIME)).alias("newest")
    )
    return latest_df.select("newest.*")


def _hourly_sum_columns() -> list[Column]:
    return [
        F.count("*").alias("readings"),
        F.count("temperature").alias("temperatures"),
        F.sum(reports.widened_temperature()).alias("temperature_sum"),
        F.count("humidity").alias("humidities"),
        F.sum("humidity").alias("humidity_sum"),
    ]


def _compute_hourly_means(sums_df: DataFrame) -> DataFrame:
    return sums_df.select(
        "city",
        "hour_start",
        "readings",
        rounded_ratio(F.col("temperature_sum"), F.col("temperatures"), 2).alias(
            "avg_temp"
        ),
        rounded_ratio(F.col("humidity_sum"), F.col("humidities"), 1).alias(
            "avg_humidity"
        ),
    )


def _build_city_upsert_job(
    state_df: DataFrame, root: str, keep: str | None = None
) -> StreamJob:
    """Build a job that upserts the cities whose state changed in each batch. The upsert is idempotent."""
    columns = [name for name in state_df.columns if name != keep]
    table = KeyedTable(
        state_df.sparkSession, root, state_df.select(columns).schema, "city"
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, F.col(keep) if keep else None)

    return _build_foreach_batch_job(state_df, root, upsert_batch, table.read)


def _build_foreach_batch_job(
    stream_df: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/progress"
    )
    return StreamJob(
        stream_df.sparkSession, writer.foreachBatch(write_batch), read_result
    )


def _get_batch_key(batch_df: DataFrame) -> str:
    """Return the key under which the query's last committed batch ID is stored.

    Batch IDs are scoped to one query, whose ID is stable for the lifetime of its checkpoint.
    """
    return "last batch of " + batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
