"""Weather ingestion: poll the listed cities, land the raw responses, validate them and append the readings."""

import logging
import math
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.weather.payloads import parse_responses
from tallyworks.plans.weather.store import (
    READINGS,
    RECEIPTS,
    REJECTS,
    RESPONSE_KEY,
    WeatherStore,
)
from tallyworks.session import cached, staged_briefly
from tallyworks.sources.datasets import read_parquet
from tallyworks.sources.folders import HadoopDirectory
from tallyworks.sources.manifest import TableChange
from tallyworks.sources.weather_service import Service, fetch_weather_responses

log = logging.getLogger(__name__)

REQUESTS_PER_TASK = 5000

_LAST_POLL_MARKER = "last poll"


class IngestResult(NamedTuple):
    """Result of an ingestion run. Each input response is stored, quarantined or skipped as already processed."""

    readings: TableChange
    rejects: TableChange
    skipped: int = 0


def ingest(store: WeatherStore, responses: DataFrame) -> IngestResult:
    """Ingest new responses, storing the valid ones as readings and quarantining the rest.

    Responses are keyed by id, city and time, so ids may reset with each poll or arrive out of order.
    A receipt for each response is committed with the rows, so a rerun skips exactly those already processed.
    """
    if not store.manifest.partitions(RECEIPTS):
        return _ingest_responses(store, responses, {})

    def filter_unprocessed(
        df: DataFrame, start_micros: int | None, end_micros: int | None
    ) -> DataFrame:
        in_range = F.col("fetched_at").between(
            *[
                F.timestamp_micros(F.lit(bound).cast("long"))
                for bound in (start_micros, end_micros)
            ]
        )
        receipts_df = (
            store.read(RECEIPTS)
            .filter(in_range)
            .select(F.struct(*RESPONSE_KEY).alias("receipt"))
        )
        candidates_df = df.filter(in_range | F.isnull("fetched_at"))
        return candidates_df.join(
            receipts_df, F.struct(*RESPONSE_KEY) == F.col("receipt"), "left_anti"
        )

    # Find the time range of new responses from the key columns alone, to avoid rereading the bodies of earlier polls.
    new_keys_df = filter_unprocessed(
        responses.select(*RESPONSE_KEY), *_get_time_range(responses)
    )
    with staged_briefly(
        filter_unprocessed(responses, *_get_time_range(new_keys_df)), "new-responses"
    ) as new_responses_df:
        result = _ingest_responses(store, new_responses_df, {})
    skipped = responses.count() - result.readings.rows - result.rejects.rows
    log.info("Skipped %d responses that earlier runs had taken in", skipped)
    return result._replace(skipped=skipped)


def ingest_batch(
    store: WeatherStore, responses: DataFrame, marker: str, batch_id: int
) -> IngestResult:
    """Like :func:`ingest`, but for a numbered batch containing only new responses. A replayed batch is skipped."""
    if store.has_reached(marker, batch_id):
        return IngestResult(
            TableChange(READINGS), TableChange(REJECTS), responses.count()
        )
    return _ingest_responses(store, responses, {marker: batch_id})


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, with their ``reason`` and ``detail``."""
    rejected_df = parse_responses(responses).filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "response_id",
        "city_query",
        "fetched_at",
        "http_status",
        "body",
        "reason",
        "detail",
    )


def fetch_to_landing(
    cities: DataFrame, service: Service, landing_path: str
) -> DataFrame:
    """Fetch one response for each city list entry missing from ``landing_path``, and return all landed responses.

    Each task commits its file on completion, so a restart repeats only the requests whose responses were not written.
    """
    spark = cities.sparkSession
    HadoopDirectory(spark, landing_path).create()
    landed_df = read_parquet(spark, landing_path, "weather_responses")
    pending_df = cities.join(
        landed_df, cities.list_no == landed_df.response_id, "left_anti"
    )
    if num_requests := pending_df.count():
        num_tasks = max(
            math.ceil(num_requests / REQUESTS_PER_TASK),
            min(num_requests, spark.sparkContext.defaultParallelism),
        )
        writer = fetch_weather_responses(pending_df, service, num_tasks).write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        )
        writer.mode("append").parquet(landing_path)
    return read_parquet(spark, landing_path, "weather_responses")


def poll(store: WeatherStore, cities: DataFrame, service: Service) -> DataFrame:
    """Poll each listed city once, store the valid responses, and return each entry's ``outcome`` and reading.

    If a poll is interrupted before its readings are committed, the next call resumes it instead of starting a new one.
    """
    poll_id = store.manifest.marks.get(_LAST_POLL_MARKER, 0) + 1
    responses = fetch_to_landing(
        cities, service, store.manifest.root.locate(f"landing/poll-{poll_id:010d}")
    )
    result = ingest_batch(store, responses, _LAST_POLL_MARKER, poll_id)

    reading_columns = ["city", "country", "temperature", "description"]
    stored_df = store.rows_of(result.readings).select(
        "response_id", F.lit("stored").alias("outcome"), *reading_columns
    )
    rejected_df = store.rows_of(result.rejects).select(
        "response_id", F.col("reason").alias("outcome")
    )
    outcomes_df = stored_df.unionByName(rejected_df, allowMissingColumns=True)
    requests_df = responses.select("response_id", "city_query", "http_status")
    return requests_df.join(outcomes_df, "response_id").withColumnRenamed(
        "response_id", "list_no"
    )


def summarize_poll_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests, successes and errors by type for each requested city, and include its last success time."""
    reason = F.col("reason")
    return (
        parse_responses(responses)
        .groupBy("city_query")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(reason.isNull()).alias("stored"),
            *[
                F.count_if(reason == error_type).alias(f"{error_type}_errors")
                for error_type in ("http", "connection", "other")
            ],
            F.max(F.when(reason.isNull(), F.col("fetched_at"))).alias("last_success"),
        )
    )


def _get_time_range(responses: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum ``fetched_at`` in epoch microseconds."""
    return tuple(
        responses.agg(
            *[F.unix_micros(agg_func("fetched_at")) for agg_func in (F.min, F.max)]
        ).first()
    )


def _ingest_responses(
    store: WeatherStore, responses: DataFrame, markers: Mapping[str, Any]
) -> IngestResult:
    is_valid = F.col("reason").isNull()
    # Cache so that each body is parsed once. Only quarantined rows still need the body, so null it out for valid rows.
    with cached(
        parse_responses(responses, store.layout).withColumn(
            "body", F.when(~is_valid, F.col("body"))
        )
    ) as parsed_df:
        rejects = store.stage(REJECTS, parsed_df.filter(~is_valid))
        receipts = store.stage(RECEIPTS, parsed_df)
        valid_df = parsed_df.filter(is_valid).withColumn(
            "fetched_at", store.layout.stored_time(F.col("fetched_at"))
        )
        readings = store.stage_readings(
            valid_df, order="response_id", ties=["fetched_at", "city_query"]
        )
    if receipts.rows or markers:
        store.commit(readings, rejects, receipts, marks=markers)
    log.info(
        "Stored %d readings and quarantined %d responses", readings.rows, rejects.rows
    )
    return IngestResult(readings, rejects)
