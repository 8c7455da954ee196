"""Fetch weather API responses for a list of cities in parallel on the executors."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.session import get_required_setting
from tallyworks.sources.datasets import SCHEMAS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Answer(NamedTuple):
    """The result of one request: either an HTTP status and body, or a transport error."""

    http_status: int | None = None
    transport_error: str | None = None
    body: str | None = None


# Any callable that maps a city row to an Answer can replace the HTTP client.
Service = Callable[[Mapping[str, Any]], Answer]


@dataclass(frozen=True)
class HttpService:
    """Weather API client that sends one GET request per city, using metric units and no retries."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 10
    opener: Callable = field(default=urlopen, repr=False)

    def __call__(self, city: Mapping[str, Any]) -> Answer:
        # The query parameters that the service expects.
        query = urlencode(
            {"q": city["city_query"], "appid": self.api_key, "units": "metric"}
        )
        try:
            try:
                response = self.opener(
                    f"{self.url}?{query}", timeout=self.timeout_seconds
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                return Answer(
                    response.status, body=response.read().decode(errors="replace")
                )
        except (OSError, HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            return Answer(transport_error="timeout" if timed_out else "connection")


def create_service_from_config(spark: SparkSession) -> HttpService:
    """The client for the settings ``weather.service.url`` and ``weather.service.secret``, the API key."""
    return HttpService(
        get_required_setting(spark, "weather.service.url"),
        get_required_setting(spark, "weather.service.secret"),
    )


def fetch_weather_responses(
    cities_df: DataFrame, service: Service, num_tasks: int, max_concurrency: int = 4
) -> DataFrame:
    """Fetch one response per row of ``cities_df``, using its ``list_no`` as the ``response_id``.

    Each of the ``num_tasks`` tasks runs up to ``max_concurrency`` requests at a time. Every evaluation of the result
    sends the requests again, so write it once and read from that output.
    """
    schema = SCHEMAS["weather_responses"]
    arrow_schema = to_arrow_schema(schema)

    def fetch_city(city: Mapping[str, Any]) -> dict[str, Any]:
        now = datetime.now(timezone.utc)
        request_metadata = {
            "response_id": city["list_no"],
            "city_query": city["city_query"],
            "fetched_at": now,
        }
        try:
            response = service(city)
        except Exception as error:
            # Record only the exception type, since the message may contain the URL, which includes the API key.
            response = Answer(transport_error=type(error).__name__)
        return request_metadata | response._asdict()

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_concurrency) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_city, batch.to_pylist())), arrow_schema
                )

    return cities_df.repartition(num_tasks, "list_no").mapInArrow(
        fetch_partition, schema
    )
