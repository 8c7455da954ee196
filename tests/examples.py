"""Builders for small test DataFrames. All names and values in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.weather.layouts import MEASURES
from tallyworks.session import create_small_dataframe
from tallyworks.sources.datasets import SCHEMAS
from tallyworks.sources.manifest import Manifest

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling columns missing from a row with null."""
    schema = SCHEMAS[name]
    return create_small_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_reading(
    id: int, city: str, hours: float, temperature: float | None = None, **overrides
) -> dict:
    row = {
        "id": id,
        "city": city,
        "fetched_at": timestamp_at(hours),
        "temperature": temperature,
        **overrides,
    }
    return {
        name: Decimal(str(v)) if name in MEASURES and v is not None else v
        for name, v in row.items()
    }


def readings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "weather_readings", rows)


def make_response(
    id: int, city: str = "Alby", hours: float = 0, temperature: float = 20, **overrides
) -> dict:
    body = json.dumps({"name": city, "main": {"temp": temperature}})
    return {
        "response_id": id,
        "city_query": city,
        "fetched_at": timestamp_at(hours),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_responses_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "weather_responses", rows)


@contextmanager
def stop_at_commit(commit_number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just ``after``, the given manifest commit and expect the block to raise it."""
    original_commit, commit_count = Manifest.commit, 0

    def failing_commit(*args, **kwargs) -> None:
        nonlocal commit_count
        commit_count += 1
        if commit_count < commit_number or after:
            original_commit(*args, **kwargs)
        if commit_count == commit_number:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(Manifest, "commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
