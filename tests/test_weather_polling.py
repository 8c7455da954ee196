"""Tests for polling with stubbed network calls. The URL and API key are dummy values."""

import io
import json
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from tallyworks.errors import ConfigurationError
from tallyworks.plans.weather.ingest import ingest, fetch_to_landing, poll
from tallyworks.plans.weather.store import REJECTS, WeatherStore
from tallyworks.sources.weather_service import (
    Answer,
    HttpService,
    create_service_from_config,
)
from tests.comparing import assert_rows
from tests.examples import make_response, make_responses_df, stop_at_commit, table

URL = "https://weather.invalid/now"
KEY = "made-up-key"


def make_cities_df(spark, *names):
    return table(
        spark,
        "weather_cities",
        [{"list_no": index, "city_query": name} for index, name in enumerate(names)],
    )


def make_counting_service(spark):
    call_count = spark.sparkContext.accumulator(0)

    def service(city):
        call_count.add(1)
        if city["city_query"] == "crash":
            raise ValueError(f"failed for {KEY}")
        failures = {
            "unknown": Answer(404, body="{}"),
            "offline": Answer(transport_error="connection"),
        }
        body = json.dumps({"name": city["city_query"].title(), "main": {"temp": 3}})
        return failures.get(city["city_query"], Answer(200, body=body))

    return service, call_count


def test_client_sends_one_request_with_metric_units_and_timeout():
    requests = []

    def opener(url, timeout):
        requests.append((url.partition("?")[0], parse_qs(urlsplit(url).query), timeout))
        return addinfourl(io.BytesIO("ø".encode()), {}, url, 200)

    service = HttpService(URL, KEY, opener=opener)
    assert service({"city_query": "Ålby & Co"}) == Answer(200, None, "ø")
    assert requests == [
        (URL, {"q": ["Ålby & Co"], "appid": [KEY], "units": ["metric"]}, 10)
    ]
    assert KEY not in repr(service)


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            HTTPError(URL, 429, "slow down", {}, io.BytesIO(b"later")),
            Answer(429, None, "later"),
        ),
        (URLError(ConnectionRefusedError()), Answer(None, "connection")),
        (IncompleteRead(b""), Answer(None, "connection")),
        (URLError(TimeoutError()), Answer(None, "timeout")),
        (TimeoutError(), Answer(None, "timeout")),
    ],
)
def test_client_converts_exceptions_to_responses(error, answer):
    def opener(url, timeout):
        raise error

    assert HttpService(URL, KEY, opener=opener)({"city_query": "Alby"}) == answer


def test_creates_service_from_config(spark, configure):
    configure({"spark.tallyworks.weather.service.url": URL})
    with pytest.raises(ConfigurationError, match="weather.service.secret"):
        create_service_from_config(spark)
    configure({"spark.tallyworks.weather.service.secret": KEY})
    assert create_service_from_config(spark) == HttpService(URL, KEY)


def test_restarted_poll_does_not_refetch_and_isolates_failures(spark, root):
    service, call_count = make_counting_service(spark)
    cities_df = make_cities_df(spark, "alby", "unknown", "offline", "crash", "alby")
    store = WeatherStore(spark, root)
    with stop_at_commit():
        poll(store, cities_df, service)

    store = WeatherStore(spark, root)
    outcomes_df = poll(store, cities_df, service).select(
        "list_no", "http_status", "outcome", "city", "temperature"
    )
    expected_failures = [
        (1, 404, "http", None, None),
        (2, None, "connection", None, None),
        (3, None, "other", None, None),
    ]
    assert_rows(
        outcomes_df,
        [
            (0, 200, "stored", "Alby", 3),
            *expected_failures,
            (4, 200, "stored", "Alby", 3),
        ],
    )
    assert call_count.value == 5
    assert KEY not in str(store.read(REJECTS).collect())

    poll(store, make_cities_df(spark, "brel"), service)
    assert_rows(
        store.readings().select("id", "city"), [(1, "Alby"), (2, "Alby"), (3, "Brel")]
    )


def test_fetch_to_landing_requests_only_missing_cities(spark, root):
    service, call_count = make_counting_service(spark)
    fetch_to_landing(make_cities_df(spark, "alby"), service, root)
    assert (
        fetch_to_landing(make_cities_df(spark, "alby", "brel"), service, root).count()
        == call_count.value
        == 2
    )


def test_ingests_every_poll_in_full_despite_reused_response_ids(spark, tmp_path, root):
    def opener(url, timeout):
        (city,) = parse_qs(urlsplit(url).query)["q"]
        return addinfourl(
            io.BytesIO(json.dumps({"name": city}).encode()),
            {},
            url,
            404 if city == "unknown" else 200,
        )

    def run_ingest(responses_df):
        result = ingest(WeatherStore(spark, root), responses_df)
        return result.readings.rows, result.rejects.rows, result.skipped

    cities_df = make_cities_df(spark, "Alby", "unknown", "Brel")
    service = HttpService(URL, KEY, opener=opener)
    first_df, second_df = (
        fetch_to_landing(cities_df, service, str(tmp_path / name))
        for name in ("first", "second")
    )
    combined_df = first_df.union(second_df).union(
        make_responses_df(spark, make_response(0, "Corm", hours=-1000))
    )
    assert [run_ingest(first_df), run_ingest(combined_df), run_ingest(combined_df)] == [
        (2, 1, 0),
        (3, 1, 3),
        (0, 0, 7),
    ]
    assert_rows(
        spark.sql("SELECT id, city FROM weather"),
        enumerate(["Alby", "Brel", "Corm", "Alby", "Brel"], start=1),
    )
