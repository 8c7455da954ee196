"""Tests for validating and flattening API responses. The malformed bodies are synthetic."""

import json
import random
from decimal import Decimal

from tallyworks.plans.weather import queries, sql
from tallyworks.plans.weather.layouts import LEGACY_LAYOUT, TYPED_LAYOUT
from tallyworks.plans.weather.payloads import PAYLOAD_FIELDS, parse_responses
from tests.brute_force import parse_reading
from tests.examples import make_response, make_responses_df

INVALID_JSON_REASON = "the body is not JSON of the expected shape"


def parse(spark, bodies, layout=TYPED_LAYOUT) -> list:
    responses_df = make_responses_df(
        spark, *[make_response(id, body=body) for id, body in enumerate(bodies)]
    )
    return sorted(
        parse_responses(responses_df, layout).collect(), key=lambda row: row.response_id
    )


def make_body_with_name(members: str) -> str:
    return '{"name": "Alby", ' + members + "}"


def with_temperature(json_value: str) -> str:
    return make_body_with_name('"main": {"temp": ' + json_value + "}")


def test_maps_every_field_to_its_column(spark):
    payload = {
        "name": ' Ålby "N" ',
        "sys": {"country": "XA", "sunrise": 1735711559, "sunset": 1735754400},
        "main": {
            "temp": 1.5,
            "feels_like": -2,
            "temp_min": 0.25,
            "temp_max": 3e1,
            "humidity": 70,
            "pressure": 1013,
        },
        "wind": {"speed": 4.125, "deg": 90},
        "weather": [{"description": "fog\n"}, {"description": 5}],
        "clouds": {"all": 100},
        "visibility": 800,
        "unread": [{"name": False}],
    }
    (row,) = parse(spark, [json.dumps(payload, indent=2)])
    assert row.reason is row.detail is None
    assert [str(row[field.column]) for field in PAYLOAD_FIELDS] == [
        *[' Ålby "N" ', "XA", "1.50", "-2.00", "0.25", "30.00", "70", "1013"],
        *["4.13", "90", "fog\n", "800", "100", "06:05 UTC", "18:00 UTC"],
    ]


def test_missing_and_null_fields_are_equivalent(spark):
    bodies = [
        '{"name": ""}',
        make_body_with_name(
            '"main": null, "wind": null, "sys": null, "clouds": null, "weather": null, "visibility": null'
        ),
        make_body_with_name(
            '"main": {"temp": null}, "sys": {"country": null, "sunrise": null}, "weather": [null]'
        ),
        make_body_with_name(
            '"Main": {"temp": 5}, "wind": {"Speed": 5}, "weather": [{}]'
        ),
    ]
    for row in parse(spark, bodies):
        assert row.reason is None
        assert [row[field.column] for field in PAYLOAD_FIELDS[1:]] == [None] * 12 + [
            "00:00 UTC"
        ] * 2


def test_duplicate_keys_use_last_value(spark):
    (row,) = parse(
        spark,
        [
            '{"name": 1, "name": "B", "main": {"humidity": 5}, "main": {"temp": "x", "temp": 2}}'
        ],
    )
    assert (row.reason, row.city, row.temperature, row.humidity) == (None, "B", 2, None)


def test_only_last_duplicate_container_is_type_checked(spark):
    valid = '"main": {"temp": 1}, "weather": [{"description": "fog"}]'
    invalid = '"main": 5, "weather": ["a"]'
    accepted, rejected = parse(
        spark,
        [
            make_body_with_name(f"{invalid}, {valid}"),
            make_body_with_name(f"{valid}, {invalid}"),
        ],
    )
    assert (accepted.reason, accepted.temperature, accepted.description) == (
        None,
        1,
        "fog",
    )
    assert rejected.detail == INVALID_JSON_REASON


def test_measurements_are_rounded_as_exact_decimals_before_range_check(spark):
    rounded = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999": "1.00",
        "999.994": "999.99",
        "1E-9": "0.00",
    }
    rows = parse(spark, map(with_temperature, [*rounded, "999.995", "-1000"]))
    assert [row.temperature for row in rows if not row.reason] == list(
        map(Decimal, rounded.values())
    )


def test_legacy_layout_does_not_round_measurements(spark):
    rows = parse(
        spark, map(with_temperature, ["1.005", "9999", "1e999", '"1"']), LEGACY_LAYOUT
    )
    assert [row.reason or row.temperature for row in rows] == [
        1.005,
        9999.0,
        "other",
        "other",
    ]


def test_invalid_bodies_report_error_detail(spark):
    def format_field_error(path):
        return f"{path} has the wrong type or is out of range"

    valid = make_body_with_name('"cod": 200')
    bodies_by_error = {
        INVALID_JSON_REASON: [
            None,
            "",
            "<html>",
            "5",
            valid[:-1],
            valid + "x",
            valid + "}",
            valid * 2,
            f"{valid},{valid}",
            f"[{valid}]",
        ]
        + ["{'name': 'A'}", with_temperature("NaN"), valid + "]}", valid + ',"a":1']
        + [
            make_body_with_name(text)
            for text in (
                '"clouds": 75',
                '"main": []',
                '"sys": ""',
                '"weather": {}',
                '"weather": ["a"]',
            )
        ],
        "name is missing": ["{}", "null", '{"name": null}', '{"Name": "A"}'],
        "weather is an empty list": [make_body_with_name('"weather": []')],
        format_field_error("name"): ['{"name": 5}', '{"name": {}}', '{"name": true}'],
        format_field_error("main.temp"): [
            with_temperature(text)
            for text in ('"20"', '""', '"null"', "true", "[1]", "1e3")
        ],
        format_field_error("visibility"): [
            make_body_with_name(f'"visibility": {text}')
            for text in ("1.5", "1.0", '"1"', "2147483648")
        ],
        format_field_error("sys.sunset"): [
            make_body_with_name('"sys": {"sunset": 9223372036854775808}')
        ],
        format_field_error("weather[0].description"): [
            make_body_with_name('"weather": [{"description": 1}]')
        ],
    }
    cases = {
        body: error for error, bodies in bodies_by_error.items() for body in bodies
    }
    rows = parse(spark, cases)
    assert {row.body: row.detail for row in rows} == cases
    assert {row.reason for row in rows} == {"other"}


def test_fuzzed_bodies_match_python_reference_parser(spark):
    valid_body = (
        '{"weather":[{"description":"fog"},{}],"main":{"temp":-12.345,"temp_max":999.99,"humidity":76},"visibility":0,'
        '"wind":{"speed":6.005,"deg":120},"clouds":{"all":9},"sys":{"country":"XA","sunrise":1735700775},"name":"Alby"}'
    )
    fragments = [
        *'{}[]",:.-+eE019 \n\\',
        "",
        "null",
        "true",
        '""',
        "{}",
        "[]",
        "\\u00e9",
        '"name":"B",',
        '"temp":1,',
    ]
    rng = random.Random(8)
    bodies = []
    for _ in range(4000):
        body = valid_body
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.choice([0, 0, 1, 2, 5]) :]
            )
        bodies.append(body)

    expected = {body: parse_reading(body) for body in bodies}
    assert 0.2 < sum(map(bool, expected.values())) / len(expected) < 0.8
    for row in parse(spark, bodies):
        assert (
            None if row.reason else [row[field.column] for field in PAYLOAD_FIELDS]
        ) == expected[row.body], row.body


def test_reject_reason_precedence_is_status_then_transport_then_body(spark):
    reasons = {
        (399, None): None,
        (400, None): "http",
        (599, "connection"): "http",
        (600, None): None,
        (None, None): None,
        (None, "connection"): "connection",
        (200, "timeout"): "other",
        (None, "Connection"): "other",
    }
    responses_df = make_responses_df(
        spark,
        *[
            make_response(1, http_status=status, transport_error=error)
            for status, error in reasons
        ],
    )
    assert {
        (row.http_status, row.transport_error): row.reason
        for row in parse_responses(responses_df).collect()
    } == reasons
