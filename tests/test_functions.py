import math
import random
from datetime import datetime, timezone
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tallyworks.functions.clock import (
    clock_label,
    hour_start,
    hours_between,
    in_utc,
    instant,
    parse_utc_text,
    utc_text,
)
from tallyworks.functions.rounding import format_percent, rounded_ratio, size_label
from tallyworks.functions.values import is_finite, recode
from tallyworks.session import create_small_dataframe
from tests.comparing import rows_of

A, B = "a", "b"


def evaluate(spark, schema, rows, expression) -> list:
    return [
        value
        for (value,) in rows_of(
            create_small_dataframe(spark, rows, schema).select(expression)
        )
    ]


def assert_function_results(spark, data_type, function, cases: dict) -> None:
    assert evaluate(
        spark, f"a {data_type}", [(value,) for value in cases], function(F.col(A))
    ) == list(cases.values())


def utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    just_below_half = (Decimal("4999999999.99"), 10**12)
    overflows_int64 = (Decimal("-9999995000000000.00"), 10**12)
    rows = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 8)) for _ in range(500)
    ]
    rows += [just_below_half, overflows_int64]
    expected = [
        math.copysign(int(abs(Fraction(a)) * 100 / b + Fraction(1, 2)) / 100, a)
        for a, b in rows
    ]
    assert (
        evaluate(
            spark, "a decimal(18,2), b long", rows, rounded_ratio(F.col(A), F.col(B), 2)
        )
        == expected
    )


def test_rounded_ratio_is_null_for_zero_denominator_or_null_numerator(spark):
    assert evaluate(
        spark,
        "a long, b long",
        [(1, 0), (None, 1)],
        rounded_ratio(F.col(A), F.col(B), 1),
    ) == [None, None]


def test_format_percent_rounds_half_to_even(spark):
    ratios = [(1, 8), (3, 8), (0, 5), (5, 5), (1, 3), (1, 2000), (3, 2000), (7, 100)]
    zero_decimals, one_decimal = (
        evaluate(spark, "a long, b long", ratios, format_percent(F.col(A), F.col(B), d))
        for d in (0, 1)
    )
    assert zero_decimals == ["12%", "38%", "0%", "100%", "33%", "0%", "0%", "7%"]
    assert one_decimal == [
        "12.5%",
        "37.5%",
        "0.0%",
        "100.0%",
        "33.3%",
        "0.0%",
        "0.2%",
        "7.0%",
    ]


def test_size_label_uses_smallest_unit_with_value_below_10240(spark):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        100 * 2**40: "100 TB",
        2**60: "1048576 TB",
    }
    assert_function_results(spark, "long", size_label, cases)


def test_clock_label_handles_null_negative_and_max_epoch_seconds(spark):
    cases = {
        None: "00:00 UTC",
        21959: "06:05 UTC",
        -1: "23:59 UTC",
        2**63 - 1: "15:30 UTC",
    }
    assert_function_results(spark, "long", clock_label, cases)


def test_utc_text_formats_in_utc_during_session_timezone_dst_gap(spark):
    cases = {
        utc_datetime(2025, 3, 9, 2, 30, 0, 999999): "2025-03-09 02:30:00",
        utc_datetime(1969, 12, 31, 23, 59, 59, 500000): "1969-12-31 23:59:59",
    }
    assert_function_results(spark, "timestamp", utc_text, cases)


def test_parse_utc_text_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_texts = [
        "",
        "unknown",
        "2025-02-30 01:00:00",
        "2025-01-03 10",
        "2025-1-03 10:00:00",
        "2025-01-03 24:00:00",
    ]
    invalid_texts += [
        "2025-01-03T10:00:00",
        " 2025-01-03 10:00:00",
        "2025-01-03 10:00:00\n",
        "0000-01-03 10:00:00",
    ]
    cases = {
        "2024-02-29 23:59:59": utc_datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid_texts),
    }
    assert_function_results(spark, "string", parse_utc_text, cases)


def test_hour_start_truncates_to_utc_hour(spark):
    cases = {
        utc_datetime(2025, 1, 1, 10, 59, 59, 999999): utc_datetime(2025, 1, 1, 10),
        utc_datetime(1969, 6, 1, 0, 1): utc_datetime(1969, 6, 1),
    }
    assert_function_results(spark, "timestamp", hour_start, cases)


def test_hours_between_returns_fractional_hours(spark):
    rows = [(utc_datetime(2025, 1, 1), utc_datetime(2025, 1, 2, 1, 30, 0, 360000))]
    assert evaluate(
        spark, "a timestamp, b timestamp", rows, hours_between(F.col(A), F.col(B))
    ) == [25.5001]


def test_in_utc_treats_naive_datetime_as_utc():
    assert in_utc(datetime(2025, 1, 1, 5)) == utc_datetime(2025, 1, 1, 5)
    assert in_utc(datetime.fromisoformat("2025-01-01T01:00+03:00")).day == 31


def test_instant_is_exact_across_full_datetime_range(spark):
    timestamps = [
        utc_datetime(1, 1, 2),
        utc_datetime(1582, 10, 10),
        utc_datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    assert rows_of(spark.range(1).select(*map(instant, timestamps))) == [
        tuple(timestamps)
    ]


def test_is_finite_is_false_for_nan_and_infinity(spark):
    assert_function_results(
        spark,
        "double",
        is_finite,
        {0.0: True, -1e308: True, math.nan: False, math.inf: False, -math.inf: False},
    )


def test_recode_maps_only_exact_matches(spark):
    codes = {"no": 0, "yes": 1}
    assert_function_results(
        spark,
        "string",
        lambda value: recode(value, codes),
        {**codes, "Yes": None, None: None},
    )
