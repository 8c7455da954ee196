"""Typed and legacy storage layouts for weather readings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType

from tallyworks.functions.clock import DAY_PATTERN, SECONDS_PER_DAY, utc_text
from tallyworks.sources.datasets import SCHEMAS

MEASURES = ("temperature", "feels_like", "temp_min", "temp_max", "wind_speed")


@dataclass(frozen=True)
class ReadingsLayout:
    """Storage layout for readings. ``day`` is the SQL expression for a reading's UTC date, ``stored_time`` converts a
    timestamp to the stored ``fetched_at`` format, and ``recency`` lists the sort columns for a city's latest reading.
    """

    view: str
    schema: StructType
    day: str
    stored_time: Callable[[Column], Column]
    recency: tuple[str, ...]

    @property
    def measure_type(self) -> str:
        return self.schema["temperature"].dataType.simpleString()


ORDER_BY_TIME = ("fetched_at", "id")
ORDER_BY_ARRIVAL = ("id",)

# Typed layout: measures rounded to two decimal places, and native timestamps.
TYPED_LAYOUT = ReadingsLayout(
    view="weather",
    schema=SCHEMAS["weather_readings"],
    day=f"date_from_unix_date(floor(unix_seconds(fetched_at) / {SECONDS_PER_DAY}))",
    stored_time=lambda timestamp: timestamp,
    recency=ORDER_BY_TIME,
)

# Legacy layout: unrounded measures, and timestamps stored as strings that may not be parseable.
LEGACY_LAYOUT = ReadingsLayout(
    view="legacy_weather",
    schema=SCHEMAS["weather_legacy"],
    day=f"try_cast(regexp_extract(fetched_at, '^{DAY_PATTERN}', 0) AS DATE)",
    stored_time=utc_text,
    recency=ORDER_BY_ARRIVAL,
)
