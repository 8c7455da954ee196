"""DuckDB reference queries for the streaming jobs' output tables, used as expected results in tests."""

from tallyworks.plans.sql import exact_mean
from tallyworks.plans.weather.sql import (
    VALID_RESPONSES,
    HOUR_START,
    LATEST_BY_TIME,
    READING_COLUMNS,
)

# Excludes the reading ids, which depend on micro-batch boundaries.
STREAMED_READINGS = (
    f"SELECT response_id, {READING_COLUMNS}, fetched_at FROM {VALID_RESPONSES}"
)

LATEST_READINGS = f"SELECT * FROM {LATEST_BY_TIME}"

ACTIVE_ALERTS = f"""
    WITH newest AS {LATEST_BY_TIME}
    SELECT city, 'warm' AS alert, CAST(temperature AS DOUBLE) AS observed, id AS reading_id, fetched_at
    FROM newest WHERE temperature > 25
    UNION ALL SELECT city, 'humidity', humidity, id, fetched_at FROM newest WHERE humidity > 80
    UNION ALL SELECT city, 'wind', wind_speed, id, fetched_at FROM newest WHERE wind_speed > 10"""

CITY_SUMMARIES = f"""
    SELECT city, count(*) AS total_readings, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
        min(temperature) AS min_temp, max(temperature) AS max_temp, {exact_mean("temperature", 1)} AS avg_temp,
        last(temperature ORDER BY fetched_at, id) - first(temperature ORDER BY fetched_at, id) AS change_c
    FROM weather_readings GROUP BY city"""

HOURLY_MEANS = f"""
    SELECT city, {HOUR_START} AS hour_start, count(*) AS readings, {exact_mean("temperature", 2)} AS avg_temp,
        {exact_mean("humidity", 1)} AS avg_humidity
    FROM weather_readings GROUP BY city, hour_start"""

# Finalized hourly windows over all their readings, plus a count of the late readings that the watermark may drop.
CLOSED_HOURS_WITH_LATE_COUNTS = f"""
    WITH late AS (
        SELECT city, {HOUR_START} AS hour_start FROM weather_readings
        QUALIFY max(fetched_at) OVER (ORDER BY id) > fetched_at + INTERVAL 2 HOUR
    )
    SELECT *, (SELECT count(*) FROM late WHERE late.city = hours.city AND late.hour_start = hours.hour_start) AS late
    FROM ({HOURLY_MEANS}) hours
    WHERE hour_start + INTERVAL 3 HOUR <= (SELECT max(fetched_at) FROM weather_readings)"""
