"""DuckDB SQL equivalents of the weather queries, used as reference implementations in tests."""

from tallyworks.plans.sql import exact_mean, exact_round

_MEASURE_FIELDS = {
    "temperature": "main.temp",
    "feels_like": "main.feels_like",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "wind_speed": "wind.speed",
}
_INTEGER_FIELDS = {
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "wind_deg": "wind.deg",
    "visibility": "visibility",
    "cloudiness": "clouds.all",
}
_STRING_FIELDS = {
    "city": "name",
    "country": "sys.country",
    "description": "weather[0].description",
}
_EPOCH_FIELDS = {"sunrise": "sys.sunrise", "sunset": "sys.sunset"}

READING_COLUMNS = """city, country, temperature, feels_like, temp_min, temp_max, humidity, pressure, wind_speed,
    wind_deg, description, visibility, cloudiness, sunrise, sunset"""


def parsed_responses_sql(
    source: str = "weather_responses", measure_type: str = "DECIMAL(5, 2)"
) -> str:
    """Build a subquery that parses ``source`` into reading columns plus a rejection ``reason`` (null if valid)."""

    def has_type(path: str, allowed_types: str) -> str:
        return (
            f"coalesce(json_type(doc, '$.{path}'), 'NULL') IN ('NULL', {allowed_types})"
        )

    field_groups = [
        (_STRING_FIELDS, "VARCHAR", "'VARCHAR'"),
        (_MEASURE_FIELDS, measure_type, "'BIGINT', 'UBIGINT', 'DOUBLE'"),
        (_INTEGER_FIELDS, "INTEGER", "'BIGINT', 'UBIGINT'"),
        (_EPOCH_FIELDS, "BIGINT", "'BIGINT', 'UBIGINT'"),
    ]
    select_exprs = []
    checks = [
        has_type(name, "'OBJECT'")
        for name in ("main", "wind", "clouds", "sys", "weather[0]")
    ]
    for fields, sql_type, json_types in field_groups:
        for name, path in fields.items():
            raw_expr = f"json_extract_string(doc, '$.{path}')"
            value_expr = f"TRY_CAST({raw_expr} AS {sql_type})"
            checks += [
                has_type(path, json_types),
                f"({raw_expr} IS NULL OR {value_expr} IS NOT NULL)",
            ]
            if fields is _MEASURE_FIELDS:
                checks.append(f"isfinite(CAST({value_expr} AS DOUBLE)) IS NOT FALSE")
            if fields is _EPOCH_FIELDS:
                value_expr = f"strftime(make_timestamp(coalesce({value_expr}, 0) % 86400 * 1000000), '%H:%M UTC')"
            select_exprs.append(f"{value_expr} AS {name}")
    return f"""(
        SELECT * EXCLUDE (doc), {", ".join(select_exprs)},
            CASE WHEN http_status BETWEEN 400 AND 599 THEN 'http'
                WHEN transport_error = 'connection' THEN 'connection'
                WHEN transport_error IS NULL AND json_type(doc, '$.name') = 'VARCHAR' AND {" AND ".join(checks)}
                    AND ({has_type("weather", "'NULL'")} OR json_array_length(doc, '$.weather') > 0) THEN NULL
                ELSE 'other' END AS reason
        FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM {source}))"""


def _latest_per_city_sql(table: str, order_by: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY city ORDER BY {order_by}) = 1)"


def _next_id_sql(table: str, order_by: str) -> str:
    return f"(SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY {order_by}) AS id"


VALID_RESPONSES = f"(SELECT * FROM {parsed_responses_sql()} WHERE reason IS NULL)"
LATEST_BY_TIME = _latest_per_city_sql("weather_readings", "fetched_at DESC, id DESC")
HOUR_START = "to_timestamp(floor(epoch(fetched_at) / 3600) * 3600)"
_LATEST_BY_ID = _latest_per_city_sql("weather_readings", "id DESC")
_LATEST_LEGACY_BY_ID = _latest_per_city_sql("weather_legacy", "id DESC")
_CONDITION_COLUMNS = (
    "country, temperature, humidity, description, wind_speed, fetched_at"
)
_RETENTION_CUTOFF = "TIMESTAMPTZ '2025-01-16 00:00:00+00'"

INGESTED_READINGS = f"""
    SELECT {_next_id_sql("weather_readings", "response_id")}, {READING_COLUMNS}, fetched_at FROM {VALID_RESPONSES}"""

INGESTED_LEGACY_READINGS = f"""
    SELECT {_next_id_sql("weather_legacy", "response_id")}, {READING_COLUMNS},
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S') AS fetched_at
    FROM {parsed_responses_sql(measure_type="DOUBLE")} WHERE reason IS NULL"""

# Excludes the free-text detail column.
REJECTED_RESPONSES = f"""
    SELECT response_id, city_query, fetched_at, http_status, body, reason FROM {parsed_responses_sql()}
    WHERE reason IS NOT NULL"""

POLL_OUTCOMES = f"""
    SELECT city_query, count(*) AS requests, count(*) FILTER (reason IS NULL) AS stored,
        count(*) FILTER (reason = 'http') AS http_errors, count(*) FILTER (reason = 'connection') AS connection_errors,
        count(*) FILTER (reason = 'other') AS other_errors, max(fetched_at) FILTER (reason IS NULL) AS last_success
    FROM {parsed_responses_sql()} GROUP BY city_query"""

_MEASURE_CASTS = {
    name: f"TRY_CAST(CAST(old.{name} AS VARCHAR) AS DECIMAL(5, 2))"
    for name in _MEASURE_FIELDS
}
_VALID_LEGACY_READINGS = f"""(
    SELECT * REPLACE (
        {", ".join(f"{expr} AS {name}" for name, expr in _MEASURE_CASTS.items())},
        to_timestamp(epoch(try_strptime(old.fetched_at, '%Y-%m-%d %H:%M:%S'))) AS fetched_at)
    FROM weather_legacy old
    WHERE strftime(try_strptime(old.fetched_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = old.fetched_at
        AND {" AND ".join(f"(old.{name} IS NULL OR {expr} IS NOT NULL)" for name, expr in _MEASURE_CASTS.items())})"""

MIGRATED_READINGS = f"""
    SELECT {_next_id_sql("weather_readings", "usable.id")}, {READING_COLUMNS}, fetched_at FROM {_VALID_LEGACY_READINGS} usable"""

MERGED_READINGS = (
    MIGRATED_READINGS + " ANTI JOIN weather_readings USING (city, fetched_at)"
)

RETAINED_READINGS_30D = (
    f"SELECT * FROM weather_readings WHERE fetched_at >= {_RETENTION_CUTOFF}"
)

RETAINED_LEGACY_READINGS_7D = (
    "SELECT * FROM weather_legacy WHERE fetched_at >= '2025-02-08 00:00:00'"
)

MAINTENANCE_SUMMARY = f"""
    SELECT city, count(*) FILTER (old) AS rows_before, count(*) FILTER (NOT old) AS rows_added,
        count(*) FILTER (fetched_at < {_RETENTION_CUTOFF}) AS rows_purged,
        count(*) FILTER (fetched_at >= {_RETENTION_CUTOFF}) AS rows_after,
        max(fetched_at) FILTER (fetched_at >= {_RETENTION_CUTOFF}) AS last_fetch
    FROM (
        SELECT city, fetched_at, true AS old FROM weather_readings
        UNION ALL SELECT city, fetched_at, false FROM {VALID_RESPONSES}
    ) GROUP BY city"""

MERGED_CONDITIONS = f"""
    SELECT city,
        if(old, 'kept', if(bool_or(old) OVER (PARTITION BY city), 'updated', 'inserted')) AS action,
        {_CONDITION_COLUMNS}
    FROM (
        SELECT true AS old, id, city, {_CONDITION_COLUMNS} FROM weather_readings
        UNION ALL SELECT false, response_id, city, {_CONDITION_COLUMNS} FROM {VALID_RESPONSES}
    ) QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, old, id DESC) = 1"""

EXPORTED_READINGS = """
    SELECT * REPLACE (
        nullif(city, '') AS city, nullif(country, '') AS country, nullif(description, '') AS description,
        nullif(sunrise, '') AS sunrise, nullif(sunset, '') AS sunset)
    FROM weather_readings"""

EXPORTED_LEGACY_READINGS = """
    SELECT * REPLACE (
        nullif(city, '') AS city, nullif(country, '') AS country, nullif(description, '') AS description,
        nullif(sunrise, '') AS sunrise, nullif(sunset, '') AS sunset, nullif(fetched_at, '') AS fetched_at)
    FROM weather_legacy"""

STORE_OVERVIEW = f"""
    WITH stored AS (FROM weather_readings UNION ALL BY NAME ({INGESTED_READINGS})),
    cities AS (
        SELECT city, fetched_at AS moment, count(*) OVER (PARTITION BY city) AS n, temperature,
            CAST(humidity AS DOUBLE) AS humidity, wind_speed, description,
            temperature - first_value(temperature) OVER (PARTITION BY city ORDER BY fetched_at, id) AS change_c
        FROM stored QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, id DESC) = 1)
    SELECT 'current' AS section, * FROM cities
    UNION ALL SELECT 'humidity_alert', * FROM cities WHERE humidity > 80
    UNION ALL SELECT 'wind_alert', * FROM cities WHERE wind_speed > 10
    UNION ALL (SELECT 'hottest', * FROM cities WHERE temperature IS NOT NULL ORDER BY temperature DESC, city LIMIT 1)
    UNION ALL (SELECT 'coldest', * FROM cities WHERE temperature IS NOT NULL ORDER BY temperature, city LIMIT 1)
    UNION ALL SELECT 'hourly', city, {HOUR_START} AS moment, count(*),
        CAST({exact_mean("temperature", 2)} AS DECIMAL(5, 2)), {exact_mean("humidity", 1)}, NULL, NULL, NULL
    FROM stored WHERE city = 'Nairobi' AND fetched_at >= TIMESTAMPTZ '2025-02-14 00:00:00+00' GROUP BY city, moment"""

JOB_RUNS_BY_MODE = f"""
    WITH stored AS (
        SELECT city, true AS old FROM {_VALID_LEGACY_READINGS} UNION ALL SELECT city, false FROM {VALID_RESPONSES}
    ), counts AS (
        SELECT count(*) FILTER (old) AS migrated, count(*) FILTER (NOT old) AS ingested, count(*) AS total,
            count(DISTINCT city) AS cities
        FROM stored
    )
    SELECT 1 AS run_no, 'migrate' AS mode, migrated AS rows_out,
        (SELECT count(*) FROM weather_legacy) - migrated AS rows_rejected, migrated AS table_rows FROM counts
    UNION ALL SELECT 2, 'ingest', ingested, (SELECT count(*) FROM weather_responses) - ingested, total FROM counts
    UNION ALL SELECT 3, 'query', cities, 0, total FROM counts
    UNION ALL SELECT 4, 'export', total, 0, total FROM counts"""

HISTORY = "FROM weather_readings ORDER BY fetched_at DESC, id DESC"

LATEST_CONDITIONS = f"SELECT city, {_CONDITION_COLUMNS} FROM {LATEST_BY_TIME} ORDER BY temperature DESC NULLS FIRST, city"

LATEST_LEGACY_CONDITIONS = (
    f"SELECT city, {_CONDITION_COLUMNS} FROM {_LATEST_LEGACY_BY_ID} ORDER BY city"
)

HOTTEST_CITY = f"""
    SELECT city, country, temperature, description FROM {_LATEST_BY_ID}
    ORDER BY temperature DESC NULLS LAST, city LIMIT 1"""

WARM_CITIES = f"""
    SELECT city, temperature, description FROM {_LATEST_BY_ID} WHERE temperature > 25 ORDER BY temperature DESC, city"""

WIND_RANKING = f"""
    SELECT row_number() OVER (ORDER BY wind_speed DESC NULLS LAST, city) AS place, city, wind_speed, wind_deg,
        description
    FROM {_LATEST_BY_ID}"""

_HUMIDITY_ALERT_SELECT = "SELECT city, humidity, temperature, description, fetched_at WHERE humidity > 80 ORDER BY humidity DESC, city"

HUMIDITY_ALERT = f"FROM {LATEST_BY_TIME} {_HUMIDITY_ALERT_SELECT}"

LEGACY_HUMIDITY_ALERT = f"FROM {_LATEST_LEGACY_BY_ID} {_HUMIDITY_ALERT_SELECT}"

WIND_ALERT = f"""
    SELECT city, wind_speed, wind_deg, description, fetched_at FROM {LATEST_BY_TIME}
    WHERE wind_speed > 10 ORDER BY wind_speed DESC, city"""

EXTREMES = f"""
    SELECT extreme, city, temperature, description
    FROM (SELECT *, unnest(['Hottest', 'Coldest']) AS extreme FROM {LATEST_BY_TIME} WHERE temperature IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY extreme ORDER BY if(extreme = 'Hottest', -temperature, temperature), city) = 1"""

CITY_STATS = f"""
    SELECT city, country, {exact_mean("temperature", 1)} AS avg_temp, min(temperature) AS min_temp,
        max(temperature) AS max_temp, count(*) AS total_readings
    FROM weather_readings GROUP BY city, country ORDER BY avg_temp DESC NULLS FIRST, city, country NULLS FIRST"""

LEGACY_CITY_STATS = f"""
    SELECT city, country, {exact_mean("finite", 1)} AS avg_temp, {exact_round("min(finite)", 1)} AS min_temp,
        {exact_round("max(finite)", 1)} AS max_temp, count(*) AS total_readings
    FROM (SELECT *, if(isfinite(temperature), temperature, NULL) AS finite FROM weather_legacy)
    GROUP BY city, country ORDER BY avg_temp DESC NULLS LAST, city, country NULLS FIRST"""

COVERAGE = """
    SELECT city, count(*) AS total_fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
        (epoch_us(last_fetch) - epoch_us(first_fetch)) / 3600000000 AS hours_covered
    FROM weather_readings GROUP BY city ORDER BY city"""

LEGACY_COVERAGE = """
    SELECT city, count(*) AS total_fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM weather_legacy GROUP BY city ORDER BY city"""

CITY_TREND = """
    SELECT fetched_at, temperature, humidity, description FROM weather_readings
    WHERE city = 'Nairobi' ORDER BY fetched_at, id"""

HOURLY_TREND = f"""
    SELECT {HOUR_START} AS hour_start, {exact_mean("temperature", 2)} AS avg_temp,
        {exact_mean("humidity", 1)} AS avg_humidity
    FROM weather_readings WHERE city = 'Nairobi' AND fetched_at >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
    GROUP BY hour_start ORDER BY hour_start"""

TEMPERATURE_CHANGE = """
    SELECT city, first(temperature ORDER BY fetched_at, id) AS first_temp,
        last(temperature ORDER BY fetched_at, id) AS latest_temp, latest_temp - first_temp AS change_c
    FROM weather_readings GROUP BY city ORDER BY change_c DESC NULLS FIRST, city"""

BACKFILL_AUDIT = f"""
    SELECT city, stored.id AS stored_id, stored.fetched_at AS stored_at, stored.temperature AS stored_temp,
        newest.id AS newest_id, newest.fetched_at AS newest_at, newest.temperature AS newest_temp
    FROM {_LATEST_BY_ID} stored JOIN {LATEST_BY_TIME} newest USING (city) WHERE stored.id <> newest.id"""
