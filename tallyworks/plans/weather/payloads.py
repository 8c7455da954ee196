"""Validate weather service responses and flatten their JSON payloads into readings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.clock import clock_label
from tallyworks.functions.values import evaluate_once, finite_or_null
from tallyworks.operators.reshape import repartition_small_input
from tallyworks.plans.weather.layouts import TYPED_LAYOUT, ReadingsLayout


class PayloadField(NamedTuple):
    column: str
    path: str
    kind: str


# The payload fields that make up a reading. All others are ignored.
PAYLOAD_FIELDS = (
    PayloadField("city", "name", "string"),
    PayloadField("country", "sys.country", "string"),
    PayloadField("temperature", "main.temp", "number"),
    PayloadField("feels_like", "main.feels_like", "number"),
    PayloadField("temp_min", "main.temp_min", "number"),
    PayloadField("temp_max", "main.temp_max", "number"),
    PayloadField("humidity", "main.humidity", "int"),
    PayloadField("pressure", "main.pressure", "int"),
    PayloadField("wind_speed", "wind.speed", "number"),
    PayloadField("wind_deg", "wind.deg", "int"),
    PayloadField("description", "weather[0].description", "string"),
    PayloadField("visibility", "visibility", "int"),
    PayloadField("cloudiness", "clouds.all", "int"),
    PayloadField("sunrise", "sys.sunrise", "bigint"),
    PayloadField("sunset", "sys.sunset", "bigint"),
)

# Read values as variants to preserve their JSON type and original digits. With string and decimal types, the parser
# would coerce the number 5 to a name and the string "5" to a temperature.
PAYLOAD_SCHEMA = """
    name variant,
    visibility variant,
    main struct<
        temp variant, feels_like variant, temp_min variant, temp_max variant, humidity variant, pressure variant>,
    wind struct<speed variant, deg variant>,
    clouds struct<all variant>,
    sys struct<country variant, sunrise variant, sunset variant>,
    weather array<struct<description variant>>"""

# Allowed types for the payload's containers (nested objects and arrays), as reported by schema_of_variant.
_OBJECT_TYPE_PATTERN = "^(OBJECT|VOID)"
_CONTAINER_TYPE_PATTERNS = {
    **dict.fromkeys(["main", "wind", "clouds", "sys"], _OBJECT_TYPE_PATTERN),
    "weather": "^(ARRAY<(OBJECT|VOID)|VOID)",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_responses(
    responses: DataFrame, layout: ReadingsLayout = TYPED_LAYOUT
) -> DataFrame:
    """Parse each response into reading columns, setting ``reason`` and ``detail`` for invalid responses.

    The reason is ``http`` for a status of 400 to 599, ``connection`` if the service was unreachable, and otherwise
    ``other``. JSON nulls are treated as missing values. Malformed responses never fail the job.
    """
    # The parser stops after the first value. Wrap the body in an array followed by its hash to detect trailing content.
    wrapped_json = F.concat(
        F.lit('{"values":['), "body", F.lit('],"seal":'), F.xxhash64("body"), F.lit("}")
    )
    envelope = F.from_json(
        wrapped_json,
        f"values array<struct<{PAYLOAD_SCHEMA}>>, seal long, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    raw_columns = {
        f"raw_{field.column}": F.expr(_field_path_sql(field.path))
        for field in PAYLOAD_FIELDS
    }

    is_http_error = F.col("http_status").between(400, 599)
    detail = (
        F.when(is_http_error, F.concat(F.lit("HTTP status "), "http_status"))
        .when(
            F.isnotnull("transport_error"),
            F.concat(F.lit("no answer: "), "transport_error"),
        )
        .when(_has_invalid_structure(), "the body is not JSON of the expected shape")
        .otherwise(_first_validation_error())
    )
    reason = (
        F.when(is_http_error, "http")
        .when(F.col("transport_error") == "connection", "connection")
        .when(F.isnotnull("detail"), "other")
    )
    return (
        repartition_small_input(responses)
        .withColumn("envelope", evaluate_once(envelope))
        .withColumns({**raw_columns, "containers": _reparse_containers(wrapped_json)})
        .withColumns(
            {field.column: _extract_field(field, layout) for field in PAYLOAD_FIELDS}
        )
        .withColumn("detail", evaluate_once(detail))
        .withColumns(
            {
                "reason": reason,
                **{name: clock_label(F.col(name)) for name in ("sunrise", "sunset")},
            }
        )
        .drop("envelope", "containers", *raw_columns)
    )


def _field_path_sql(path: str) -> str:
    """Build the SQL expression for a payload field. Unlike indexing, ``get`` returns null for an empty array."""
    prefix, index_token, suffix = path.partition("[0]")
    field_sql = f"get(envelope.values, 0).{prefix}"
    return f"get({field_sql}, 0){suffix}" if index_token else field_sql


def _extract_field(field: PayloadField, layout: ReadingsLayout) -> Column:
    """Cast a field to its column type, returning null if it is missing, has the wrong type or is out of range."""
    raw_column = f"raw_{field.column}"
    if field.kind == "string":
        return F.expr(
            f"if(schema_of_variant({raw_column}) = 'STRING', cast({raw_column} AS string), NULL)"
        )
    if field.kind == "number":
        data_type = layout.schema[field.column].dataType
        return finite_or_null(F.to_json(raw_column).try_cast(data_type), data_type)
    return F.expr(
        f"if(schema_of_variant({raw_column}) = 'BIGINT', try_cast(to_json({raw_column}) AS {field.kind}), NULL)"
    )


def _reparse_containers(wrapped_json: Column) -> Column:
    """Reparse the containers of corrupt records as variants, so only the last value of a duplicate key is validated.
    The parser flags a container of the wrong type as corrupt even when a later duplicate key overrides it.
    """
    containers_ddl = ", ".join(f"{name} variant" for name in _CONTAINER_TYPE_PATTERNS)
    reparsed = F.from_json(
        wrapped_json,
        f"values array<struct<{containers_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        F.isnotnull("envelope.corrupt") & F.isnotnull("envelope.seal"), reparsed
    )


def _has_invalid_structure() -> Column:
    error_conditions = [
        "size(envelope.values) IS DISTINCT FROM 1",
        "envelope.seal IS DISTINCT FROM xxhash64(body)",
        "containers.corrupt IS NOT NULL",
    ]
    for name, type_pattern in _CONTAINER_TYPE_PATTERNS.items():
        error_conditions.append(
            f"schema_of_variant(get(containers.values, 0).{name}) NOT RLIKE '{type_pattern}'"
        )
    return F.expr(" OR ".join(error_conditions))


def _first_validation_error() -> Column:
    error_conditions = {
        "weather is an empty list": f"size({_field_path_sql('weather')}) = 0",
        **{
            f"{path} has the wrong type or is out of range": f"{name} IS NULL AND to_json(raw_{name}) <> 'null'"
            for name, path, _ in PAYLOAD_FIELDS
        },
        "name is missing": "city IS NULL",
    }
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{message}'"
            for message, condition in error_conditions.items()
        )
        + " END"
    )
