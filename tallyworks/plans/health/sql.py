"""The admissions queries restated in DuckDB SQL, for the tests to compare them with."""

from tallyworks.plans.health.admissions import COLUMN_TYPES, HEADER, SCHEMA

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,"\r\n]*)'
_SPLIT_RECORDS = f"""(
    SELECT record_no, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record_text || ',', '{_FIELD_PATTERN},', 1)
    ] AS fields
    FROM health_csv WHERE regexp_full_match(record_text, '({_FIELD_PATTERN},){{14}}{_FIELD_PATTERN}'))"""


def _matches_type(value: str, kind: str) -> str:
    return {
        "string": "true",
        "integer": f"regexp_full_match({value}, '-?[0-9]{{1,9}}')",
        "double": rf"regexp_full_match({value}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')",
        "date": f"(length({value}) = 10 AND CAST(TRY_CAST({value} AS DATE) AS VARCHAR) = {value})",
    }[kind]


_FIELDS = [
    (f"fields[{no + 1}]", SCHEMA.names[no], kind)
    for no, kind in enumerate(COLUMN_TYPES.values())
]

ADMISSIONS = f"""
    SELECT record_no, row_number() OVER (ORDER BY record_no) - 1 AS row_index,
        {", ".join(f"TRY_CAST({value} AS {kind}) AS {name}" for value, name, kind in _FIELDS)}
    FROM {_SPLIT_RECORDS}
    WHERE {" AND ".join(f"({value} IS NULL OR {_matches_type(value, kind)})" for value, _, kind in _FIELDS)}"""

FIRST_ADMISSIONS = (
    f"SELECT * EXCLUDE (row_index) FROM ({ADMISSIONS}) ORDER BY record_no LIMIT 10"
)

INFERRED_TYPES = f"""
    WITH headers AS (
        SELECT CAST(unnest(range(1, 16)) AS INTEGER) AS column_no, unnest({HEADER}) AS column_name
    ), kinds AS (
        SELECT column_no, CASE WHEN value IS NULL THEN 'empty' WHEN {_matches_type("value", "integer")} THEN 'int'
            WHEN {_matches_type("value", "double")} THEN 'double' WHEN {_matches_type("value", "date")} THEN 'date'
            ELSE 'text' END AS kind
        FROM (SELECT unnest(range(1, 16)) AS column_no, unnest(fields) AS value FROM {_SPLIT_RECORDS})
    ), counts AS (
        SELECT column_no, column_name, count(*) FILTER (kind = 'empty') AS n_empty,
            count(*) FILTER (kind = 'int') AS n_int, count(*) FILTER (kind = 'double') AS n_double,
            count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'text') AS n_text
        FROM headers LEFT JOIN kinds USING (column_no) GROUP BY ALL
    )
    SELECT column_no, column_name,
        CASE WHEN n_text > 0 OR (n_date > 0) = (n_int + n_double > 0) THEN 'string'
            WHEN n_date > 0 THEN 'date' WHEN n_double > 0 THEN 'double' ELSE 'int' END AS inferred_type,
        n_empty, n_int, n_double, n_date, n_text
    FROM counts"""
