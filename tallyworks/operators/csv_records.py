"""Strict parsing and type inference for raw CSV records, stored one per row.

Spark's CSV parser tolerates malformed quoting, padded numbers and loosely formatted dates. These operators accept only
well-formed records and report a validation error for the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.clock import DAY_PATTERN
from tallyworks.functions.values import column, evaluate_once
from tallyworks.operators.joins import join_many_to_one
from tallyworks.operators.ranking import rank_rows, running_total
from tallyworks.operators.reshape import repartition_small_input
from tallyworks.session import create_small_dataframe

# A field is either quoted, with inner quotes doubled, or free of commas, quotes and line breaks. The possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_VALUE_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\r\n]*+'
_FIELD_PATTERN = rf"\G({_VALUE_PATTERN}),"

# Accepted format for each type, in type inference order.
_TYPE_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "date": DAY_PATTERN,
}


def merge_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Reassemble records split by quoted line breaks. Each record keeps the ``line_no`` of its first line.

    ``lines`` must contain a consecutive ``line_no``, ``file`` and ``text``. A line with an odd number of quotes is
    merged with the lines through the next such line, but only if together they form a valid record of ``num_fields``
    fields and none is valid on its own. All other lines remain separate records, so an unbalanced quote cannot corrupt
    another record.
    """
    is_record = F.col("text").rlike(
        rf"\A(?:(?:{_VALUE_PATTERN}),){{{num_fields - 1}}}(?:{_VALUE_PATTERN})\r?\z"
    )
    quote_parity = (F.regexp_count("text", F.lit('"')) % 2).cast("long")
    fragments = running_total(
        lines.filter(~is_record).withColumn("is_odd", quote_parity),
        [],
        ["line_no"],
        F.col("is_odd"),
    )

    # Span n runs from the n-th line with an odd quote count to the next, so each such line belongs to two spans.
    span_lines = fragments.withColumn(
        "span", F.explode(F.sequence(F.col("running") - F.col("is_odd"), "running"))
    )
    first_line = F.min("line_no")
    last_line = F.max("line_no")
    is_contiguous = (
        (F.sum("is_odd") == 2)
        & (last_line - first_line + 1 == F.count("*"))
        & (F.min("file") == F.max("file"))
    )
    contiguous_spans = (
        span_lines.groupBy("span")
        .agg(is_contiguous.alias("is_unbroken"))
        .filter("is_unbroken")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    spans = span_lines.join(contiguous_spans, "span", "left_semi").groupBy("span")
    spans = spans.agg(
        first_line.alias("line_no"), last_line.alias("last"), merged_text.alias("text")
    ).filter(is_record)

    # Adjacent spans overlap by one line, so keep only every other span in each consecutive chain.
    chained = rank_rows(spans, ["span"]).withColumn(
        "chain", F.col("span") - F.col("place")
    )
    chain_starts = chained.groupBy("chain").agg(F.min("span").alias("start"))
    merged = join_many_to_one(chained, chain_starts, ["chain"]).filter(
        (F.col("span") - F.col("start")) % 2 == 0
    )
    unmerged = fragments.join(
        merged.select(F.explode(F.sequence("line_no", "last")).alias("line_no")),
        "line_no",
        "left_anti",
    )
    single_line, merged, unmerged = (
        df.select("line_no", "text")
        for df in (lines.filter(is_record), merged, unmerged)
    )
    return single_line.union(merged).union(unmerged)


def parse_records(records: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Add the fields of ``schema`` (string, int, double or date) and ``problem``, which is null for a valid record.

    Empty fields, quoted or not, become null. Whitespace is not trimmed.
    """
    raw_values, typed_values, type_errors = {}, {}, []
    for index, field in enumerate(schema):
        name = field.name
        dtype = field.dataType.simpleString()
        raw_col = f"_text{index}"
        raw_values[raw_col] = _unquote(F.get("_fields", index))
        typed_values[name] = (
            F.col(raw_col) if dtype == "string" else _cast_field(F.col(raw_col), dtype)
        )
        if dtype != "string":
            type_errors.append(
                F.when(
                    F.isnotnull(raw_col) & column(name).isNull(),
                    f"{name} is not a valid {dtype}",
                )
            )
    parsed = (
        _split_fields(records, text_col, len(schema))
        .withColumns(raw_values)
        .withColumns(typed_values)
    )
    error = evaluate_once(F.coalesce("problem", *type_errors))
    return parsed.select(
        *records.columns, *map(column, schema.names), error.alias("problem")
    )


def infer_types(records: DataFrame, text_col: str, header: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits each column, and count its empty, int, double, date and text values.

    Uses every record with valid quoting and the expected number of fields.
    """
    value = F.col("value")
    value_type = F.when(value.isNull(), "empty")
    for name in _TYPE_PATTERNS:
        value_type = value_type.when(_cast_field(value, name).isNotNull(), name)
    type_names = ["empty", *_TYPE_PATTERNS, "text"]
    counts = (
        _split_fields(records, text_col, len(header))
        .filter(F.col("problem").isNull())
        .select(F.posexplode("_fields").alias("index", "field"))
        .withColumn("value", _unquote(F.col("field")))
        .groupBy("index", value_type.otherwise("text").alias("kind"))
        .count()
    )
    type_counts = {(index, dtype): count for index, dtype, count in counts.collect()}

    rows = []
    for index, name in enumerate(header):
        observed_types = {
            dtype for dtype in type_names[1:] if (index, dtype) in type_counts
        }
        rows.append(
            (
                index + 1,
                name,
                _narrowest_type(observed_types),
                *[type_counts.get((index, dtype), 0) for dtype in type_names],
            )
        )
    schema = "column_no int, column_name string, inferred_type string, " + ", ".join(
        f"n_{dtype} long" for dtype in type_names
    )
    return create_small_dataframe(records.sparkSession, rows, schema)


def _narrowest_type(observed_types: set[str]) -> str:
    if observed_types == {"int", "double"}:
        return "double"
    return next((name for name in _TYPE_PATTERNS if observed_types == {name}), "string")


def _split_fields(records: DataFrame, text_col: str, num_fields: int) -> DataFrame:
    """Add ``_fields`` (still quoted) and ``problem``, which reports malformed quoting or a wrong field count."""
    record = F.coalesce(text_col, F.lit(""))
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    # Matching stops at the first malformed field, in which case rejoining the fields does not reproduce the record.
    is_fully_parsed = F.array_join("_fields", ",") == record
    count_error = F.concat(
        F.lit(f"expected {num_fields} fields, found "), F.size("_fields")
    )
    error = F.when(~is_fully_parsed, "wrong quoting").when(
        F.size("_fields") != num_fields, count_error
    )
    return (
        repartition_small_input(records)
        .withColumn("_fields", evaluate_once(fields))
        .withColumn("problem", error)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(value: Column, dtype: str) -> Column:
    return F.when(value.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), value.try_cast(dtype))
