"""Tests for strict CSV record parsing and CSV file I/O. All malformed records are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from tallyworks.operators.csv_records import infer_types, parse_records
from tallyworks.session import create_small_dataframe
from tallyworks.sources.csv_files import (
    get_latest_export_path,
    export_csv,
    read_csv,
    read_raw_records,
)
from tallyworks.sources.datasets import build_schema
from tests.comparing import assert_rows, rows_of
from tests.examples import timestamp_at, stop_at_commit

SCHEMA = build_schema(name="string", age="integer", bill="double", day="date")
EDGE_CASE_STRINGS = [
    " pad ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    'c\\"d',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "#",
    "żół",
    "NaN",
]


def make_records_df(spark, texts):
    return create_small_dataframe(spark, list(enumerate(texts)), "no long, text string")


def parse(spark, texts, schema=SCHEMA):
    return [
        row[2:]
        for row in sorted(
            rows_of(parse_records(make_records_df(spark, texts), "text", schema))
        )
    ]


def test_parse_records_round_trips_csv_writer_output(spark):
    rng = random.Random(7)
    rows = [
        ["".join(rng.choices('a ,"\\\n\ré', k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(400)
    ]
    rows.append(['x"y,' * 100_000, "z" * 400_000, ""])
    texts = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        texts.append(buffer.getvalue().removesuffix("\r\n"))
    expected = [(*[field or None for field in row], None) for row in rows]
    assert (
        parse(spark, texts, build_schema(a="string", b="string", c="string"))
        == expected
    )


def test_typed_fields_may_be_quoted_or_empty(spark):
    assert parse(spark, ['null,"-007",-1.5e3,"2024-02-29"', ',"",,']) == [
        ("null", -7, -1500.0, date(2024, 2, 29), None),
        (None, None, None, None, None),
    ]


def test_invalid_records_report_parse_error(spark):
    texts_by_error = {
        "wrong quoting": [
            'a"b,1,1,',
            '"a"b,1,1,',
            '"a,1,1,',
            ' "a",1,1,',
            "a\nb,1,1,",
            'a,1,1,,"',
            "a,1,1,\n",
        ],
        "expected 4 fields, found 1": ["", None],
        "expected 4 fields, found 5": ["a,1,1,,"],
        "age is not a valid int": [
            "a, 1,1,",
            "a,+1,1,",
            "a,1.0,1,",
            "a,1234567890,1,",
            "a,١,1,",
            'a,"1\n",1,',
        ],
        "bill is not a valid double": ["a,1,NaN,", "a,1,.5,", "a,1,5.,", "a,1,1d,"],
        "day is not a valid date": [
            "a,1,1,2023-02-29",
            "a,1,1,2023-2-01",
            "a,1,1,2023-02-01T",
            "a,1,1,0000-01-01",
        ],
    }
    cases = {text: error for error, texts in texts_by_error.items() for text in texts}
    assert dict(zip(cases, [row[-1] for row in parse(spark, list(cases))])) == cases


def test_infer_types_falls_back_to_string_on_single_incompatible_value(spark):
    texts = ["1,1,2020-01-01,1,,1", '"2",2.5,,2020-01-01,"", 2', "too,short"]
    assert_rows(
        infer_types(make_records_df(spark, texts), "text", list("abcdef")),
        [
            (1, "a", "int", 0, 2, 0, 0, 0),
            (2, "b", "double", 0, 1, 1, 0, 0),
            (3, "c", "date", 1, 0, 0, 1, 0),
            (4, "d", "string", 0, 1, 0, 1, 0),
            (5, "e", "string", 2, 0, 0, 0, 0),
            (6, "f", "string", 0, 1, 0, 0, 1),
        ],
    )


def test_export_preserves_row_order_and_text_for_standard_csv_readers(
    spark, root, distributed
):
    rows = [
        (text, i, timestamp_at(i + 1e-6 / 3600))
        for i, text in enumerate([*EDGE_CASE_STRINGS, "", None])
    ]
    df = create_small_dataframe(
        spark, rows, "`Free Text` string, no long, time timestamp"
    )
    export = export_csv(df.orderBy(F.desc("no")), root)

    exported_rows = []
    part_files = sorted(Path(export.folder).glob("*.csv"))
    for path in part_files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == ["Free Text", "no", "time"]
        exported_rows += data_rows
    assert len(part_files) > 1 and export.rows == len(rows)
    assert [row[:2] for row in exported_rows] == [
        [text or "", str(i)] for text, i, _ in reversed(rows)
    ]
    assert exported_rows[-1][2] == "2025-03-01 00:00:00.000001+00:00"
    assert_rows(
        read_csv(spark, export.folder, df.schema),
        [(text or None, *rest) for text, *rest in rows],
    )


def test_only_committed_export_replaces_previous_export(spark, root):
    assert get_latest_export_path(spark, root) is None
    export_csv(spark.range(5), root)
    with stop_at_commit():
        export_csv(spark.range(4), root)
    assert read_csv(spark, get_latest_export_path(spark, root)).count() == 5
    export_csv(spark.range(2), root)
    assert_rows(read_csv(spark, get_latest_export_path(spark, root)), [(0,), (1,)])
    assert export_csv(spark.range(5).filter("id < 0").orderBy("id"), root).rows == 0


def test_read_raw_records_preserves_text_and_order(spark, tmp_path, any_size):
    (tmp_path / "1.csv").write_bytes(
        '\ufeffFull Name,Age\r\n"two\r\nlines",1\r\nst"ray,2\r\n\r\n"a,b"\r\n'.encode()
    )
    (tmp_path / "2.csv").write_bytes(b'"Full Name","Age"\n padded ,\nx,3,4')
    texts = ['"two\r\nlines",1', 'st"ray,2', '"a,b"', " padded ,", "x,3,4"]
    assert_rows(
        read_raw_records(spark, str(tmp_path), ["Full Name", "Age"]),
        enumerate(texts, start=1),
    )


def test_read_raw_records_preserves_order_and_embedded_newlines_across_partitions(
    spark, tmp_path, configure, distributed
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    rng, texts = random.Random(3), []
    for _ in range(400):
        fields = [
            "".join(rng.choices(["a", ",", '""', "\n", "\r\n"], k=rng.randint(0, 4)))
            for _ in range(6)
        ]
        texts.append(",".join(f'"{field}"' for field in fields))
    (tmp_path / "large.csv").write_bytes("\n".join(["a,b,c,d,e,f", *texts]).encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    assert_rows(
        read_raw_records(spark, str(tmp_path), list("abcdef")),
        enumerate(texts, start=1),
    )


def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path):
    texts = [
        "a,1",
        '"unclosed,2',
        "b,3",
        'unopened",4',
        '"unclosed,5',
        '"two\n\nlines",6',
        "c,7",
        '"last,8',
    ]
    (tmp_path / "1.csv").write_text("\n".join(["Name,Age", *texts]))
    (tmp_path / "2.csv").write_text('next file",9')
    assert_rows(
        read_raw_records(spark, str(tmp_path), ["Name", "Age"]),
        enumerate([*texts, 'next file",9'], start=1),
    )
