"""Tests for loading and sampling admissions. All patients and malformed records are synthetic."""

import pytest

from tallyworks.errors import InvalidInputError
from tallyworks.plans.health import admissions, queries, sql
from tests.comparing import assert_rows, rows_of, run_sql
from tests.examples import table

RECORD = 'aLEX Example ,40,F,O+,Flu,2024-01-02,Kim Example,"Hill, and ""Dale""",Cover,-12.50,101,,2024-01-05,None,Clear'


@pytest.fixture
def records(spark):
    invalid_age_record = RECORD.replace("40", "forty")
    older_patient_record = RECORD.replace("40", "41")
    record_texts = {
        5: RECORD,
        7: invalid_age_record,
        70_000: RECORD,
        9: '"' + RECORD,
        8: older_patient_record,
    }
    return table(
        spark,
        "health_csv",
        [
            {"record_no": record_no, "record_text": text}
            for record_no, text in record_texts.items()
        ],
    )


def test_every_record_is_either_loaded_or_quarantined(records, root):
    result = admissions.load(records, root)
    admissions_df = result.read("admissions").select("record_no", "row_index", "age")
    assert_rows(admissions_df, [(5, 0, 40), (8, 1, 41), (70_000, 2, 40)])
    expected = [
        (7, RECORD.replace("40", "forty"), "age is not a valid int"),
        (9, '"' + RECORD, "wrong quoting"),
    ]
    assert_rows(result.read("rejects"), expected)


def test_get_first_admissions_skips_leading_invalid_records(spark):
    rows = [
        {"record_no": record_no, "record_text": RECORD if record_no >= 50 else "broken"}
        for record_no in range(60)
    ]
    assert_rows(
        admissions.get_first_admissions(table(spark, "health_csv", rows), 1).select(
            "record_no"
        ),
        [(50,)],
    )


def test_sample_raises_when_size_exceeds_valid_record_count(records, root):
    with pytest.raises(InvalidInputError, match="4 rows .* from 3"):
        admissions.sample(records, root, n=4)


def test_sample_contains_200_distinct_valid_records(spark, sample_tables):
    sampled_rows = rows_of(queries.health_sample(spark, sample_tables))
    valid_rows = set(
        rows_of(
            run_sql(
                sample_tables, f"SELECT * EXCLUDE (row_index) FROM ({sql.ADMISSIONS})"
            )
        )
    )
    assert [row[0] for row in sampled_rows] == list(range(200))
    assert len({row[1:] for row in sampled_rows} & valid_rows) == 200
