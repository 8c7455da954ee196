"""Load and sample admissions from raw records with ``record_no`` and unparsed ``record_text`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.csv_records import infer_types, parse_records
from tallyworks.operators.ranking import number_by_key
from tallyworks.operators.sampling import head, sample_exact
from tallyworks.session import cached, checkpoint_to_shared_dir
from tallyworks.sources.csv_files import export_csv, read_raw_records
from tallyworks.sources.datasets import build_schema
from tallyworks.sources.results import Results, publish

# Admissions CSV headers mapped to their data types, in file order.
COLUMN_TYPES = {
    "Name": "string",
    "Age": "integer",
    "Gender": "string",
    "Blood Type": "string",
    "Medical Condition": "string",
    "Date of Admission": "date",
    "Doctor": "string",
    "Hospital": "string",
    "Insurance Provider": "string",
    "Billing Amount": "double",
    "Room Number": "integer",
    "Admission Type": "string",
    "Discharge Date": "date",
    "Medication": "string",
    "Test Results": "string",
}
HEADER = list(COLUMN_TYPES)
SCHEMA = build_schema(
    **{
        header.lower().replace(" ", "_"): data_type
        for header, data_type in COLUMN_TYPES.items()
    }
)


def read_admission_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from admissions CSV files, which must start with the header row."""
    return read_raw_records(spark, path, HEADER)


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer each column's type from its values to reveal mismatches with the declared schema."""
    return infer_types(records_df, "record_text", HEADER)


def get_first_admissions(records_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` valid records, typed. Parse all input only if the first batch has too few valid rows."""
    first_batch_df = checkpoint_to_shared_dir(
        _select_valid(_parse_records(head(records_df, 10 * n, "record_no")))
    )
    return head(
        (
            first_batch_df
            if first_batch_df.count() >= n
            else _select_valid(_parse_records(records_df))
        ),
        n,
        "record_no",
    )


def load(records_df: DataFrame, output_path: str) -> Results:
    """Publish valid records as ``admissions``, with a zero-based ``row_index``, and invalid records as ``rejects``."""
    with cached(_parse_records(records_df)) as parsed_df:
        indexed_df = number_by_key(
            _select_valid(parsed_df), "record_no", "row_index", start=0
        )
        admissions_df = indexed_df.select("record_no", "row_index", *SCHEMA.names)
        return publish(
            output_path,
            {"admissions": admissions_df, "rejects": _select_rejects(parsed_df)},
        )


def sample(
    records_df: DataFrame, output_path: str, n: int = 200, seed: int = 42
) -> DataFrame:
    """Return a random sample of ``n`` valid records, deterministic for a given seed and ordered by ``sample_index``.

    The sample is exported as CSV with the original headers to ``<output_path>/sample``, and the invalid records are
    published at ``<output_path>/quarantine``.
    """
    with cached(
        _parse_records(records_df).select("record_no", "record_text", "problem")
    ) as validation_df:
        sampled_keys_df = sample_exact(
            validation_df.filter(F.isnull("problem")).select("record_no"),
            n,
            "record_no",
            seed,
        )
        publish(
            f"{output_path}/quarantine", {"rejects": _select_rejects(validation_df)}
        )
    # Only the validation results were cached, so re-parse the few sampled records.
    parsed_df = _parse_records(
        records_df.join(F.broadcast(sampled_keys_df), "record_no")
    )
    sample_df = checkpoint_to_shared_dir(
        head(parsed_df, n, "sample_index").select(
            "sample_index", "record_no", *SCHEMA.names
        )
    )
    export_csv(sample_df.select(*SCHEMA.names).toDF(*HEADER), f"{output_path}/sample")
    return sample_df


def _parse_records(records_df: DataFrame) -> DataFrame:
    """Parse records into typed fields and a ``problem`` column, keeping the raw text only for invalid records."""
    parsed_df = parse_records(records_df, "record_text", SCHEMA)
    return parsed_df.withColumn(
        "record_text", F.when(F.isnotnull("problem"), F.col("record_text"))
    )


def _select_valid(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("problem")).select("record_no", *SCHEMA.names)


def _select_rejects(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("problem")).select(
        "record_no", "record_text", F.col("problem").alias("reason")
    )
