"""Read and write CSV files in the format spreadsheets and databases expect: header row, doubled quotes, no trimming."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.csv_records import merge_multiline_records
from tallyworks.operators.ranking import rank_rows
from tallyworks.sources.manifest import DEFAULT_PARTITION, TableChange, Manifest

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
_MANIFEST_KIND = "a CSV export"
_EXPORT_TABLE = "export"


@dataclass(frozen=True)
class ExportResult:
    """The output directory and row count of a completed CSV export."""

    folder: str
    rows: int


def export_csv(df: DataFrame, root: str) -> ExportResult:
    """Write ``df`` as CSV under ``root``, atomically replacing any previous export.

    Sort order is preserved when the files are read in name order. Nulls and empty strings are both written as an
    empty field.
    """
    manifest = Manifest(df.sparkSession, root, _MANIFEST_KIND)
    output_dir = manifest.new_folder(_EXPORT_TABLE)
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(**_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT).csv(
        manifest.root.locate(output_dir)
    )
    manifest.commit(
        TableChange(
            _EXPORT_TABLE,
            added={DEFAULT_PARTITION: output_dir},
            dropped=[DEFAULT_PARTITION],
        )
    )
    export = ExportResult(manifest.root.locate(output_dir), observation.get["rows"])
    log.info("Exported %d rows to %s", export.rows, export.folder)
    return export


def is_export_root(spark: SparkSession, root: str) -> bool:
    return Manifest(spark, root).marks["kind"] == _MANIFEST_KIND


def get_latest_export_path(spark: SparkSession, root: str) -> str | None:
    """Return the directory of the latest committed export under ``root``, or ``None`` if there is none."""
    return next(
        iter(Manifest(spark, root, _MANIFEST_KIND).folders(_EXPORT_TABLE)), None
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read trusted CSV files, inferring the schema if none is given. A malformed record fails the read.

    Files are not splittable in multiline mode. Pass ``multiline=False`` for large files with no embedded newlines.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_raw_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read untrusted CSV files as ``record_no`` and unparsed ``record_text``, for strict parsing downstream.

    Records are numbered from 1 across all files in name order, skipping header lines and blank lines. Files are read
    as plain text, so large files are split across tasks and a malformed record never affects other records.
    """
    # A single task reads each file block sequentially, so these ids follow line order within a block.
    line_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"), line_position.alias("origin")
    )
    lines_df = rank_rows(lines_df, ["origin"], name="line_no").select(
        "line_no", F.col("origin.file_path").alias("file"), "text"
    )

    record_text = F.regexp_replace("text", r"\r\z", "").alias("record_text")
    header_pattern = r"\uFEFF?" + ",".join(f'"?{re.escape(name)}"?' for name in header)
    records_df = merge_multiline_records(lines_df, len(header)).select(
        "line_no", record_text
    )
    records_df = records_df.filter(
        ~F.col("record_text").rlike(rf"\A(?:{header_pattern})?\z")
    )
    return rank_rows(records_df, ["line_no"], name="record_no").drop("line_no")
