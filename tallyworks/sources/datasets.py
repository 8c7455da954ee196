"""Input table schemas and the Parquet readers that apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.errors import InvalidInputError


def build_schema(**columns: str) -> StructType:
    """Build a schema from column names and Spark's JSON type names. Does not require an active session."""
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


def _build_readings_schema(measure: str, time: str) -> StructType:
    return build_schema(
        id="long",
        city="string",
        country="string",
        temperature=measure,
        feels_like=measure,
        temp_min=measure,
        temp_max=measure,
        humidity="integer",
        pressure="integer",
        wind_speed=measure,
        wind_deg="integer",
        description="string",
        visibility="integer",
        cloudiness="integer",
        sunrise="string",
        sunset="string",
        fetched_at=time,
    )


SCHEMAS = {
    "weather_cities": build_schema(list_no="long", city_query="string"),
    "weather_responses": build_schema(
        response_id="long",
        city_query="string",
        fetched_at="timestamp",
        http_status="integer",
        transport_error="string",
        body="string",
    ),
    "weather_readings": _build_readings_schema(
        measure="decimal(5,2)", time="timestamp"
    ),
    "weather_legacy": _build_readings_schema(measure="double", time="string"),
    "job_postings_fact": build_schema(
        job_id="long",
        company_id="long",
        job_title="string",
        job_title_short="string",
        job_work_from_home="boolean",
        salary_year_avg="double",
    ),
    "skills_job_dim": build_schema(job_id="long", skill_id="long"),
    "skills_dim": build_schema(skill_id="long", skills="string", type="string"),
    "company_dim": build_schema(company_id="long", name="string"),
    "campaign_features": build_schema(
        row_id="long",
        age="integer",
        job="string",
        marital="string",
        education="string",
        in_default="string",
        balance="double",
        housing="string",
        loan="string",
        contact="string",
        day_of_week="integer",
        month="string",
        duration="integer",
        campaign="integer",
        pdays="integer",
        previous="integer",
        poutcome="string",
    ),
    "campaign_targets": build_schema(row_id="long", y="string"),
    "health_csv": build_schema(record_no="long", record_text="string"),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(
    spark: SparkSession, path: str, table: str, verify: bool = False
) -> DataFrame:
    """Read Parquet data with the schema declared for ``table``.

    A type mismatch fails the scan, but a missing column is silently read as nulls. Set ``verify`` to check a file
    footer first and raise ``InvalidInputError`` if any columns are missing.
    """
    schema = SCHEMAS[table]
    if verify:
        actual_columns = spark.read.parquet(path).columns
        if missing_columns := [
            name for name in schema.names if name not in actual_columns
        ]:
            raise InvalidInputError(
                f"{path} lacks the {table} columns {missing_columns}"
            )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(
    spark: SparkSession, data_dir: str, table: str, verify: bool = False
) -> DataFrame:
    """Read one of the declared input tables from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table, verify)
