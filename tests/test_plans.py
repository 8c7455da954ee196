"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import DataFrame

from tallyworks.operators.cooccurrence import pair_counts
from tallyworks.operators.csv_records import parse_records
from tallyworks.plans.campaign import queries as campaign
from tallyworks.plans.health import admissions
from tallyworks.plans.jobs import queries as jobs
from tallyworks.plans.weather import queries as weather
from tallyworks.plans.weather.ingest import get_rejected_responses
from tallyworks.sources.datasets import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_role_and_salary_filters_are_pushed_down_to_postings_scan(
    spark, sample_tables, plan_of
):
    roles_plan = plan_of(jobs.jobs_top_skills_by_role(spark, sample_tables))
    assert (
        "In(job_title_short" in roles_plan
        and "ReadSchema: struct<job_id:bigint,job_title_short:string>" in roles_plan
    )
    assert "LessThan(salary_year_avg,Infinity)" in plan_of(
        jobs.jobs_skill_salary_points(spark, sample_tables)
    )


def test_city_and_time_filters_are_pushed_down_to_readings_scan(
    spark, sample_tables, plan_of
):
    plan = plan_of(weather.weather_hourly_trend(spark, sample_tables))
    assert "EqualTo(city," in plan and "GreaterThanOrEqual(fetched_at," in plan


def test_latest_readings_apply_window_group_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    assert "row_number(), 1, Partial" in plan_of(
        weather.weather_latest_by_time(spark, sample_tables)
    )
    assert "row_number(), 1, Partial" in plan_of(
        weather.weather_wind_alert(spark, sample_tables)
    )


def test_filtering_on_validation_result_does_not_duplicate_parsing(
    spark, sample_tables, plan_of
):
    # The only other parser in these plans re-parses the JSON containers of the few bodies that fail the first parse.
    full_parse_expr = (
        "from_json(StructField(values,ArrayType(StructType(StructField(name,"
    )
    assert (
        plan_of(weather.weather_poll_outcomes(spark, sample_tables)).count(
            full_parse_expr
        )
        == 1
    )
    assert (
        plan_of(
            get_rejected_responses(
                read_table(spark, sample_tables, "weather_responses")
            )
        ).count(full_parse_expr)
        == 1
    )
    records_df = parse_records(
        read_table(spark, sample_tables, "health_csv"), "record_text", admissions.SCHEMA
    )
    assert (
        plan_of(records_df.filter("problem IS NULL")).count("regexp_extract_all") == 1
    )


def test_weather_extremes_uses_single_scan(spark, sample_tables, plan_of):
    extremes_df = weather.weather_extremes(spark, sample_tables)
    extremes_df.collect()
    assert (
        plan_of(extremes_df).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_sketch_queries_do_not_coalesce_scans_or_joins(
    spark, sample_tables, distributed, plan_of
):
    for query in (jobs.jobs_salary_median_approx, campaign.campaign_describe_approx):
        assert "Coalesce" not in plan_of(query(spark, sample_tables))


def test_pair_counts_avoids_join_and_tile_shuffle(spark, sample_tables, plan_of):
    plan = plan_of(
        pair_counts(
            read_table(spark, sample_tables, "skills_job_dim"),
            "job_id",
            "skill_id",
            5000,
        )
    )
    assert "Join" not in plan and "hashpartitioning(tile" not in plan


def test_explicit_settings_override_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
