import pytest

from tallyworks.cli import main
from tallyworks.sources.csv_files import read_csv
from tests.examples import make_reading, readings, make_response, make_responses_df


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv: str, status: int = 0) -> str:
        assert main(argv) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_weather_job_reads_paths_from_config(spark, configure, tmp_path, run):
    path_keys = ("store", "responses", "legacy", "export")
    configure({f"spark.tallyworks.weather.{key}": tmp_path / key for key in path_keys})
    make_responses_df(
        spark, make_response(1, "Alby"), make_response(2, body="")
    ).write.parquet(str(tmp_path / "responses"))

    assert "migrate: 0 rows" in run("weather", "--export", "--migrate")
    assert "ingest: 1 rows, 1 rejected, 0 skipped; the store holds 1" in run("weather")
    assert "Alby" in run("weather", "--query", "--export")
    export_outputs = [run("weather", "--export") for _ in range(2)]
    export_dir = run("results", str(tmp_path / "export")).strip()
    assert (
        "export: 1 rows" in export_outputs[1]
        and export_dir in export_outputs[1]
        and export_dir not in export_outputs[0]
    )
    assert read_csv(spark, export_dir).count() == 1
    assert "20.0" in run(
        "weather-report", "hourly_trend", "--city", "Alby", "--now", "2025-03-01 12:00"
    )
    assert "Alby" in run("weather-report", "warm_cities", "--warm-above", "19")
    assert "20.00" in run("weather-sql", "SELECT max(temperature) FROM latest_weather")
    assert run("weather-compact") == ""
    assert "bytes" in run("weather-size")
    assert "Purged 1 readings" in run("weather-purge", "1")
    assert "/data/readings-" in run("obsolete", str(tmp_path / "store"))


def test_weather_job_reports_missing_or_unreachable_store(configure, run):
    assert "spark.tallyworks.weather.store" in run("weather", status=1)
    configure({"spark.tallyworks.weather.store": ""})
    assert "Cannot reach nowhere://store" in run(
        "--set", "weather.store=nowhere://store", "weather", status=1
    )


def test_named_query_can_be_published_and_read_back(sample_tables, root, run):
    assert root in run("query", "jobs_title_demand", sample_tables, "--output", root)
    assert "Data Analyst" in run("results", root, "jobs_title_demand")


def test_stream_processes_available_data_and_prints_output_table(
    spark, tmp_path, root, run
):
    readings(spark, make_reading(1, "Alby", 0, 30)).write.parquet(
        str(tmp_path / "landing")
    )
    assert "warm" in run("weather-stream", "alerts", str(tmp_path / "landing"), root)


def test_preview_prints_selected_columns_of_input_table(sample_tables, run):
    assert "|preview_no|skill_id|" in run(
        "preview", sample_tables, "skills_job_dim", "--columns", "skill_id"
    )
