"""Tests that retrying partially completed tasks does not affect output rows, IDs or counts."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyworks.plans.weather.ingest import ingest
from tallyworks.plans.weather.store import WeatherStore
from tallyworks.sources.csv_files import export_csv, read_csv
from tests.comparing import assert_rows
from tests.examples import make_response, make_responses_df


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_ingest_assigns_ids_and_counts_responses_once_on_retry(spark, root):
    responses_df = make_responses_df(
        spark,
        *[
            make_response(i * 30_000, http_status=200 if i % 4 else 500)
            for i in range(12)
        ],
    )
    store = WeatherStore(spark, root, views=False)
    result = ingest(store, fail_first_task_attempt(responses_df.repartition(2)))
    assert (result.readings.rows, result.rejects.rows) == (9, 3)
    valid_response_ids = [i * 30_000 for i in range(12) if i % 4]
    assert_rows(
        store.rows_of(result.readings).select("id", "response_id"),
        enumerate(valid_response_ids, start=1),
    )


def test_export_writes_and_counts_rows_once_on_retry(spark, root):
    export = export_csv(fail_first_task_attempt(spark.range(50, numPartitions=2)), root)
    assert export.rows == 50
    assert_rows(read_csv(spark, export.folder), [(row_id,) for row_id in range(50)])
