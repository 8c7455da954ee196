"""Tests for table storage, published results, input schema validation and the shared directory."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    StorageUnavailableError,
    InvalidInputError,
)
from tallyworks.session import (
    new_scratch_path,
    get_shared_dir,
    create_small_dataframe,
    staged_briefly,
)
from tallyworks.sources.datasets import read_table, build_schema, table_path
from tallyworks.sources.manifest import Manifest
from tallyworks.sources.store import Store, Table
from tests.comparing import assert_rows

SCHEMA = build_schema(key="long", value="string")
TABLE = Table("items", SCHEMA, partition_by="key % 3")


def items(spark, *rows):
    return create_small_dataframe(spark, rows, SCHEMA)


def upsert(store, *rows):
    def merge_by_key(existing_df, updates_df):
        return existing_df.join(
            updates_df, existing_df.key.eqNullSafe(updates_df.key), "left_anti"
        ).union(updates_df)

    store.merge("items", items(store.spark, *rows), merge_by_key)


@pytest.fixture
def store(spark, root) -> Store:
    store = Store(spark, root, TABLE)
    store.commit(
        store.stage("items", items(spark, (0, "a"), (1, "b"), (3, "c"), (None, "d")))
    )
    return store


def test_staged_rows_are_visible_only_after_commit(spark, root):
    store = Store(spark, root, TABLE)
    change = store.stage(
        "items", items(spark, (1, "a"), (2, "b")), greatest=F.max("key")
    )
    assert change.metrics == {"rows": 2, "greatest": 2}
    assert Store(spark, root, TABLE).read("items").isEmpty()

    store.commit(change, marks={"position": 7})
    reopened_store = Store(spark, root, TABLE)
    assert_rows(reopened_store.read("items"), [(1, "a"), (2, "b")])
    assert reopened_store.has_reached("position", 7) and not reopened_store.has_reached(
        "position", 8
    )


@pytest.mark.parametrize(
    "partition_by", [None, "key % 3", "date_from_unix_date(key % 3)"]
)
def test_each_file_is_sorted_by_declared_columns(spark, root, partition_by):
    store = Store(spark, root, Table("items", SCHEMA, partition_by, sort_by=["value"]))
    store.commit(
        store.stage(
            "items", items(spark, *[(key, str(key * 7919 % 100)) for key in range(100)])
        )
    )
    values_per_file = [
        pq.ParquetFile(file).read()["value"].to_pylist()
        for file in Path(root).rglob("*.parquet")
    ]
    assert sum(map(len, values_per_file)) == 100
    assert all(values == sorted(values) for values in values_per_file)


def test_upsert_rewrites_only_affected_partitions(spark, store):
    unaffected_dirs = store.manifest.folders("items", ["1"])
    upsert(store, (0, "new"), (0, "too"), (2, "added"), (None, "null"))
    assert_rows(
        store.read("items"),
        [(0, "new"), (0, "too"), (1, "b"), (2, "added"), (3, "c"), (None, "null")],
    )
    assert store.manifest.folders("items", ["1"]) == unaffected_dirs


def test_reopened_table_keeps_original_partitioning(spark, root, store):
    reopened_store = Store(spark, root, Table("items", SCHEMA, partition_by="key % 2"))
    upsert(reopened_store, (3, "new"))
    assert_rows(reopened_store.read("items").filter("key = 3"), [(3, "new")])


def test_reopening_table_with_different_schema_fails(spark, root):
    Store(spark, root, TABLE)
    with pytest.raises(ConfigurationError, match="other columns"):
        Store(spark, root, Table("items", build_schema(key="string", value="string")))


def test_conflicting_commit_fails_and_leaves_store_unchanged(spark, root, store):
    second_writer = Store(spark, root, TABLE)
    store.commit(marks={"first": True})
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(second_writer.stage("items", items(spark, (9, "lost"))))
    second_writer.manifest.refresh()
    assert (
        second_writer.manifest.marks["first"]
        and second_writer.read("items").count() == 4
    )


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark, store):
    store.commit(store.stage("items", items(spark, (6, "e"), (None, "f"))))
    unaffected_dirs = store.manifest.folders("items", ["1"])
    store.compact("items")
    assert [num_files for num_files, _ in store.file_stats("items").values()] == [
        1,
        1,
        1,
    ]
    assert store.manifest.folders("items", ["1"]) == unaffected_dirs
    assert_rows(
        store.read("items"),
        [(0, "a"), (1, "b"), (3, "c"), (6, "e"), (None, "d"), (None, "f")],
    )


def test_large_partition_is_compacted_into_files_near_target_size(spark, root):
    store = Store(spark, root, TABLE)
    target_bytes = 50_000
    for batch in range(9):
        batch_df = spark.range(batch * 250, batch * 250 + 250).selectExpr(
            "id * 3 AS key", "sha2(string(id), 256) AS value"
        )
        store.commit(store.stage("items", batch_df))
    store.compact("items", target_bytes)
    (partition_dir,) = store.manifest.folders("items")
    file_sizes = [file.stat().st_size for file in Path(partition_dir).glob("*.parquet")]
    assert len(file_sizes) > 2 and all(
        target_bytes / 2 < size < 1.5 * target_bytes for size in file_sizes
    )
    store.compact("items", target_bytes)
    assert (
        store.manifest.folders("items") == [partition_dir]
        and store.read("items").distinct().count() == 2250
    )


def test_reclaim_deletes_only_obsolete_directories_from_current_run(spark, root, store):
    (previous_run_dir,) = store.manifest.folders("items", ["1"])
    current_store = Store(spark, root, TABLE)
    upsert(current_store, (1, "second"))
    (current_run_dir,) = current_store.manifest.folders("items", ["1"])
    upsert(current_store, (1, "third"))

    pending_change = current_store.stage(
        "items", items(spark, (2, "not committed yet"))
    )
    current_store.manifest.reclaim()
    current_store.commit(pending_change)
    assert Path(previous_run_dir).exists() and not Path(current_run_dir).exists()
    assert current_store.manifest.obsolete_folders() == [previous_run_dir]
    assert current_store.read("items").count() == 5


def test_unmanaged_directories_are_never_reported_as_obsolete(spark, root):
    Path(root, "data", "invoices").mkdir(parents=True)
    with pytest.raises(InvalidInputError, match="no manifest"):
        Manifest(spark, root).obsolete_folders()
    assert Store(spark, root, TABLE).manifest.obsolete_folders() == []


def test_unreachable_store_error_includes_location(spark, tmp_path):
    (tmp_path / "file").write_text("")
    for location in ("nowhere://bucket/store", f"{tmp_path}/file/store"):
        with pytest.raises(StorageUnavailableError, match=f"Cannot reach {location}"):
            Store(spark, location, TABLE)


def test_read_table_rejects_input_missing_declared_column(spark, root):
    spark.range(1).toDF("job_id").write.parquet(table_path(root, "skills_job_dim"))
    with pytest.raises(InvalidInputError, match="skill_id"):
        read_table(spark, root, "skills_job_dim", verify=True)


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with staged_briefly(spark.range(3), "work") as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()


def test_cluster_requires_configured_shared_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
