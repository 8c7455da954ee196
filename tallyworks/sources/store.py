"""Partitioned Parquet tables that support append, merge and purge operations."""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.errors import ConfigurationError
from tallyworks.session import create_small_dataframe, staged_briefly
from tallyworks.sources.manifest import DEFAULT_PARTITION, TableChange, Manifest

PARTITION_COLUMN = "part"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DEFAULT_BUCKETS = 16
TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition_by`` is a SQL expression for the partition value (a date, number or simple
    string); ``sort_by`` sorts the rows within each file, so that filters on those columns can skip row groups.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()


def hash_buckets(key: str, num_buckets: int) -> str:
    """Return a ``partition_by`` expression that hash-partitions a table by ``key``."""
    return f"pmod(xxhash64({key}), {num_buckets})"


class Store:
    """A set of tables under one root, created if missing. Changes are staged first, then committed atomically.

    A table's schema and partitioning are fixed at creation. Only one writer at a time is supported; a concurrent
    writer fails on commit.
    """

    def __init__(self, spark: SparkSession, root: str, *tables: Table):
        self.spark = spark
        self.manifest = Manifest(spark, root, "a store")
        self._tables = {table.name: table for table in tables}
        existing = self.manifest.marks.get("definitions", {})
        declared = {
            table.name: {
                "schema": table.schema.simpleString(),
                "partition_by": table.partition_by,
            }
            for table in tables
        }
        for name in declared.keys() & existing.keys():
            if declared[name]["schema"] != existing[name]["schema"]:
                raise ConfigurationError(
                    f"The table {name} at {root} has other columns: {existing[name]['schema']}"
                )
        if declared.keys() - existing.keys():
            self.manifest.commit(marks={"definitions": declared | existing})
        self._partitioning = {
            name: definition["partition_by"]
            for name, definition in (declared | existing).items()
        }

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of a table, optionally limited to ``partitions``."""
        return self._scan(table, self.manifest.folders(table, partitions))

    def rows_of(self, change: TableChange) -> DataFrame:
        """Read the rows written by ``change``."""
        return self._scan(
            change.table,
            [self.manifest.root.locate(path) for path in change.added.values()],
        )

    def has_reached(self, mark: str, offset: int) -> bool:
        """Return whether the committed high-water mark named ``mark`` is at least ``offset``."""
        return mark in self.manifest.marks and self.manifest.marks[mark] >= offset

    def stage(
        self,
        table: str,
        rows: DataFrame,
        replacing: Collection[str] = (),
        **metrics: Column,
    ) -> TableChange:
        """Write ``rows`` as a change that is invisible until committed. ``metrics`` are observed during the write."""
        # Rebalancing splits large partitions across tasks and coalesces small ones into few files.
        rebalance_keys = [PARTITION_COLUMN] if self._partitioning[table] else []
        return self._write(
            table,
            self._placed(table, rows).hint("rebalance", *rebalance_keys),
            replacing,
            metrics,
        )

    def commit(
        self, *changes: TableChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        self.manifest.commit(*changes, marks=marks)

    def merge(
        self,
        table: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        Other partitions are neither read nor written.
        """
        with staged_briefly(updates_df, "updates") as updates_df:
            partitions_df = updates_df.select(
                self._partition(table).alias(PARTITION_COLUMN)
            ).distinct()
            affected = [
                name or NULL_PARTITION
                for (name,) in partitions_df.select(
                    partitions_df[0].cast("string")
                ).collect()
            ]
            self.commit(
                self.stage(
                    table,
                    merge_fn(self.read(table, affected), updates_df),
                    replacing=affected,
                ),
                marks=marks,
            )

    def file_stats(self, table: str) -> dict[str, tuple[int, int]]:
        """Return the file count and total size in bytes of each partition, using only file listings."""
        if not (paths := self.manifest.folders(table)):
            return {}
        files_df = self.spark.read.format("binaryFile").load(paths)
        grouped = files_df.groupBy(
            F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1)
        )
        return {
            name: (count, size)
            for name, count, size in grouped.agg(
                F.count("*"), F.sum("length")
            ).collect()
        }

    def compact(
        self, table: str, target_bytes: int = TARGET_FILE_BYTES, spare_files: int = 0
    ) -> None:
        """Compact fragmented partitions into files of about ``target_bytes``. A partition is fragmented if it has more
        than ``ceil(2 * size / target_bytes) + spare_files`` files.

        Compacted files are smaller than their inputs combined, so this repeats while the file count keeps decreasing.
        """
        previous_counts: dict[str, int] = {}
        while fragmented := {
            name: (count, size)
            for name, (count, size) in self.file_stats(table).items()
            if math.ceil(2 * size / target_bytes) + spare_files
            < count
            < previous_counts.get(name, math.inf)
        }:
            previous_counts |= {name: count for name, (count, _) in fragmented.items()}
            # A partition that fits in one file goes to one task. Larger ones are range-partitioned evenly by row count.
            large_partitions = {
                name: size
                for name, (_, size) in fragmented.items()
                if size > target_bytes
            }
            small_df = self._placed(
                table, self.read(table, fragmented.keys() - large_partitions)
            )
            large_df = self._placed(table, self.read(table, large_partitions))
            num_files = sum(
                math.ceil(size / target_bytes) for size in large_partitions.values()
            )
            repartitioned_df = large_df.repartitionByRange(
                max(num_files, 1), PARTITION_COLUMN, F.xxhash64(*large_df.columns)
            )
            self.commit(
                self._write(
                    table,
                    small_df.repartition(PARTITION_COLUMN).union(repartitioned_df),
                    fragmented,
                    {},
                )
            )

    def _placed(self, table: str, rows: DataFrame) -> DataFrame:
        schema = self._tables[table].schema
        return (
            rows.select(*schema.names)
            .to(schema)
            .withColumn(PARTITION_COLUMN, self._partition(table))
        )

    def _write(
        self,
        table: str,
        shuffled_df: DataFrame,
        replacing: Collection[str],
        metrics: Mapping[str, Column],
    ) -> TableChange:
        output_dir = self.manifest.new_folder(table)
        observation = Observation()
        # Observe metrics after the shuffle, in the final stage, so that retried tasks are not double-counted.
        (
            shuffled_df.observe(
                observation,
                F.count("*").alias("rows"),
                *[agg.alias(name) for name, agg in metrics.items()],
            )
            .sortWithinPartitions(PARTITION_COLUMN, *self._tables[table].sort_by)
            .write.partitionBy(PARTITION_COLUMN)
            .parquet(self.manifest.root.locate(output_dir))
        )
        partition_dirs = self.manifest.root.children(output_dir)
        added = {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{output_dir}/{name}"
            for name in partition_dirs
        }
        return TableChange(table, added, replacing, metrics=observation.get)

    def _partition(self, table: str) -> Column:
        return (
            F.expr(self._partitioning[table])
            if self._partitioning[table]
            else F.lit(DEFAULT_PARTITION)
        )

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        schema = self._tables[table].schema
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )
