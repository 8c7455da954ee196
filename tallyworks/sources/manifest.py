"""Atomic commits for Spark output directories.

Plain Parquet and CSV directories are not transactional: an interrupted overwrite loses the old data and leaves the
new data incomplete. Every write therefore goes to a new directory, and a versioned JSON manifest records which
directories are active. Readers see all of a commit or none of it, and a job that fails before its commit has no
visible effect::

    <root>/data/readings-3f2a.../part=2025-01-31/part-00000....parquet
    <root>/manifests/0000000007.json
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tallyworks.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    InvalidInputError,
)
from tallyworks.sources.folders import HadoopDirectory

# Partition name used for unpartitioned tables.
DEFAULT_PARTITION = "all"

_DATA_DIR_PATTERN = re.compile(r".+-[0-9a-f]{32}")


@dataclass(frozen=True)
class TableChange:
    """A staged change to one table: drop the ``dropped`` partitions, then append one directory per ``added`` partition.

    ``marks`` is key-value metadata saved in the same commit, such as the last assigned id. ``metrics`` holds the
    aggregates observed while writing the new directories.
    """

    table: str
    added: Mapping[str, str] = field(default_factory=dict)
    dropped: Collection[str] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.metrics.get("rows", 0)


def has_manifest(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is managed by manifests rather than holding plain files."""
    return HadoopDirectory(spark, root).exists("manifests")


class Manifest:
    """Tracks the active data directories of the tables under one root, as of the last commit or :meth:`refresh`.

    Each root holds a single ``kind`` of content, so that a mistyped path cannot overwrite a store with a report.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str | None = None):
        self.root = HadoopDirectory(spark, root)
        self._version = 0
        self._tables: dict[str, dict[str, list[str]]] = {}
        self.marks: dict[str, Any] = {"kind": kind}
        # Directories created by the current run, split into staged and committed.
        self._own_staged: set[str] = set()
        self._own_committed: set[str] = set()
        if manifest_files := self.root.children("manifests"):
            self._load(f"manifests/{manifest_files[-1]}")
        if kind not in (None, self.marks["kind"]):
            raise ConfigurationError(f"{root} holds {self.marks['kind']}, not {kind}")

    def refresh(self) -> None:
        """Load any newer versions committed by other writers."""
        while self.root.exists(self._next_file()):
            self._load(self._next_file())

    def partitions(self, table: str) -> list[str]:
        return sorted(self._tables.get(table, {}))

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the full paths of a table's active directories, optionally limited to ``partitions``."""
        partition_dirs = self._tables.get(table, {})
        selected = partition_dirs if partitions is None else partitions
        return [
            self.root.locate(path)
            for partition in selected
            for path in partition_dirs.get(partition, [])
        ]

    def new_folder(self, table: str) -> str:
        """Allocate a unique staging path, relative to the root."""
        path = f"data/{table}-{uuid.uuid4().hex}"
        self._own_staged.add(path)
        return path

    def commit(
        self, *changes: TableChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit ``changes`` and ``marks`` as a new manifest version."""
        tables = dict(self._tables)
        new_marks = {**self.marks, **(marks or {})}
        for change in changes:
            existing = tables.get(change.table, {})
            retained = {
                partition: paths
                for partition, paths in existing.items()
                if partition not in change.dropped
            }
            updated = {
                partition: [*retained.get(partition, []), path]
                for partition, path in change.added.items()
            }
            tables[change.table] = retained | updated
            new_marks.update(change.marks)
        version = self._version + 1
        payload = json.dumps(
            {"version": version, "marks": new_marks, "tables": tables},
            indent=1,
            sort_keys=True,
        )
        self.root.create("manifests")
        try:
            self.root.create_text(self._next_file(), payload)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root.location} was changed by another writer"
            ) from error
        self._version, self._tables, self.marks = version, tables, new_marks
        added = [path for change in changes for path in change.added.values()]
        self._own_committed |= {
            staged
            for staged in self._own_staged
            if any(path.startswith(staged) for path in added)
        }
        self._own_staged -= self._own_committed

    def obsolete_folders(self) -> list[str]:
        """Return the full paths of directories that were replaced, purged or never committed.

        Delete them only while no job is using the root, because a running job's staged directories are included.
        """
        if not self._version:
            raise InvalidInputError(
                f"{self.root.location} has no manifest, so nothing in it is known to be obsolete"
            )
        data_dirs = [
            f"data/{name}"
            for name in self.root.children("data")
            if _DATA_DIR_PATTERN.fullmatch(name)
        ]
        return [self.root.locate(path) for path in self._unused(data_dirs)]

    def reclaim(self) -> None:
        """Delete directories that this run committed and later replaced. Data from earlier runs is never deleted."""
        for path in self._unused(sorted(self._own_committed)):
            self.root.remove(path)
            self._own_committed.discard(path)

    def _next_file(self) -> str:
        return f"manifests/{self._version + 1:010d}.json"

    def _load(self, path: str) -> None:
        snapshot = json.loads(self.root.read_text(path))
        self._version, self._tables, self.marks = (
            snapshot["version"],
            snapshot["tables"],
            snapshot["marks"],
        )

    def _unused(self, data_dirs: list[str]) -> list[str]:
        active_dirs = {
            path
            for partitions in self._tables.values()
            for paths in partitions.values()
            for path in paths
        }
        active_parent_dirs = {path.rpartition("/")[0] for path in active_dirs}
        candidates = []
        for path in data_dirs:
            if path in active_parent_dirs:
                candidates += [f"{path}/{child}" for child in self.root.children(path)]
            else:
                candidates.append(path)
        return [path for path in candidates if path not in active_dirs]
