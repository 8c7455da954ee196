"""Storage for weather readings, with their quarantine tables and views."""

import hashlib
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.errors import ConfigurationError, InvalidInputError
from tallyworks.functions.clock import DAY_PATTERN, in_utc, instant
from tallyworks.operators.ranking import number_by_key
from tallyworks.plans.weather.layouts import LEGACY_LAYOUT, TYPED_LAYOUT, ReadingsLayout
from tallyworks.plans.weather.reports import create_latest_view
from tallyworks.sources.datasets import SCHEMAS, build_schema
from tallyworks.sources.manifest import TableChange
from tallyworks.sources.store import Store, Table

log = logging.getLogger(__name__)

READINGS = "readings"
REJECTS = "rejects"
MIGRATION_REJECTS = "migration_rejects"
RECEIPTS = "receipts"

# Unique key of a raw response, recorded in the receipts table once the response is processed.
RESPONSE_KEY = ("response_id", "city_query", "fetched_at")

_LAST_ID_MARKER = "last reading id"


def _extend_schema(schema: StructType, **columns: str) -> StructType:
    return StructType([*schema, *build_schema(**columns)])


class WeatherStore(Store):
    """A store of readings partitioned by UTC day and sorted by city and time, created under ``root`` if absent.

    The id high-water mark is saved with each commit, so ids are never reused after a purge. If ``views`` is true, the
    temporary views ``weather`` and ``latest_weather`` (``legacy_weather`` and ``latest_legacy_weather`` for the legacy
    layout) are registered in the session and refreshed after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: ReadingsLayout = TYPED_LAYOUT,
        views: bool = True,
    ):
        response_schema = SCHEMAS["weather_responses"]
        super().__init__(
            spark,
            root,
            Table(
                READINGS,
                _extend_schema(layout.schema, response_id="long"),
                layout.day,
                sort_by=["city", "fetched_at"],
            ),
            Table(
                REJECTS,
                _extend_schema(response_schema, reason="string", detail="string"),
            ),
            Table(
                MIGRATION_REJECTS,
                _extend_schema(LEGACY_LAYOUT.schema, source="string", reason="string"),
                "sha1(source)",
            ),
            Table(
                RECEIPTS,
                StructType([response_schema[name] for name in RESPONSE_KEY]),
                sort_by=["fetched_at"],
            ),
        )
        self.layout = layout
        self._has_views = views
        self._define_views()

    def readings(
        self, first: datetime | None = None, last: datetime | None = None
    ) -> DataFrame:
        """Return the stored readings, optionally from ``first`` to ``last`` inclusive, using partition pruning."""
        df = self.read(READINGS, self._days(first, last)).select(
            *self.layout.schema.names
        )
        if first is not None:
            df = df.filter(
                F.col("fetched_at") >= self.layout.stored_time(instant(first))
            )
        if last is not None:
            df = df.filter(
                F.col("fetched_at") <= self.layout.stored_time(instant(last))
            )
        return df

    def load(self, *batches: DataFrame) -> int:
        """Load readings that already have ids into a new store, one append per batch, and return the row count."""
        if self.manifest.marks.get(_LAST_ID_MARKER) is not None:
            raise InvalidInputError(
                f"{self.manifest.root.location} has given out ids already, so it cannot be loaded"
            )
        changes = [
            change for change in map(self._stage_numbered, batches) if change.rows
        ]
        self.commit(*sorted(changes, key=lambda change: change.marks[_LAST_ID_MARKER]))
        return sum(change.rows for change in changes)

    def stage_readings(
        self, df: DataFrame, order: str, ties: Sequence[str] = ()
    ) -> TableChange:
        """Stage new readings with the next sequential ids, ordered by the integer column ``order``, then by ``ties``.

        If ``df`` has no ``fetched_at`` column, it defaults to the current time.
        """
        if "fetched_at" not in df.columns:
            df = df.withColumn("fetched_at", self.layout.stored_time(instant()))
        return self._stage_numbered(
            number_by_key(
                df, order, "id", self.manifest.marks.get(_LAST_ID_MARKER, 0) + 1, ties
            )
        )

    def stage_migration_rejects(
        self, rejected_df: DataFrame, source: str
    ) -> TableChange:
        """Stage a source's rejected rows, overwriting the partition from its previous migration."""
        partition = hashlib.sha1(source.encode()).hexdigest()
        return self.stage(
            MIGRATION_REJECTS,
            rejected_df.withColumn("source", F.lit(source)),
            replacing=[partition],
        )

    def purge(self, retention_days: int, now: datetime | None = None) -> int:
        """Delete readings strictly older than ``retention_days`` days and return the number deleted.

        Fully expired partitions are dropped. Only the cutoff day's partition and non-date partitions are rewritten.
        """
        if retention_days < 0:
            raise ConfigurationError(
                f"A retention period cannot be {retention_days} days"
            )
        cutoff = in_utc(now) - timedelta(days=retention_days)
        is_expired = F.col("fetched_at") < self.layout.stored_time(instant(cutoff))
        affected_partitions = self._days(last=cutoff)
        purged_count = (
            self.read(READINGS, affected_partitions).filter(is_expired).count()
        )
        if purged_count:
            retained_df = self.read(READINGS, self._days(cutoff, cutoff)).filter(
                ~is_expired
            )
            self.commit(
                self.stage(READINGS, retained_df, replacing=affected_partitions)
            )
            self.manifest.reclaim()
        log.info("Purged %d readings from before %s", purged_count, cutoff)
        return purged_count

    def commit(
        self, *changes: TableChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        super().commit(*changes, marks=marks)
        self._define_views()

    def refresh(self) -> None:
        """Reload the manifest and views to pick up commits from other applications."""
        self.manifest.refresh()
        self._define_views()

    def _stage_numbered(self, df: DataFrame) -> TableChange:
        if "response_id" not in df.columns:
            df = df.withColumn("response_id", F.lit(None).cast("long"))
        incomplete_count = F.count_if(
            F.isnull("id") | F.isnull("city") | F.isnull("fetched_at")
        )
        change = self.stage(
            READINGS, df, last_id=F.max("id"), incomplete=incomplete_count
        )
        if change.metrics["incomplete"]:
            raise InvalidInputError(
                f"{change.metrics['incomplete']} readings lack an id, a city or a time"
            )
        return (
            replace(change, marks={_LAST_ID_MARKER: change.metrics["last_id"]})
            if change.rows
            else change
        )

    def _days(
        self, first: datetime | None = None, last: datetime | None = None
    ) -> list[str]:
        """Return the partitions that may hold readings in a time range. Non-date partitions are always included."""
        start_day = in_utc(first or datetime.min).date().isoformat()
        end_day = in_utc(last or datetime.max).date().isoformat()
        partitions = self.manifest.partitions(READINGS)
        return [
            name
            for name in partitions
            if start_day <= name <= end_day or not re.fullmatch(DAY_PATTERN, name)
        ]

    def _define_views(self) -> None:
        if self._has_views:
            self.readings().createOrReplaceTempView(self.layout.view)
            create_latest_view(
                self.spark,
                self.layout.view,
                f"latest_{self.layout.view}",
                self.layout.recency,
            )
