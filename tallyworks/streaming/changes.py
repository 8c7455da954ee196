"""A keyed table for streaming upserts, with a write cost proportional to the number of keys changed per batch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.datasets import build_schema
from tallyworks.sources.manifest import DEFAULT_PARTITION
from tallyworks.sources.store import Store, Table

_CHANGES_TABLE = "changes"
_VERSION_COLUMN = "last version"


class KeyedTable:
    """A merge-on-read table: upserts append rows with an increasing version, and reads return each key's latest.

    Compaction drops superseded versions after every ``compact_every`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        compact_every: int = 16,
    ):
        changelog_schema = StructType(
            [*schema.toNullable(), *build_schema(version="long", is_present="boolean")]
        )
        self._store = Store(
            spark, root, Table(_CHANGES_TABLE, changelog_schema, sort_by=[key])
        )
        self._columns = schema.names
        self._key = key
        self._compact_every = compact_every

    def upsert(self, updates_df: DataFrame, is_present: Column | None = None) -> int:
        """Replace all existing rows for each key in ``updates_df``, and return the number of rows written.

        A row where ``is_present`` is not true is a tombstone for its key. Retrying the last upsert is idempotent.
        """
        if len(self._store.manifest.folders(_CHANGES_TABLE)) > self._compact_every:
            # Reclaim before compacting, so that the files about to be replaced stay available to in-flight readers.
            self._store.manifest.reclaim()
            self._store.commit(
                self._store.stage(
                    _CHANGES_TABLE, self._newest(), replacing=[DEFAULT_PARTITION]
                )
            )
        version = self._store.manifest.marks.get(_VERSION_COLUMN, 0) + 1
        metadata_columns = {
            "version": F.lit(version),
            "is_present": F.lit(True) if is_present is None else is_present,
        }
        change = self._store.stage(
            _CHANGES_TABLE, updates_df.withColumns(metadata_columns)
        )
        self._store.commit(change, marks={_VERSION_COLUMN: version})
        return change.rows

    def read(self) -> DataFrame:
        return self._newest().select(*self._columns)

    def _newest(self) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(self._key).orderBy(F.desc("version"))
        )
        return (
            self._store.read(_CHANGES_TABLE)
            .withColumn("_age", version_rank)
            .filter((F.col("_age") == 1) & F.col("is_present"))
        )
