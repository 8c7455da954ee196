"""Current weather conditions table, updated incrementally without scanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.plans.weather.layouts import TYPED_LAYOUT
from tallyworks.plans.weather.payloads import parse_responses
from tallyworks.plans.weather.reports import CONDITION_COLUMNS, get_latest_readings
from tallyworks.session import cached
from tallyworks.sources.datasets import build_schema
from tallyworks.sources.store import DEFAULT_BUCKETS, Store, Table, hash_buckets

_TABLE = "conditions"
_MERGES_MARKER = "merges"
_SCHEMA = StructType(
    [
        *[TYPED_LAYOUT.schema[name] for name in CONDITION_COLUMNS],
        *build_schema(action="string", merge_no="long"),
    ]
)


class CurrentConditionsTable:
    """Table under ``root`` with one row per city, hash-bucketed so that a merge rewrites only the affected buckets."""

    def __init__(
        self, spark: SparkSession, root: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        self._store = Store(
            spark,
            root,
            Table(_TABLE, _SCHEMA, hash_buckets("city", num_buckets), sort_by=["city"]),
        )

    def rebuild(self, readings: DataFrame) -> None:
        """Overwrite the table with the latest reading for each city."""
        latest_df = get_latest_readings(readings).withColumns(
            {"action": F.lit("kept"), "merge_no": F.lit(self._merges())}
        )
        self._store.commit(
            self._store.stage(
                _TABLE, latest_df, replacing=self._store.manifest.partitions(_TABLE)
            )
        )

    def merge(self, responses: DataFrame) -> None:
        """Upsert the latest valid response for each city, unless the stored row is more recent."""
        merge_no = self._merges() + 1

        def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            existing_df = target_df.select("city", F.struct("*").alias("old"))
            is_new_city = F.col("old").isNull()
            action = F.when(is_new_city, "inserted").otherwise("updated")
            new_row = F.struct(
                *CONDITION_COLUMNS,
                action.alias("action"),
                F.lit(merge_no).cast("long").alias("merge_no")
            )
            merged_row = F.when(
                is_new_city | (F.col("fetched_at") >= F.col("old.fetched_at")), new_row
            ).otherwise(F.col("old"))
            return (
                existing_df.join(updates_df, "city", "full")
                .select(merged_row.alias("winner"))
                .select("winner.*")
            )

        # Cache to prevent column pruning on the parser output, which here drops columns that the ranking needs.
        with cached(parse_responses(responses)) as parsed_df:
            latest_df = get_latest_readings(
                parsed_df.filter(F.col("reason").isNull()),
                ["fetched_at", "response_id"],
            ).select(*CONDITION_COLUMNS)
            self._store.merge(
                _TABLE, latest_df, upsert, marks={_MERGES_MARKER: merge_no}
            )

    def read(self) -> DataFrame:
        """Return the current conditions with each city's ``action`` in the last merge: inserted, updated or kept."""
        action = F.when(F.col("merge_no") == self._merges(), F.col("action")).otherwise(
            "kept"
        )
        return self._store.read(_TABLE).select(
            "city", action.alias("action"), *CONDITION_COLUMNS[1:]
        )

    def _merges(self) -> int:
        return self._store.manifest.marks.get(_MERGES_MARKER, 0)
