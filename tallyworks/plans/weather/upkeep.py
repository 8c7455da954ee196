"""Scheduled maintenance that keeps the readings table up to date and enforces its retention period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.weather.ingest import ingest
from tallyworks.plans.weather.store import READINGS, RECEIPTS, REJECTS, WeatherStore
from tallyworks.session import checkpoint_to_shared_dir
from tallyworks.sources.store import TARGET_FILE_BYTES

# Extra small files allowed in a daily partition before compaction, so frequent runs do not rewrite it every time.
MAX_EXTRA_FILES = 8


def run_maintenance(
    store: WeatherStore,
    responses: DataFrame,
    keep_days: int = 30,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest new responses, purge expired readings and compact small files, then return row counts per city.

    Each step commits independently and is idempotent, so an interrupted run can safely be retried.
    """
    existing_df = store.readings().select("city", F.lit(1).alias("before"))
    added_df = store.rows_of(ingest(store, responses).readings).select(
        "city", F.lit(1).alias("added")
    )
    pre_purge_counts = existing_df.unionByName(
        added_df, allowMissingColumns=True
    ).groupBy("city")
    # Materialize the counts now, because the purge may delete the underlying files.
    pre_purge_counts = checkpoint_to_shared_dir(
        pre_purge_counts.agg(
            F.count("before").alias("rows_before"), F.count("added").alias("rows_added")
        )
    )

    store.purge(keep_days, now)
    compact(store, spare_files=MAX_EXTRA_FILES)

    grouped_by_city = store.readings().groupBy("city")
    retained_stats = grouped_by_city.agg(
        F.count("*").alias("kept"), F.max("fetched_at").alias("last_fetch")
    )
    rows_after = F.coalesce("kept", F.lit(0))
    rows_purged = F.col("rows_before") + F.col("rows_added") - rows_after
    return pre_purge_counts.join(retained_stats, "city", "left").select(
        *pre_purge_counts.columns,
        rows_purged.alias("rows_purged"),
        rows_after.alias("rows_after"),
        "last_fetch"
    )


def compact(
    store: WeatherStore, target_bytes: int = TARGET_FILE_BYTES, spare_files: int = 0
) -> None:
    """Compact small files from frequent appends without changing any rows. Already compacted partitions are skipped."""
    for table in (READINGS, REJECTS, RECEIPTS):
        store.compact(table, target_bytes, spare_files)
