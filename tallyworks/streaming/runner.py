"""Run streaming jobs continuously, until all available data is processed, or as a backfill over a stored table."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.session import new_scratch_path, temporary_settings
from tallyworks.sources.datasets import SCHEMAS, read_parquet
from tallyworks.sources.folders import HadoopDirectory

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parquet bytes per micro-batch, which also limits how much is reprocessed after a restart.
BATCH_BYTES = 2**30

# Bytes of a replayed table that one task copies into one chunk file.
CHUNK_BYTES = 2**24

# Bytes of a replayed table per state store partition.
_BYTES_PER_STATE_PARTITION = 2**30

Settings = Mapping[str, object]


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, plus a ``read`` function for its output table.

    The checkpoint is stored next to the table, so a restarted job resumes where it stopped. ``settings`` are Spark
    settings for this query only. Spark fixes the shuffle partition count and state store provider on the first run.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, trigger_interval: str = "1 minute", settings: Settings | None = None
    ) -> StreamingQuery:
        """Start a long-running query that processes one micro-batch per ``trigger_interval``."""
        return self._start(
            self.writer.trigger(processingTime=trigger_interval), settings or {}
        )

    def catch_up(self, settings: Settings | None = None) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self._start(self.writer.trigger(availableNow=True), settings or {})
        query.awaitTermination()
        return query

    def _start(self, writer: DataStreamWriter, settings: Settings) -> StreamingQuery:
        # A query copies the session's settings on start, so the caller's settings can be restored immediately.
        with temporary_settings(self.spark, settings):
            return writer.start()


def read_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream, with the schema declared for ``table``.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay(
    spark: SparkSession,
    path: str,
    table: str,
    job_factory: Callable[[DataFrame], StreamJob],
    columns: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = 3,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replay a stored table through a streaming job in order of its first column, and return the job's output table.

    The selected ``columns`` (all by default) are written as one chunk file per ``piece_bytes`` of the source table.
    The chunks are then published to the running job in batches of about ``batch_bytes``.
    """
    source_df = read_parquet(spark, path, table)
    table_bytes = HadoopDirectory(spark, path).size()
    num_batches = max(math.ceil(table_bytes / batch_bytes), min_batches)
    chunks_per_batch = max(math.ceil(table_bytes / num_batches / piece_bytes), 1)
    staging_dir = HadoopDirectory(spark, new_scratch_path(spark, "deliveries"))
    repartitioned_df = source_df.repartitionByRange(
        num_batches * chunks_per_batch, source_df.columns[0]
    )
    repartitioned_df.select(*columns or source_df.columns).write.parquet(
        staging_dir.locate("waiting")
    )
    chunks = sorted(
        staging_dir.children("waiting"), key=lambda name: int(name.split("-")[1])
    )
    staging_dir.create("landed")

    # Each published batch must fit in one trigger, or Spark would split it by file modification time, which is arbitrary.
    staged_bytes = HadoopDirectory(spark, staging_dir.locate("waiting")).size()
    job = job_factory(
        read_stream(spark, staging_dir.locate("landed/*"), table, staged_bytes)
    )
    # The watermark only advances between micro-batches, so every row in a batch may end up in the state store.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        chunks_per_batch,
        table_bytes // _BYTES_PER_STATE_PARTITION,
    )
    # Column pruning yields small files, so avoid packing dozens into one task. Scans use session, not query, settings.
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": piece_bytes}):
        query = job.start(
            "0 seconds",
            {
                "spark.sql.shuffle.partitions": num_partitions,
                **ROCKSDB_STATE_STORE_CONF,
            },
        )
        try:
            for offset in range(0, len(chunks), chunks_per_batch):
                _publish_chunks(
                    staging_dir,
                    chunks[offset : offset + chunks_per_batch],
                    f"from-{offset}",
                )
                _await_batches(query)
        finally:
            query.stop()
    return job.read()


def _publish_chunks(
    staging_dir: HadoopDirectory, chunks: Sequence[str], batch_name: str
) -> None:
    """Publish ``chunks`` with a single directory rename, so that the job sees all of them or none."""
    staging_dir.create(batch_name)
    for chunk in chunks:
        staging_dir.move(f"waiting/{chunk}", f"{batch_name}/{chunk}")
    staging_dir.move(batch_name, f"landed/{batch_name}")


def _await_batches(query: StreamingQuery) -> None:
    # Wait twice: the first call can return early if a directory listing started before the new files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
