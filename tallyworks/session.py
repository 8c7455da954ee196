"""SparkSession setup, configuration helpers, and storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.errors import ConfigurationError
from tallyworks.sources.folders import HadoopDirectory

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SETTINGS_PREFIX = "spark.tallyworks."

# Performance tuning only; none of these settings affect results.
TUNING_CONF = {
    # The default INT96 timestamps have no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Counts and keys compress so well that even a 1 MB partition takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use hash aggregation for sketches up to a few thousand groups before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Listing a month or two of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
}

# These can only be set before the session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompiling the same generated code in multi-stage jobs and across streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with :data:`TUNING_CONF` as defaults. ``conf`` and cluster settings take precedence."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in TUNING_CONF.items():
        spark.conf.set(name, spark_conf.get(name, value))
    return spark


def get_optional_setting(spark: SparkSession, name: str) -> str | None:
    """Return the value of ``spark.tallyworks.<name>``, or ``None`` if it is unset or empty."""
    return spark.conf.get(SETTINGS_PREFIX + name, None) or None


def get_required_setting(spark: SparkSession, name: str) -> str:
    """Return the value of ``spark.tallyworks.<name>``, raising ``ConfigurationError`` if it is unset or empty."""
    value = get_optional_setting(spark, name)
    if value is None:
        raise ConfigurationError(f"This job needs the setting {SETTINGS_PREFIX}{name}")
    return value


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override Spark settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate data. It may be unset only in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{_unique_name(prefix)}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and row order."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so that later reads benefit from column pruning."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def staged_briefly(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Stage ``df`` like :func:`stage_as_parquet`, and delete the files when the ``with`` block exits."""
    shared_dir = HadoopDirectory(df.sparkSession, get_shared_dir(df.sparkSession))
    name = _unique_name(prefix)
    try:
        yield _write_and_read_back(df, shared_dir.locate(name))
    finally:
        shared_dir.remove(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the result of narrow transformations within a ``with`` block. Executor loss only causes recomputation."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if statistics are unavailable."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid the Python workers that a list would need."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _unique_name(prefix: str) -> str:
    return f"tallyworks/{prefix}-{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
