"""Corpus table schemas, and helpers for joining results back to documents and staging intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import left_join_null_safe
from tallyworks.session import staged_briefly, temporary_settings
from tallyworks.sources.datasets import build_schema, table_path

SCHEMAS = {
    "documents": build_schema(
        doc_id="long", text="string", lang="string", source="string", n_chars="long"
    ),
    "pages": build_schema(page_id="long", url="string", html="string"),
    "benchmark": build_schema(item_id="long", text="string"),
    "labels": build_schema(doc_id="long", quality="integer", toxic="integer"),
}

# IDs should be unique, but the text hash still distinguishes documents whose ID is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Size of the hashed-ID bitmap in 64-bit words. The bitmap is sent to every task.
_BITMAP_WORDS = 1 << 15


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from a data directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def document_key() -> list[Column]:
    """Return the expressions that compute the :data:`DOCUMENT_KEY` columns from a document row."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs`` on the document key, nesting the original columns in a ``document`` struct."""
    return left_join_null_safe(
        docs.select(F.struct("*").alias("document"), *document_key()),
        results,
        DOCUMENT_KEY,
    )


def prefilter_by_bitmap(
    docs: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys_df``, to reduce the input to a join. May return false positives."""
    bit_index = F.pmod(F.hash(F.col(key).cast("long")), F.lit(64 * _BITMAP_WORDS))
    bit_masks = keys_df.select(
        F.shiftright(bit_index, 6),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index),
    )
    zero_words = docs.sparkSession.range(_BITMAP_WORDS, numPartitions=1).withColumn(
        "bits", F.lit(0)
    )
    bitmap_words = (
        zero_words.union(bit_masks).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = bitmap_words.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    )
    return docs.filter(
        F.bit_get(F.get(bitmap.scalar(), F.shiftright(bit_index, 6)), bit_index % 64)
        == 1
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that writes an intermediate table to the shared staging directory and reads it back.

    If an executor is lost, only the current step has to be recomputed. A step's shuffle files are cleaned up once its
    table is written, and the staged tables are deleted when the context exits.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
    }
    with temporary_settings(spark, shuffle_cleanup_conf), ExitStack() as stack:
        yield lambda df, label: stack.enter_context(staged_briefly(df, label))
