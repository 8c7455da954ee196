"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is staged as
Parquet on shared storage and read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import limit_arrow_batch_size
from tallyworks.llm.bpe import decode_tokens, encode_documents
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.decontamination import find_leaks, drop_contaminated
from tallyworks.llm.language import filter_by_language_score, train_language_model
from tallyworks.llm.line_dedup import drop_duplicate_lines
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.vocabulary import read_vocabulary
from tallyworks.session import stage_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep rows in which a single language, learned from the labelled rows, accounts for at least half of the letters.

    Null, empty and letterless texts are dropped. Unlabelled rows are scored like any other; if no row is labelled,
    every text containing a letter is kept. Duplicate rows are treated identically, and all columns are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines with a word-level Jaccard similarity of at least 0.8 to an earlier line, and recompute ``n_chars``.

    Rows that lose all their words are dropped. Null and blank texts are unchanged, rows with the same id and text are
    rewritten identically, and all columns are preserved.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the smallest id in each near-duplicate cluster.

    Documents are linked when their fingerprints of 4-word shingles are within a Hamming distance of 4. Null and blank
    texts form one cluster, null ids sort last, duplicate rows collapse to one, and all columns are preserved.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that quote or paraphrase an item from the benchmark table in ``data_dir``.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and all columns are preserved.
    """
    with limit_arrow_batch_size(spark):
        return drop_contaminated(
            docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
        )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded bytes.

    Null and empty texts produce no tokens, duplicate rows are preserved, and all other columns are dropped.
    """
    vocabulary = read_vocabulary()
    # Stage the token ids first: encoding and decoding in one task would start two Python workers, which Spark then
    # keeps alive for later jobs.
    with limit_arrow_batch_size(spark):
        encoded_df = stage_as_parquet(encode_documents(docs, vocabulary), "token-ids")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2(decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Every stage accepts empty input and reads long texts in full."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, data_dir), name)
    return docs
