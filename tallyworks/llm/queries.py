"""Queries that run the corpus operators with standard settings on the full tables in a data directory."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import quality
from tallyworks.llm.bpe import decode_tokens, encode_documents
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.decontamination import contamination_report, find_leaks
from tallyworks.llm.language import identify_languages, train_language_model
from tallyworks.llm.line_dedup import dedup_lines
from tallyworks.llm.lm_scoring import score_documents
from tallyworks.llm.secret_scan import DETECTORS, find_secrets, secrets_by_document
from tallyworks.llm.simhash import near_duplicate_groups
from tallyworks.llm.token_counts import length_histogram
from tallyworks.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from tallyworks.llm.vocabulary import read_vocabulary
from tallyworks.llm.word_lists import learn_discriminative_words

# (verdict, host, path) rules applied by the url_verdicts query.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated = dedup_lines(_read_documents(spark, data_dir))
    return deduplicated.withColumn("n_removed", F.size("removed_lines"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of the documents from training."""
    held_out = _in_fold(2, of=7)
    scores = score_documents(_read_documents(spark, data_dir), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measures, whether it is too short or repetitive, and whether it passes all rules.

    The default rules are extended with a blocklist learned from the documents labelled as toxic.
    """
    docs = _read_documents(spark, data_dir)
    abuse_rule = quality.make_blocklist_rule(
        "abuse",
        learn_discriminative_words(
            docs, read_corpus_table(spark, data_dir, "labels"), "toxic"
        ),
    )
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality.evaluate_quality(docs, (*quality.RULES, abuse_rule), report)
    base_failed = quality.TOO_SHORT.rejects(results) | quality.REPEATED_PHRASES.rejects(
        results
    )
    return results.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a checksum for high-confidence kinds, all spans, and live/example counts."""
    docs = _read_documents(spark, data_dir)
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if detector.certain
    ]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secrets_by_document(docs, find_secrets(docs)).select(
        "doc_id",
        *[
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(format_spans(filter_secrets("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *[
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on the rule matching its URL or one of its aliases."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of documents by token count, with totals, shares and truncated totals at each length."""
    return length_histogram(_read_documents(spark, data_dir), read_vocabulary())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded bytes."""
    vocabulary = read_vocabulary()
    return encode_documents(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_token_checksums, "string")("token_ids").alias("ids_sha256"),
        F.sha2(decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document quotes or paraphrases."""
    docs = _read_documents(spark, data_dir)
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _token_checksums(token_ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list of token IDs, serialized as little-endian 32-bit integers."""
    return pa.array(
        [sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in token_ids],
        pa.string(),
    )
