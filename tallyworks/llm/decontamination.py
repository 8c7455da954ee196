"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping TF-IDF passages. A randomised SVD of all item and corpus passages defines
a latent space. Every document passage is projected into that space and compared with the items by cosine similarity.
Each candidate is then verified by checking the surrounding text for longest common subsequence and the item's answer.

Documents are never shuffled. The benchmark is processed in bounded batches, each with its own latent space and corpus
scan. The corpus's contribution to those spaces is computed once and reused across batches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.alignment import max_windowed_lcs, contains_phrase
from tallyworks.llm.alphabet import CodePointTable, alphabet
from tallyworks.llm.batches import iter_text_slices
from tallyworks.llm.corpus import DOCUMENT_KEY, document_key, join_results, workspace
from tallyworks.llm.latent_space import compute_corpus_gram, right_singular_vectors
from tallyworks.llm.passages import (
    PASSAGE_WORDS,
    SLICE_BYTES,
    Passages,
    TermVectors,
    tfidf_inner_products,
    tfidf_norms,
    passage_terms,
    extract_passages,
    compute_idf_weights,
)
from tallyworks.operators.ranking import running_total
from tallyworks.session import create_small_dataframe, stage_as_parquet

_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, overlap double, has_answer boolean, cosine double"

# If an item has no explicit answer, this many trailing words are used as its answer.
_ITEM_SUFFIX_WORDS = 3


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and index size settings.

    An item has leaked if at least ``min_overlap`` of its words appear in order and close together in a document, or if
    ``min_overlap_with_answer`` of them do and its answer appears nearby. At least ``min_words`` words must match, and
    shorter items must match verbatim.

    A passage is a candidate if its cosine similarity to an item passage is at least ``min_cosine_share`` of the value
    expected if it contained that entire passage. Each latent space has ``dimensions`` dimensions and is fitted on about
    ``batch_passages`` item passages plus the whole corpus. Tasks receive the batch and at most 128 KB per dimension.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    min_cosine_share: float = 0.35
    dimensions: int = 128
    batch_passages: int = 512


@dataclass(frozen=True)
class _ItemIndex:
    """Search index for one batch of items, with each passage's terms, TF-IDF norm, and latent length and direction."""

    item_ids: pa.Array
    items: Passages
    answers: list[list[int]]
    weights: np.ndarray
    term_vectors: TermVectors
    terms: np.ndarray
    norms: np.ndarray
    lengths: np.ndarray
    directions_per_length: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item, with the document key, ``item_id``, and the best match's
    ``overlap`` (as a fraction of the item's words), ``has_answer`` and ``cosine``.

    ``benchmark`` must have an integer ``item_id``, a ``text`` and, if given, the ``answer_col`` column. Words are runs
    of letters or digits, so matching ignores case, punctuation and whitespace.

    Documents and items that are null, empty or contain no words never match. Long texts and items are not truncated.
    Duplicate rows count once, and null IDs are kept. An empty corpus or benchmark gives an empty result, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    char_table = alphabet(with_digits=True)
    weights, passage_count = compute_idf_weights(docs)
    leak_dfs = [create_small_dataframe(spark, [], _LEAK_SCHEMA)]
    with workspace(spark) as stage:
        gram = compute_corpus_gram(docs, weights, passage_count, config.dimensions)
        items = stage(_with_passages(benchmark, answer_col), "items").filter(
            F.size("passages") > 0
        )
        items = running_total(
            items, [], ["item_id", "text", "answer"], F.size("passages")
        )
        items = stage(
            items.withColumn(
                "batch", F.floor((F.col("running") - 1) / config.batch_passages)
            ),
            "items",
        )
        for batch_id, batch_size in sorted(
            items.groupBy("batch").agg(F.sum(F.size("passages"))).collect()
        ):
            batch = items.filter(F.col("batch") == batch_id)
            rows = batch.select(
                F.explode("passages").alias("terms"), F.lit(1.0).alias("scale")
            )
            # Give the corpus the same total weight as the batch, so that the latent space represents both.
            weighted_gram = replace(gram, weight=batch_size / max(passage_count, 1))
            basis, _ = right_singular_vectors(
                rows, weights, config.dimensions, corpus=weighted_gram
            )
            basis.scale(weights)
            index = _build_item_index(
                char_table,
                batch.select("item_id", "text", "answer").toArrow(),
                weights,
                basis,
            )
            scan_fn = partial(_scan, char_table, index, config)
            leak_dfs.append(
                stage_as_parquet(
                    docs.select(*document_key(), "text").mapInArrow(
                        scan_fn, _LEAK_SCHEMA
                    ),
                    "leaks",
                )
            )
    best_match = F.max(F.struct("overlap", "has_answer", "cosine"))
    leaks = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best_match.alias("best"))
    )
    return leaks.select(*DOCUMENT_KEY, "item_id", "best.*")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, maximum ``overlap`` (or 0) and ``leaks`` sorted by item."""
    leak_struct = F.struct("item_id", "overlap", "has_answer", "cosine")
    leaks_by_doc = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(leak_struct)).alias("leaks")
    )
    return join_results(docs, leaks_by_doc).select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a leaked item, preserving all columns."""
    contaminated = stage_as_parquet(
        leaks.select(*DOCUMENT_KEY, F.lit(True).alias("leaks")).distinct(),
        "leaking-documents",
    )
    return (
        join_results(docs, contaminated)
        .filter(F.col("leaks").isNull())
        .select("document.*")
    )


def _with_passages(benchmark: DataFrame, answer_col: str | None) -> DataFrame:
    answer_expr = (F.col(answer_col) if answer_col else F.lit(None)).cast("string")
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer_expr.alias("answer")
    ).distinct()
    return items.withColumn("passages", passage_terms("text"))


def _build_item_index(
    char_table: CodePointTable,
    batch: pa.Table,
    weights: np.ndarray,
    term_vectors: TermVectors,
) -> _ItemIndex:
    items, explicit_answers = (
        extract_passages(char_table, batch[name].combine_chunks().fill_null(""))
        for name in ("text", "answer")
    )
    answers = [
        explicit_answers.words_of(item).tolist()
        or items.words_of(item)[-_ITEM_SUFFIX_WORDS:].tolist()
        for item in range(len(batch))
    ]
    vectors = items.projected(term_vectors)
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
    item_ids = batch["item_id"].combine_chunks()
    terms = items.terms()
    norms = tfidf_norms(terms, weights)
    return _ItemIndex(
        item_ids,
        items,
        answers,
        weights,
        term_vectors,
        terms,
        norms,
        lengths,
        vectors.T / lengths**2,
    )


def _scan(
    char_table: CodePointTable,
    index: _ItemIndex,
    config: LeakSearchConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks, row_offset = [], 0
        for texts in iter_text_slices(batch["text"], SLICE_BYTES):
            passages = extract_passages(char_table, texts)
            for (text_idx, item, start), cosine in _find_candidates(
                passages, index, config
            ).items():
                if match := _verify_candidate(
                    passages.words_of(text_idx), start, item, index, config
                ):
                    leaks.append((row_offset + text_idx, item, *match, cosine))
            row_offset += len(texts)
        if leaks:
            rows, items, *metrics = map(pa.array, zip(*leaks))
            columns = [
                batch["doc_id"].take(rows),
                batch["text_hash"].take(rows),
                index.item_ids.take(items),
                *metrics,
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "text_hash", "item_id", "overlap", "has_answer", "cosine"],
            )


def _find_candidates(
    passages: Passages, index: _ItemIndex, config: LeakSearchConfig
) -> dict[tuple[int, int, int], float]:
    """Return the highest cosine similarity for each candidate (text index, item index, implied start word offset)."""
    terms = passages.terms()
    norms = tfidf_norms(terms, index.weights)
    # A passage that contains an entire item passage has a cosine similarity of length / norm with it.
    cosines_per_length = (
        passages.projected(index.term_vectors) / norms[:, None]
    ) @ index.directions_per_length
    thresholds = config.min_cosine_share / norms
    candidate_rows = np.flatnonzero(cosines_per_length.max(axis=1) >= thresholds)
    candidate_idx, item_rows = np.nonzero(
        cosines_per_length[candidate_rows] >= thresholds[candidate_rows, None]
    )
    doc_rows = candidate_rows[candidate_idx]

    # The projection conflates unrelated words, so recheck the few candidate pairs in the full TF-IDF space.
    inner_products = tfidf_inner_products(
        terms[doc_rows], index.terms[item_rows], index.weights
    )
    is_confirmed = (
        inner_products >= config.min_cosine_share * index.norms[item_rows] ** 2
    )
    doc_rows = doc_rows[is_confirmed]
    item_rows = item_rows[is_confirmed]
    cosines = cosines_per_length[doc_rows, item_rows] * index.lengths[item_rows]
    starts = passages.first_word[doc_rows] - index.items.first_word[item_rows]
    keys = zip(
        passages.text[doc_rows].tolist(),
        index.items.text[item_rows].tolist(),
        starts.tolist(),
    )
    return {key: cosine for cosine, key in sorted(zip(cosines.tolist(), keys))}


def _verify_candidate(
    words: np.ndarray,
    start: int,
    item: int,
    index: _ItemIndex,
    config: LeakSearchConfig,
) -> tuple | None:
    """Return ``(overlap, has_answer)`` if the item has leaked near ``start``, otherwise ``None``."""
    item_words = index.items.words_of(item).tolist()
    answer_words = index.answers[item]
    margin = PASSAGE_WORDS + len(item_words) // 4
    window = words[
        max(start - margin, 0) : max(
            start + len(item_words) + len(answer_words) + margin, 0
        )
    ].tolist()
    if len(item_words) < config.min_words:
        overlap = float(contains_phrase(item_words, window))
    else:
        min_fraction = min(config.min_overlap, config.min_overlap_with_answer)
        overlap = max_windowed_lcs(
            item_words,
            window,
            max(config.min_words, int(min_fraction * len(item_words))),
        ) / len(item_words)
    if not overlap:
        return None
    has_answer = contains_phrase(answer_words, window)
    is_leak = overlap >= config.min_overlap or (
        has_answer and overlap >= config.min_overlap_with_answer
    )
    return (overlap, has_answer) if is_leak else None
