"""Byte-level prediction by partial matching (PPM) on a distributed trie, with escape method C and symbol exclusion.

An n-gram (the ``gram`` column) packs a byte and its preceding context into one integer, with the predicted byte lowest.
Read backwards from the most recent byte, the context is a path down the trie, and masking the integer gives its nodes.

The trie is partitioned into branches by the two most recent context bytes. A branch has at most 256^(order - 1) leaves,
regardless of corpus size. Only the 256 x 256 table of order-1 counts above the branches is sent to every task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import as_bytes

ORDERS = (2, 3, 4)

# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
_BOUNDARY_BYTE = b"\xff"


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text symbol, in order, and the number of n-grams per text."""
    encoded_texts = as_bytes(texts)
    sizes = np.array([len(text) + 1 for text in encoded_texts])
    data = b"".join(
        [_BOUNDARY_BYTE * order + text + _BOUNDARY_BYTE for text in encoded_texts]
    )
    windows = np.ndarray(len(data), ">i8", bytes(7) + data, strides=1)
    run_lengths = np.column_stack([np.full_like(sizes, order), sizes]).ravel()
    is_predicted = np.repeat(np.tile([False, True], len(encoded_texts)), run_lengths)
    return (windows & _ngram_mask(order))[is_predicted], sizes


def code_lengths(counts: DataFrame, order: int) -> DataFrame:
    """Return each distinct ``gram`` with the code length of its last byte in ``bits``, given its training count ``n``.

    N-grams that need scoring but never occur in the training data have ``n`` = 0. ``counts`` is scanned twice.
    """
    bigram_counts = np.zeros(1 << 16, np.int64)
    bigrams = (
        counts.groupBy(F.col("gram").bitwiseAND(_ngram_mask(1)).alias("pair"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    bigram_counts[bigrams["pair"].to_numpy()] = bigrams["n"].to_numpy()
    score_branch = partial(_branch_code_lengths, bigram_counts.reshape(256, 256), order)
    branches = counts.withColumn(
        "branch", F.shiftright("gram", 8).bitwiseAND(_ngram_mask(1))
    ).groupBy("branch")
    return branches.applyInArrow(
        lambda branch: score_branch(branch), "gram long, bits double"
    )


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the sum of ``values`` for each key in ``query_keys``. ``keys`` must be sorted."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return (
        prefix_sums[np.searchsorted(keys, query_keys, "right")]
        - prefix_sums[np.searchsorted(keys, query_keys, "left")]
    )


def _build_trie_levels(
    bigram_counts: np.ndarray, order: int, ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return the sorted training n-grams and their counts at each trie level, from the root down one branch."""
    previous_byte = ngrams[0] >> 8 & 0xFF
    top_levels = (
        (0, bigram_counts.sum(axis=0)),
        (previous_byte << 8, bigram_counts[previous_byte]),
    )
    levels = [
        (context | np.flatnonzero(row), row[row > 0]) for context, row in top_levels
    ]
    for depth in range(2, order + 1):
        nodes, node_indices = np.unique(
            ngrams[counts > 0] & _ngram_mask(depth), return_inverse=True
        )
        node_counts = np.zeros(len(nodes), np.int64)
        np.add.at(node_counts, node_indices, counts[counts > 0])
        levels.append((nodes, node_counts))
    return levels


def _branch_code_lengths(
    bigram_counts: np.ndarray, order: int, branch: pa.Table
) -> pa.Table:
    """Back off from the longest context to the root, adding an escape cost wherever a context has not seen the byte."""
    ngrams = branch["gram"].to_numpy()
    levels = _build_trie_levels(bigram_counts, order, ngrams, branch["n"].to_numpy())
    bits = np.zeros(len(ngrams))
    excluded_counts = 0
    pending = np.ones(len(ngrams), bool)
    for depth in range(order, -1, -1):
        nodes, counts = levels[depth]
        query_keys = ngrams & _ngram_mask(depth)
        symbol_counts = _sum_by_key(nodes, counts, query_keys)
        context_counts = _sum_by_key(nodes >> 8, counts, query_keys >> 8)
        escape_counts = _sum_by_key(nodes >> 8, np.ones_like(counts), query_keys >> 8)
        active = pending & (context_counts > 0)
        bits[active] += np.log2(
            (context_counts - excluded_counts + escape_counts)[active]
            / np.where(symbol_counts > 0, symbol_counts, escape_counts)[active]
        )
        pending &= symbol_counts == 0
        if depth:
            # Symbol exclusion: an escape rules out the bytes seen here, so the shorter context gives them no probability.
            excluded_counts = _sum_by_key(
                nodes >> 8,
                _sum_by_key(*levels[depth - 1], nodes & _ngram_mask(depth - 1)),
                query_keys >> 8,
            )
    bits[pending] += np.log2(max(256 - len(levels[0][0]), 1))
    return pa.table({"gram": ngrams, "bits": bits})
