"""Split texts into overlapping passages and represent them as hashed TF-IDF vectors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.alphabet import CodePointTable, alphabet
from tallyworks.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    run_positions,
    make_text_udf,
    iter_text_slices,
)

# Passages are sliding windows of two word blocks, with a stride of one block.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

# Words are hashed into a fixed number of terms. An extra zero-weight term pads the last block of each text.
_TERM_BITS = 16
_PADDING_TERM = 1 << _TERM_BITS
NUM_TERMS = _PADDING_TERM + 1

SLICE_BYTES = 1 << 17


class TermVectors:
    """Lookup table of term vectors, with zeros for missing terms. Serialized to executors in half precision."""

    def __init__(self, terms: np.ndarray, vectors: np.ndarray):
        self.__setstate__((terms, vectors.astype(np.float16)))

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        return self.terms, self._vectors[:-1].astype(np.float16)

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]) -> None:
        self.terms, vectors = state
        self._vectors = np.pad(vectors, ((0, 1), (0, 0))).astype(np.float32)
        self._rows = np.full(NUM_TERMS, len(self.terms), np.int32)
        self._rows[self.terms] = np.arange(len(self.terms))

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self._vectors.take(self._rows.take(terms), axis=0)

    def scale(self, weights: np.ndarray) -> None:
        """Multiply each vector by its term's weight, in place."""
        self._vectors[:-1] *= weights[self.terms, None]


@dataclass(frozen=True)
class Passages:
    """Passages from a slice of texts, each located by ``text``, ``first_block`` and ``first_word`` within its text."""

    word_hashes: np.ndarray
    word_offsets: np.ndarray
    blocks: np.ndarray
    text: np.ndarray
    first_block: np.ndarray
    first_word: np.ndarray

    def terms(self) -> np.ndarray:
        """Return one row of terms per passage, including duplicates."""
        return np.hstack(
            [self.blocks[self.first_block], self.blocks[self.first_block + 1]]
        )

    def words_of(self, text_index: int) -> np.ndarray:
        return self.word_hashes[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def projected(self, term_vectors: TermVectors) -> np.ndarray:
        """Sum each passage's term vectors. Each block sum is computed once and reused by overlapping passages."""
        block_sums = term_vectors.of(self.blocks[:, 0])
        for terms in self.blocks.T[1:]:
            block_sums += term_vectors.of(terms)
        return (block_sums[:-1] + block_sums[1:]).take(self.first_block, axis=0)


def extract_passages(code_point_table: CodePointTable, texts: pa.Array) -> Passages:
    """Split texts into passages that together cover every word. Texts with no words produce no passages."""
    words = code_point_table.words(texts)
    hashes = words.hashes()
    word_offsets = sizes_to_offsets(words.per_text)
    block_counts = np.where(
        words.per_text > 0, np.maximum(-(-words.per_text // BLOCK_WORDS), 2), 0
    )
    block_offsets = sizes_to_offsets(block_counts)
    blocks = np.full(block_offsets[-1] * BLOCK_WORDS, _PADDING_TERM, np.int32)
    shifts = np.repeat(
        (block_offsets * BLOCK_WORDS - word_offsets)[:-1], words.per_text
    )
    blocks[np.arange(len(hashes)) + shifts] = hashes >> np.uint64(64 - _TERM_BITS)
    text_index, position = run_positions(np.maximum(block_counts - 1, 0))
    first_block = block_offsets[text_index] + position
    return Passages(
        hashes,
        word_offsets,
        blocks.reshape(-1, BLOCK_WORDS),
        text_index,
        first_block,
        position * BLOCK_WORDS,
    )


def passage_terms(text: Column | str) -> Column:
    """Return the terms of each passage in a text as an array of arrays."""
    return make_text_udf(
        partial(_term_lists, alphabet(with_digits=True)),
        "array<array<int>>",
        SLICE_BYTES,
    )(text)


def compute_idf_weights(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's corpus-wide IDF weight, treating passages as documents, and the total passage count."""
    counts = docs.select("text").mapInArrow(
        partial(_count_terms, alphabet(with_digits=True)), "term long, n long"
    )
    totals = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    passage_freqs = np.zeros(NUM_TERMS, np.int64)
    passage_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
    num_passages = int(passage_freqs[_PADDING_TERM])
    weights = np.log((num_passages + 2) / (passage_freqs + 1)).astype(np.float32)
    weights[_PADDING_TERM] = 0
    return weights, num_passages


def tfidf_norms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    sorted_terms, is_first = _sort_terms(terms)
    columns = np.arange(PASSAGE_WORDS, dtype=np.int8)
    prior_occurrences = columns - np.maximum.accumulate(is_first * columns, axis=1)
    # The first n odd numbers sum to n squared, which gives the squared term frequency.
    return np.sqrt(
        np.einsum(
            "ij,ij->i", np.square(weights.take(sorted_terms)), 2 * prior_occurrences + 1
        )
    )


def tfidf_inner_products(
    terms: np.ndarray, other_terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the row-wise inner products of the TF-IDF vectors of ``terms`` and ``other_terms``."""
    counts = np.zeros(other_terms.shape, np.int8)
    for column in terms.T:
        counts += other_terms == column[:, None]
    return np.einsum("ij,ij->i", np.square(weights.take(other_terms)), counts)


def _sort_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_terms = np.sort(terms, axis=1)
    return sorted_terms, np.diff(sorted_terms, axis=1, prepend=np.int32(-1)) != 0


def _term_lists(code_point_table: CodePointTable, texts: pa.Array) -> pa.ListArray:
    passages = extract_passages(code_point_table, texts)
    rows = to_list_array(
        passages.terms().ravel(), np.full(len(passages.text), PASSAGE_WORDS)
    )
    return to_list_array(rows, np.bincount(passages.text, minlength=len(texts)))


def _count_terms(
    code_point_table: CodePointTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term in one partition. The padding term's slot stores the passage total."""
    passage_freqs = np.zeros(NUM_TERMS, np.int64)
    num_passages = 0
    for batch in batches:
        for texts in iter_text_slices(batch["text"], SLICE_BYTES):
            sorted_terms, is_first = _sort_terms(
                extract_passages(code_point_table, texts).terms()
            )
            passage_freqs += np.bincount(sorted_terms[is_first], minlength=NUM_TERMS)
            num_passages += len(sorted_terms)
    passage_freqs[_PADDING_TERM] = num_passages
    yield pa.record_batch(
        {"term": np.flatnonzero(passage_freqs), "n": passage_freqs[passage_freqs > 0]}
    )
