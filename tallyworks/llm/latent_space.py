"""Randomised singular value decomposition of a distributed TF-IDF passage matrix (Halko et al., 2011).

The matrix A has one row per passage and stays on the executors. The method only needs the product of A^T A and a thin
matrix with at most one row per hashed term. Tasks compute partial products for their rows, and a shuffle sums them.

The corpus is multiplied only once, by the initial random projection. Later steps use the Nystrom approximation derived
from that product, as in the paper's single-pass variant. All corpus passages are weighted equally.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.alphabet import CodePointTable, alphabet
from tallyworks.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    run_positions,
    release_freed_memory,
    iter_text_slices,
)
from tallyworks.llm.passages import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    NUM_TERMS,
    TermVectors,
    tfidf_norms,
    extract_passages,
)

_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 512
_TERM_BATCH_SIZE = 4096
_SLICE_BYTES = 1 << 18
_TERM_VECTOR_SCHEMA = "term int, vector array<float>"

# Each task emits one vector per term regardless of its input size, so give it enough passages to amortise that cost.
_PASSAGES_PER_TASK = 1 << 21

# A term's occurrences are summed in runs of at most this length, vectorised across all runs.
_RUN_LENGTH = 16


@dataclass(frozen=True)
class CorpusGram:
    """The corpus Gram matrix A^T A, approximated as ``weight`` * F F^T. The ``factor`` F has one row per hashed term."""

    factor: np.ndarray
    weight: float = 1.0

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.factor @ (self.weight * (self.factor.T @ matrix))


def compute_corpus_gram(
    docs: DataFrame,
    weights: np.ndarray,
    passage_count: int,
    dimensions: int,
    seed: int = 0,
) -> CorpusGram:
    """Approximate the Gram matrix of all L2-normalised corpus passages, for use in an SVD with the same settings."""
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        passage_count // _PASSAGES_PER_TASK,
    )
    multiply_fn = partial(
        _multiply_text_batches, alphabet(with_digits=True), weights, dimensions, seed
    )
    sketch = np.zeros((NUM_TERMS, dimensions + _OVERSAMPLING), np.float32)
    _add_partial_sums(
        sketch,
        docs.select("text")
        .coalesce(num_partitions)
        .mapInArrow(multiply_fn, _TERM_VECTOR_SCHEMA),
    )
    eigenvalues, eigenvectors = _eigendecompose(
        _random_projection(dimensions, seed), sketch
    )
    # Drop the smallest eigenvalues, which would amplify rounding error in the single-precision sums.
    is_significant = eigenvalues > eigenvalues.max(initial=0) * 1e-6
    return CorpusGram(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
    )


def right_singular_vectors(
    rows: DataFrame,
    weights: np.ndarray,
    dimensions: int,
    power_steps: int = 1,
    seed: int = 0,
    corpus: CorpusGram | None = None,
) -> tuple[TermVectors, np.ndarray]:
    """Return the top right singular vectors, indexed by term, and their singular values; fewer if A has a lower rank.

    Each row of A is the TF-IDF vector of a passage's ``terms``, rescaled to norm ``scale``. The passages in
    ``corpus`` are treated as additional rows.
    """
    terms = np.sort(rows.select(F.explode("terms")).distinct().toArrow()[0].to_numpy())

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        multiply_fn = partial(
            _multiply_passage_batches, weights, TermVectors(terms, matrix[terms])
        )
        product = corpus.times(matrix) if corpus else np.zeros_like(matrix)
        _add_partial_sums(
            product,
            rows.select("terms", "scale").mapInArrow(multiply_fn, _TERM_VECTOR_SCHEMA),
        )
        return product

    basis = _random_projection(dimensions, seed)
    for _ in range(max(power_steps, 1)):
        basis = multiply_by_gram(basis)
        eigenvalues, eigenvectors = _eigendecompose(basis, basis)
        basis = basis @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _eigendecompose(basis, multiply_by_gram(basis))
    basis = (basis @ eigenvectors[:, :dimensions]).astype(np.float16)
    nonzero_terms = np.flatnonzero(basis.any(axis=1))
    return TermVectors(nonzero_terms, basis[nonzero_terms]), np.sqrt(
        eigenvalues[:dimensions]
    )


def _random_projection(dimensions: int, seed: int) -> np.ndarray:
    """Generate a Gaussian row per hashed term, rounded like :class:`TermVectors` so the driver and tasks agree."""
    rng = np.random.default_rng(seed)
    projection = np.empty((NUM_TERMS, dimensions + _OVERSAMPLING), np.float32)
    for chunk in np.array_split(projection, 16):
        chunk[:] = rng.standard_normal(chunk.shape, np.float32).astype(np.float16)
    return projection


def _eigendecompose(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of ``left.T @ right``, largest first, dropping rounding noise."""
    chunks = zip(np.array_split(left, 16), np.array_split(right, 16))
    values, vectors = np.linalg.eigh(
        sum(
            left_chunk.T.astype(np.float64) @ right_chunk
            for left_chunk, right_chunk in chunks
        )
    )
    significant_idx = np.flatnonzero(values > values.max(initial=0) * 1e-10)[::-1]
    return values[significant_idx].astype(np.float32), vectors[
        :, significant_idx
    ].astype(np.float32)


def _add_partial_sums(matrix: np.ndarray, partial_sums: DataFrame) -> None:
    """Aggregate the per-task vectors by term and add them to the corresponding rows of ``matrix`` in place."""
    bands = partial_sums.withColumn("band", F.col("term") % 256).groupBy("band")
    batches = bands.applyInArrow(_sum_band, _TERM_VECTOR_SCHEMA).toArrow().to_batches()
    while batches:
        sums = batches.pop()
        matrix[sums["term"].to_numpy()] += (
            sums["vector"].flatten().to_numpy().reshape(-1, matrix.shape[1])
        )
    # The allocators would otherwise retain the collected buffers for the lifetime of the application.
    release_freed_memory()


def _multiply_text_batches(
    char_table: CodePointTable,
    weights: np.ndarray,
    dimensions: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Multiply A^T A by the initial random projection, for all passages in one partition."""
    projection = TermVectors(np.arange(NUM_TERMS), _random_projection(dimensions, seed))
    projection.scale(weights)
    product = np.zeros((NUM_TERMS, dimensions + _OVERSAMPLING), np.float32)
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            passages = extract_passages(char_table, texts)
            projected = (
                passages.projected(projection)
                / np.square(tfidf_norms(passages.terms(), weights))[:, None]
            )
            block_vectors = np.zeros(
                (len(passages.blocks), product.shape[1]), np.float32
            )
            block_vectors[passages.first_block] = projected
            block_vectors[passages.first_block + 1] += projected
            _accumulate_term_vectors(product, passages.blocks, block_vectors)
    nonzero_terms = np.flatnonzero(product.any(axis=1))
    for start in range(0, len(nonzero_terms), _TERM_BATCH_SIZE):
        terms = nonzero_terms[start : start + _TERM_BATCH_SIZE].astype(np.int32)
        yield _to_term_vector_batch(terms, product[terms] * weights[terms, None])


def _accumulate_term_vectors(
    product: np.ndarray, blocks: np.ndarray, vectors: np.ndarray
) -> None:
    """Scatter-add each block's vector into the ``product`` row of every term in that block."""
    keys = np.sort(
        blocks.ravel().astype(np.int64) << 32 | np.arange(blocks.size) // BLOCK_WORDS
    )
    term_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    terms = keys[term_starts] >> 32
    counts = np.diff(term_starts, append=len(keys))
    rows = keys & 0xFFFFFFFF
    while len(terms):
        run_counts = -(-counts // _RUN_LENGTH)
        term_idx, run_idx = run_positions(run_counts)
        starts = sizes_to_offsets(counts)[term_idx] + run_idx * _RUN_LENGTH
        lengths = np.minimum(
            counts[term_idx] - run_idx * _RUN_LENGTH, _RUN_LENGTH
        ).astype(np.int8)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        term_idx = term_idx[longest_first]
        sums = vectors.take(rows.take(starts), axis=0)
        for offset in range(1, lengths.max()):
            num_active = np.count_nonzero(lengths > offset)
            sums[:num_active] += vectors.take(
                rows.take(starts[:num_active] + offset), axis=0
            )
        finished = np.flatnonzero(run_counts[term_idx] == 1)
        for chunk in np.array_split(finished, len(finished) // _ROW_BATCH_SIZE + 1):
            product[terms[term_idx[chunk]]] += sums.take(chunk, axis=0)
        # For terms with multiple runs, reduce the partial sums in the next iteration.
        rows = np.argsort(longest_first)[np.repeat(run_counts > 1, run_counts)]
        terms = terms[run_counts > 1]
        counts = run_counts[run_counts > 1]
        vectors = sums


def _multiply_passage_batches(
    weights: np.ndarray, term_vectors: TermVectors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE)
            terms = rows["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            scaled_weights = (
                weights[terms]
                * (
                    rows["scale"].to_numpy().astype(np.float32)
                    / tfidf_norms(terms, weights)
                )[:, None]
            )
            projected = scaled_weights[:, None, :] @ term_vectors.of(terms)
            yield _sum_by_term(terms.ravel(), scaled_weights[:, :, None] * projected)


def _sum_band(band: pa.Table) -> pa.Table:
    return pa.table(
        _sum_by_term(
            band["term"].to_numpy(),
            band["vector"].combine_chunks().flatten().to_numpy(),
        )
    )


def _sum_by_term(terms: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    columns = np.ascontiguousarray(vectors.reshape(len(terms), -1).T)
    sums = np.array([np.bincount(inverse, column) for column in columns], np.float32).T
    return _to_term_vector_batch(unique_terms, sums)


def _to_term_vector_batch(terms: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "term": terms,
            "vector": to_list_array(
                vectors.ravel(), np.full(len(terms), vectors.shape[1])
            ),
        }
    )
