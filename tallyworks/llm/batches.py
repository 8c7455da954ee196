"""Helpers for processing Arrow text batches in slices, so that task memory does not depend on the batch size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import temporary_settings

SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes. Rows are never split.

    The JVM and the Python worker hold several copies of each batch and its result, all outside the executor heap.
    """
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    )


def release_freed_memory() -> None:
    """Release unused Arrow memory to the OS and, on glibc, memory freed by NumPy arrays and Python strings."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``budget``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over slices of about ``slice_bytes``. Texts are never split, and nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[row_slice]
        for row_slice in slice_by_budget(
            pc.binary_length(texts).to_numpy() + 1, slice_bytes
        )
    )


def concat_results(results: Iterable[pa.Array]) -> pa.Array:
    """Concatenate per-slice results and release their working memory, since the worker may now go idle."""
    combined = pa.concat_arrays(list(results))
    release_freed_memory()
    return combined


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice. ``func`` must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return concat_results(map(func, iter_text_slices(texts, slice_bytes)))

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in every filter and UDF that uses its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Spark strings may contain invalid UTF-8, which is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the non-empty words in order and the index of each word's source text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(parts).filter(is_non_empty).to_numpy(),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
