"""NumPy implementation of the :mod:`tallyworks.llm.set_join` sketches for document lines.

Spark evaluates higher-order array functions in interpreted mode, so sketching accounts for half the cost of a line
join. This module vectorizes it over slices of texts. Its hashes differ from the built-in ones but give the same matches.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    run_positions,
    iter_text_slices,
)
from tallyworks.llm.corpus import DOCUMENT_KEY, document_key
from tallyworks.llm.set_join import LARGE_SET_SIZE, JaccardThreshold, rarity_table

_SKETCH_SCHEMA = """doc_id long, text_hash long, line_no int, size long, parity long, odd_parity long, digest long, band int,
    prefix array<int>, anchors array<int>"""

_SLICE_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each 64-bit sort key packs the line index, 7 bits of rarity and the word hash, so one sort covers many lines.
_HASH_BITS = 48
_LINES_PER_SORT = 1 << 9


def sketch_lines(
    docs: DataFrame, jaccard: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    """Return the document key, ``line_no`` and sketch of every line that contains at least one word."""
    texts = docs.select(*document_key(), F.lower("text").alias("text"))
    counts = texts.select("text").mapInArrow(
        partial(_count_slots, 1 << rarity_bits), "slot long, count long"
    )
    (rarity,) = rarity_table(
        counts.groupBy("slot").agg(F.sum("count").alias("count")), rarity_bits
    ).first()
    return texts.mapInArrow(
        partial(_sketch_batches, np.array(rarity, np.uint8), jaccard.threshold),
        _SKETCH_SCHEMA,
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte chunks and return the hashes with the word count of each line."""
    data = np.frombuffer(b"\n".join([b"", *texts, b" " * 7]), np.uint8)
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    pending = np.arange(len(starts))
    offsets = starts
    remaining = boundaries[1::2] - starts
    hashes = remaining.view(np.uint64) * _HASH_MULTIPLIER
    while pending.size:
        hashes[pending] = _mix_hashes(
            hashes.take(pending) ^ windows[offsets] & masks.take(remaining, mode="clip")
        )
        unfinished = np.flatnonzero(remaining > 8)
        pending = pending.take(unfinished)
        offsets = offsets.take(unfinished) + 8
        remaining = remaining.take(unfinished) - 8
    return hashes, np.diff(np.searchsorted(starts, np.flatnonzero(data == 0x0A)))


def _count_slots(
    num_slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(num_slots, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            np.add.at(
                counts,
                _hash_words(as_bytes(texts))[0].view(np.int64) & num_slots - 1,
                1,
            )
    yield pa.record_batch({"slot": np.flatnonzero(counts), "count": counts[counts > 0]})


def _sketch_batches(
    rarity: np.ndarray, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset, parts = 0, []
        for texts in map(as_bytes, iter_text_slices(batch["text"], _SLICE_BYTES)):
            hashes, word_counts = _hash_words(texts)
            text_index, line_no = run_positions(
                np.array([text.count(b"\n") + 1 for text in texts])
            )
            if (nonblank := np.flatnonzero(word_counts)).size:
                keys = {
                    name: batch[name].take(row_offset + text_index[nonblank])
                    for name in DOCUMENT_KEY
                }
                sketches = _compute_sketches(
                    *_sort_words_by_rarity(hashes, word_counts[nonblank], rarity),
                    threshold,
                )
                parts.append(
                    pa.record_batch(
                        {
                            **keys,
                            "line_no": line_no[nonblank].astype(np.int32),
                            **sketches,
                        }
                    )
                )
            row_offset += len(texts)
        if parts:
            yield pa.concat_batches(parts)


def _sort_words_by_rarity(
    hashes: np.ndarray, word_counts: np.ndarray, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct word hashes, rarest first, and the number of distinct words per line."""
    starts = sizes_to_offsets(word_counts)[:-1]
    line_index = np.repeat(
        np.arange(len(starts), dtype=np.uint64) % _LINES_PER_SORT, word_counts
    )
    rarity_level = rarity.take(hashes.view(np.int64) & len(rarity) - 1)
    keys = (line_index << 7 | rarity_level) << _HASH_BITS | hashes >> 64 - _HASH_BITS
    for chunk in np.split(keys, starts[_LINES_PER_SORT::_LINES_PER_SORT]):
        chunk.sort()
    is_first = np.append(True, keys[1:] != keys[:-1])
    unique_indices = np.flatnonzero(is_first)
    return _mix_hashes(keys.take(unique_indices) & (1 << _HASH_BITS) - 1), np.diff(
        np.searchsorted(unique_indices, starts), append=len(unique_indices)
    )


def _compute_sketches(
    word_hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    starts = sizes_to_offsets(sizes)[:-1]
    max_distance = 1 - threshold
    prefix_lengths = (
        sizes * max_distance.numerator // max_distance.denominator
        + sizes // LARGE_SET_SIZE
        + 1
    )
    line_index, position = run_positions(prefix_lengths)
    bit_masks = (np.uint64(1) << (word_hashes >> 58)).view(np.int64)
    hashes32 = word_hashes.astype(np.int32)
    prefix_last, suffix_first, suffix_second = (
        hashes32[starts + np.minimum(prefix_lengths + shift, sizes) - 1]
        for shift in range(3)
    )
    anchors = np.column_stack(
        [prefix_last * 31 + suffix_first, suffix_first * 31 + suffix_second]
    )
    return {
        "size": sizes,
        "parity": np.bitwise_xor.reduceat(bit_masks, starts),
        "odd_parity": pa.array(
            np.bitwise_xor.reduceat(bit_masks * (hashes32 & 1), starts),
            mask=sizes < LARGE_SET_SIZE,
        ),
        "digest": np.add.reduceat(word_hashes, starts).view(np.int64),
        "band": np.frexp(sizes)[1],
        "prefix": to_list_array(
            hashes32[starts[line_index] + position], prefix_lengths
        ),
        "anchors": to_list_array(anchors.ravel(), np.full(len(sizes), 2)),
    }
