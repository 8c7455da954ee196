"""Vectorized tokenization of texts in any Unicode script into lowercase words."""

import sys
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tallyworks.llm.batches import as_strings, sizes_to_offsets

# The Unicode blocks of the main writing systems, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    # The remaining scripts are written without spaces, so each character is treated as a word.
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 3 and follow the order above. Id 0 marks word separators.
_DIGITS, _OTHER_LETTERS, _FIRST_SCRIPT = 1, 2, 3
_FIRST_UNSPACED_SCRIPT = _FIRST_SCRIPT + list(SCRIPT_RANGES).index("Thai")
SCRIPT_COUNT = _FIRST_SCRIPT + len(SCRIPT_RANGES)

_SCRIPT_SHIFT = 24
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets for a batch of texts, which are concatenated in ``characters`` with a separator around each."""

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each word."""
        size = len(self.characters)
        powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        sums = np.add.reduceat(self.characters * powers, self.starts)
        hashes = (
            sums
            * powers[size - self.starts]
            * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
        )
        return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)


class CodePointTable:
    """Maps each code point to its script id (high bits) and lowercase form (low bits), or 0 for non-word characters."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def __getstate__(self) -> bytes:
        """Delta-encode and compress the table. Most deltas are 0 or 1, so tasks receive a few kB instead of 4 MB."""
        return zlib.compress(np.diff(self.table, prepend=np.uint32(0)), 1)

    def __setstate__(self, state: bytes) -> None:
        self.table = np.frombuffer(zlib.decompress(state), np.uint32).cumsum(
            dtype=np.uint32
        )

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into words, where a word is a run of letters from a single script."""
        strings = as_strings(texts)
        characters = self.table.take(
            np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
        )
        scripts = (characters >> _SCRIPT_SHIFT).astype(np.uint8)
        boundaries = (
            np.flatnonzero(
                (scripts[1:] != scripts[:-1]) | (scripts[1:] >= _FIRST_UNSPACED_SCRIPT)
            )
            + 1
        )
        start_indices = np.flatnonzero(scripts[boundaries] > 0)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in strings])) + 1
        )
        word_counts = np.diff(np.searchsorted(starts, text_starts))
        return TokenizedTexts(
            characters, text_starts[:-1], starts, ends, scripts[starts], word_counts
        )


@cache
def alphabet(with_digits: bool = False) -> CodePointTable:
    """Build the lookup table for all Unicode letters. If ``with_digits`` is set, runs of digits also count as words."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")

    def build_mask(character_class: str) -> np.ndarray:
        mask = np.zeros(len(code_points), bool)
        for match in regex.finditer(character_class + "+", all_chars):
            mask[match.start() : match.end()] = True
        return mask

    scripts = np.where(build_mask(r"\p{L}"), _OTHER_LETTERS, 0).astype(np.uint32)
    is_letter_or_mark = build_mask(r"[\p{L}\p{M}]")
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _FIRST_SCRIPT):
        for first, last in ranges:
            scripts[first : last + 1] = script_id * is_letter_or_mark[first : last + 1]
    if with_digits:
        scripts[build_mask(r"\p{N}")] = _DIGITS
    uppercase_points = np.flatnonzero(build_mask(r"[\p{Lu}\p{Lt}]"))
    code_points[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return CodePointTable(
        np.where(scripts > 0, scripts << _SCRIPT_SHIFT | code_points, 0).astype(
            np.uint32
        )
    )
