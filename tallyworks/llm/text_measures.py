"""Text measures used by the quality rules. Words are split on ASCII whitespace and lines on line feeds."""

from collections.abc import Callable, Sequence
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.batches import as_bytes, split_on_whitespace

SYMBOLS = "#*$%&|<>"

# In UTF-8, every character has exactly one byte outside this range.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Measures:
    """Measures for a batch of texts, looked up by name, computed lazily and cached."""

    def __init__(self, texts: pa.Array, cached: dict[str, np.ndarray] | None = None):
        self.texts = texts
        self._known = cached or {}
        self._words = None

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self).astype(np.int64)
        return self._known[name]

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by ``mask``, preserving cached values."""
        return Measures(
            self.texts.filter(mask),
            {name: values[mask] for name, values in self._known.items()},
        )

    def words(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words in order, along with the index of the text each belongs to."""
        if self._words is None:
            words, text_indices = split_on_whitespace(self.texts)
            self._words = words.dictionary_encode(), text_indices
        return self._words

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.words()[1][mask], minlength=len(self.texts))

    def count_listed(self, word_list: Sequence[str]) -> np.ndarray:
        """Count each text's words found in ``word_list``, after lowercasing A-Z and trimming punctuation."""
        words, _ = self.words()
        normalized = pc.ascii_lower(pc.ascii_trim(words.dictionary, punctuation))
        is_listed = pc.is_in(normalized, pa.array(word_list, normalized.type)).to_numpy(
            zero_copy_only=False
        )
        return self.count_words(is_listed[words.indices.to_numpy()])


def _per_text_measure(
    count_fn: Callable[[bytes], int],
) -> Callable[[Measures], np.ndarray]:
    return lambda measures: np.array(
        [count_fn(text) for text in as_bytes(measures.texts)]
    )


def _char_count_measure(characters: str) -> Callable[[Measures], np.ndarray]:
    ignored_bytes = bytes(byte for byte in range(256) if chr(byte) not in characters)
    return _per_text_measure(lambda text: len(text.translate(None, ignored_bytes)))


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _count_duplicate_lines(text: bytes) -> int:
    lines = _non_blank_lines(text)
    return len(lines) - len(set(lines))


def _count_words(measures: Measures) -> np.ndarray:
    return np.bincount(
        split_on_whitespace(measures.texts)[1], minlength=len(measures.texts)
    )


def _count_repeated_trigram_words(measures: Measures) -> np.ndarray:
    words, text_indices = measures.words()
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocab_size = len(words.dictionary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize the bigrams to dense ids so that the trigram ids fit in 64 bits.
    bigram_ids = pd.factorize(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )[0]
    repeat_starts = starts[
        pd.Series(bigram_ids * vocab_size + word_ids[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return measures.count_words(is_repeated)


MEASURES = {
    "n_words": _count_words,
    # Code points, excluding ASCII whitespace.
    "word_chars": _per_text_measure(
        lambda text: len(
            text.translate(None, whitespace.encode() + _CONTINUATION_BYTES)
        )
    ),
    "n_symbols": _char_count_measure(SYMBOLS),
    "n_capitals": _char_count_measure(ascii_uppercase),
    "n_digits": _char_count_measure(digits),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": _per_text_measure(lambda text: len(_non_blank_lines(text))),
    "n_dup_lines": _per_text_measure(_count_duplicate_lines),
    # Words covered by a trigram that occurs more than once in the text, including its first occurrence.
    "n_repeat_words": _count_repeated_trigram_words,
}
