"""Word sequence alignment: longest common subsequence (LCS) and exact phrase matching."""

from collections import defaultdict
from collections.abc import Sequence


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs a DP row into one integer (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & word_mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(pattern) - unmatched.bit_count()


def max_windowed_lcs(
    pattern: Sequence[int], words: Sequence[int], at_least: int
) -> int:
    """Return the maximum LCS length between ``pattern`` and sliding windows of ``words`` up to 1.5 times its length.

    Windowing stops common words scattered across a page from inflating the score. Returns 0 below ``at_least``.
    """
    upper_bound = lcs_length(pattern, words)
    max_length = 0
    if upper_bound < at_least:
        return 0
    for start in range(0, len(words), max(len(pattern) // 4, 1)):
        max_length = max(
            max_length,
            lcs_length(pattern, words[start : start + len(pattern) * 3 // 2]),
        )
        if max_length == upper_bound:
            break
    return max_length if max_length >= at_least else 0


def contains_phrase(phrase: list[int], words: list[int]) -> bool:
    """Return whether ``phrase`` is non-empty and occurs contiguously in ``words``."""
    starts = (start for start, word in enumerate(words) if word == phrase[0])
    return bool(phrase) and any(
        words[start : start + len(phrase)] == phrase for start in starts
    )
