"""Brute-force reference implementations of the corpus operators."""

import base64
import os
import re
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from xxhash import xxh64_intdigest

from tallyworks.llm.vocabulary import (
    DEFAULT_RANK_FILE,
    TOKENIZER_DIR_ENV_VAR,
    SPLIT_PATTERN,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(nodes: Iterable[Hashable], edges: Iterable[Sequence]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def hamming_components(fingerprints: Iterable[int], max_distance: int = 4) -> dict:
    distinct = set(fingerprints)
    pairs = combinations(distinct, 2)
    return components(
        distinct,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def compute_simhash(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def deduplicate_lines(rows: Sequence[Sequence], similarity: float = 0.8) -> list[tuple]:
    """Remove near-duplicate lines by checking each line's Jaccard similarity to every earlier line."""
    seen_word_sets = []
    results = {}
    threshold = Fraction(str(similarity))

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap * threshold.denominator
            >= (len(left) + len(right) - overlap) * threshold.numerator
        )

    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_line_nos = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(words_of(line.lower())):
                if any(
                    is_near_duplicate(words, seen_words)
                    for seen_words in seen_word_sets
                ):
                    removed_line_nos.append(line_no)
                seen_word_sets.append(words)
        deduplicated_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduplicated_text,
            len(lines),
            removed_line_nos,
        )
    return [results[row] for row in rows]


def subsequence_length(left: Sequence, right: Sequence) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


@cache
def library_encoding() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
