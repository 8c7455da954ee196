"""Byte-level BPE tokenizer: rank file loading, pre-tokenization and vectorized batch encoding."""

import base64
import heapq
import os
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyworks.errors import ConfigurationError
from tallyworks.llm.batches import as_strings, to_list_array, sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenizer pattern used to train the rank files. Each match is a piece; merges never cross piece boundaries.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each vectorized step merges one pair per piece. The few pieces that need more steps fall back to a per-piece loop.
_VECTORIZED_STEPS = 32


class Vocabulary:
    """A byte-level BPE vocabulary, built from tokens in rank order.

    A token's rank is its id. Adjacent tokens are merged in order of the merged token's rank.
    """

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = len(tokens)
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_ranks = {
            ranks[token[:split_at]] * self.size + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merge_ranks), dtype=np.int64)
        # Unknown pairs resolve to index -1, which holds a sentinel rank greater than any token's.
        self._unions = np.array([*merge_ranks.values(), self.size], np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Fragments are deduplicated before splitting, and pieces before merging."""
        return _encode_parts(
            _split_into_fragments(texts),
            lambda fragments: _encode_parts(
                _pretokenize(fragments), self._encode_pieces
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into its concatenated bytes."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            to_list_array(self._tokens.take(ids.flatten()), sizes), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy()
        merged = self._merge(self._byte_ids[_concat_bytes(pieces)], sizes)
        is_token = merged >= 0
        bpe_ids = to_list_array(
            merged[is_token],
            np.diff(sizes_to_offsets(is_token)[sizes_to_offsets(sizes)]),
        )
        # A piece that exactly matches a token is encoded as that token, even if no merge sequence would produce it.
        exact_ids = pc.index_in(pieces, self._tokens)
        return pc.if_else(
            exact_ids.is_valid(),
            to_list_array(exact_ids.fill_null(0), np.ones(len(pieces), np.int32)),
            bpe_ids,
        )

    def _union_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._unions[
            self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply BPE merges to consecutive pieces of the given sizes, padding each to its original length with -1."""
        result = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids), dtype=np.int32)
        pair_ranks = self._union_of(ids, np.roll(ids, -1))
        pair_ranks[sizes_to_offsets(sizes)[1:] - 1] = self.size
        for _ in range(_VECTORIZED_STEPS):
            offsets = sizes_to_offsets(sizes)
            best_pairs = np.minimum.reduceat(
                pair_ranks.astype(np.int64) << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < self.size
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_idx], pair_ranks[merge_idx] = pair_ranks[merge_idx], self.size
            with_next = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
            with_prev = merge_idx[merge_idx > offsets[:-1][can_merge]]
            pair_ranks[with_next] = self._union_of(ids[with_next], ids[with_next + 2])
            pair_ranks[with_prev - 1] = self._union_of(
                ids[with_prev - 1], ids[with_prev]
            )
            is_active = np.repeat(can_merge, sizes)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = ids[finished]
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            ids = ids[active]
            pair_ranks = pair_ranks[active]
            positions = positions[active]
            sizes = sizes[can_merge] - 1
            if not sizes.size:
                return result
        merge_ranks = dict(zip(self._pairs.tolist(), self._unions.tolist()))
        for start, size in zip(sizes_to_offsets(sizes), sizes):
            tokens = self._merge_one(ids[start : start + size].tolist(), merge_ranks)
            result[positions[start : start + len(tokens)]] = tokens
        return result

    def _merge_one(self, ids: list[int], merge_ranks: dict[int, int]) -> list[int]:
        """Apply BPE merges to a single piece in O(n log n), using a heap over a doubly linked list."""
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def get_pair_rank(pos: int) -> int | None:
            is_pair = pos >= 0 and ids[pos] >= 0 and next_pos[pos] < end
            return (
                merge_ranks.get(ids[pos] * self.size + ids[next_pos[pos]])
                if is_pair
                else None
            )

        def push_pair(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(end):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = rank, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(pos)
                push_pair(prev_pos[pos])
        return [token for token in ids if token >= 0]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a file of base64 tokens and their ranks. Defaults to the multilingual rank file in ``$TOKENIZER_DIR``."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"Name a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds one"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
    with open(path, "rb") as rank_file:
        tokens = {
            int(fields[1]): base64.b64decode(fields[0])
            for fields in map(bytes.split, rank_file)
            if fields
        }
    return Vocabulary(
        [tokens.get(rank, b"") for rank in range(max(tokens, default=-1) + 1)]
    )


def _concat_bytes(texts: pa.Array) -> np.ndarray:
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([len(texts)])), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8)


def _split_into_fragments(texts: pa.Array) -> pa.ListArray:
    """Split texts at a subset of the piece boundaries detectable from raw bytes, never inside a whitespace run.

    Splits occur between an ASCII letter and a following ASCII non-letter, and before a space that follows a visible
    one- or two-byte character.
    """
    data = _concat_bytes(texts)
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_ascii = data < 0x80
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & (is_ascii & ~is_letter)[1:]
        | (is_ascii & (data > 0x20))[:-1] & is_space[1:]
    )
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & is_space[2:]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return to_list_array(fragments, np.diff(np.searchsorted(offsets, text_starts)))


def _pretokenize(fragments: pa.Array) -> pa.ListArray:
    pieces, offsets = [], [0]
    for fragment in as_strings(fragments):
        pieces += SPLIT_PATTERN.findall(fragment, concurrent=False)
        offsets.append(len(pieces))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(pieces, pa.binary())
    )


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each list's parts, encoding each distinct part only once."""
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)
