"""Byte-level BPE as a monoid: the token ids of two adjacent texts can be joined into those of their concatenation.

A join re-encodes a window around the split point and expands it until the ids outside it provably cannot
change. A window boundary is safe in two cases:

- It falls on a transition between character classes. No pre-token (a match of the split pattern) crosses
  such a position and the pattern has no lookbehind, so the two sides are independent.
- It falls inside a pre-token, and re-encoding leaves the window's id at that boundary unchanged. A sequence
  of ids is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023).
"""

import base64
from collections.abc import Callable, Sequence
from heapq import heappop, heappush
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ebbline.llm.pieces import to_list_array, as_numpy, lengths_to_offsets
from ebbline.llm.word_cache import (
    ID_LIST_TYPE,
    WordCache,
    encode_by_mask,
    concat_lists_by_offsets,
)
from ebbline.sources.folders import PathLike

# Pre-tokenization regex that corresponds to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where pre-tokenization can safely restart: at a guaranteed pre-token boundary, or well inside a pre-token.
_BOUNDARY_PATTERN = r"""(?x)
    (?P<between> (?<=\S)\s | (?<=\p{L})\P{L} | (?<=\p{N})\P{N} )
    | (?<=\p{L}{3})\p{L}{2} | (?<=\p{N}{3})\p{N}{2} | (?<=\s{3})\s{2} | (?<=[^\s\p{L}\p{N}]{3})[^\s\p{L}\p{N}]{2}
"""
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)
_NO_RANK = 1 << 62
_DECODING_FAN_IN = 256


def read_ranks(path: PathLike) -> list[bytes]:
    """Read a rank file and return its tokens indexed by rank. Each line holds a base64 token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


def tree_reduce[Part](
    parts: Sequence[Part], combine: Callable[[Part, Part], Part]
) -> Part:
    """Reduce a non-empty sequence as a balanced binary tree, preserving order."""
    mid = len(parts) // 2
    return (
        combine(tree_reduce(parts[:mid], combine), tree_reduce(parts[mid:], combine))
        if mid
        else parts[0]
    )


def _cut[Text: (str, bytes)](text: Text, size: int) -> list[Text]:
    return [text[start : start + size] for start in range(0, max(1, len(text)), size)]


class Encoder:
    """Byte-level BPE encoder based on tree reduction.

    Texts are split into leaves of `leaf_chars` characters, and long pre-tokens into leaves of `leaf_bytes`
    bytes. Neither size affects the output. All leaves in a batch are encoded together, so each distinct
    word is encoded only once.
    """

    def __init__(
        self, tokens: Sequence[bytes], leaf_chars: int = 2048, leaf_bytes: int = 32
    ) -> None:
        self._tokens = tokens
        self._leaf_chars = leaf_chars
        self._leaf_bytes = leaf_bytes
        self._ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._edge_at = regex.compile(_BOUNDARY_PATTERN).match
        self._cache = WordCache()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(merges))
        self._pair_ranks = np.array([*merges.values(), _NO_RANK])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text into an array of token ids."""
        leaves = [_cut(text, self._leaf_chars) for text in texts]
        encoded = self._cache.encode(
            pa.array(chain.from_iterable(leaves), pa.string()), self._encode_words
        )
        ids = as_numpy(encoded.values)
        leaf_ids = (
            ids[start:end]
            for start, end in pairwise(as_numpy(encoded.offsets).tolist())
        )
        return [
            tree_reduce(list(islice(leaf_ids, len(text_leaves))), self.join)
            for text_leaves in leaves
        ]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Combine the token ids of two adjacent texts into the encoding of their concatenation."""
        left_size = right_size = 1
        while True:
            start, starts_pretoken = self._next_edge(left, len(left) - left_size, -1)
            end, ends_pretoken = self._next_edge(right, right_size, 1)
            window = left[start:].tolist() + right[:end].tolist()
            pretokens = map(str.encode, self._matches(self._bytes(window).decode()))
            new_ids = [
                token
                for pretoken in pretokens
                for token in self._as_token(pretoken) or self._merge(pretoken)
            ]
            start_ok = starts_pretoken or new_ids[0] == window[0]
            end_ok = ends_pretoken or new_ids[-1] == window[-1]
            if start_ok and end_ok:
                return np.concatenate(
                    [left[:start], np.array(new_ids, np.int32), right[end:]]
                )
            left_size = left_size if start_ok else 2 * (len(left) - start)
            right_size = right_size if end_ok else 2 * end

    def _next_edge(self, ids: np.ndarray, pos: int, step: int) -> tuple[int, bool]:
        """Return the nearest candidate window boundary in direction `step` and whether it separates pre-tokens."""
        while 0 < pos < len(ids):
            if self._tokens[ids[pos]][0] not in _UTF8_CONTINUATION_BYTES:
                contexts = (ids[max(0, pos - 12) : pos], ids[pos : pos + 8])
                before, after = (
                    self._bytes(context.tolist()).decode(errors="ignore")
                    for context in contexts
                )
                if boundary := self._edge_at(before + after, len(before)):
                    return pos, boundary["between"] is not None
            pos += step
        return 0 if step < 0 else len(ids), True

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        def encode_individually(remaining: pa.Array) -> pa.ListArray:
            return pa.array(
                map(self._encode_match, remaining.to_pylist()), ID_LIST_TYPE
            )

        pretokens_per_word = list(map(self._matches, as_numpy(words)))
        pretokens = [
            pretoken.encode() for pretoken in chain.from_iterable(pretokens_per_word)
        ]
        is_leaf = np.array(
            [len(p) <= self._leaf_bytes and p not in self._ranks for p in pretokens],
            bool,
        )
        encoded = encode_by_mask(
            pa.array(pretokens, pa.binary()),
            is_leaf,
            self._merge_all,
            encode_individually,
        )
        return concat_lists_by_offsets(
            encoded, lengths_to_offsets(list(map(len, pretokens_per_word)))
        )

    def _as_token(self, pretoken: bytes) -> list[int]:
        return [self._ranks[pretoken]] if pretoken in self._ranks else []

    def _encode_match(self, pretoken: bytes) -> list[int]:
        leaves = map(self._merge, _cut(pretoken, self._leaf_bytes))
        return self._as_token(pretoken) or tree_reduce(
            list(leaves), self._join_inside_match
        )

    def _join_inside_match(self, left: list[int], right: list[int]) -> list[int]:
        radius = 1
        while True:
            window = left[-radius:] + right[:radius]
            new_ids = self._merge(self._bytes(window))
            if (radius >= len(left) or new_ids[0] == window[0]) and (
                radius >= len(right) or new_ids[-1] == window[-1]
            ):
                return left[:-radius] + new_ids + right[radius:]
            radius *= 2

    def _merge(self, data: bytes) -> list[int]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain.

        A window in a long run of one character can span the entire run, so candidate pairs are kept in a heap.
        """
        size, ranks, heap = len(data), self._ranks, []
        # Linked list indexed by byte offset: the end of the part starting there (0 if none) and the previous start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]])
                and (rank := ranks.get(data[start:end])) is not None
            ):
                heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [ranks[data[start:end]] for start, end in enumerate(ends) if end]

    def _merge_all(self, leaves: pa.BinaryArray) -> pa.ListArray:
        """Apply a vectorized `_merge` to short pre-tokens that are not in the vocabulary.

        Pre-tokens with the same number of remaining parts are processed together in one matrix.
        """
        lengths = as_numpy(pc.binary_length(leaves))
        starts = lengths_to_offsets(lengths)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(as_numpy(leaves)), np.uint8)]
        max_len = lengths.max(initial=1)
        rows = np.zeros(0, int)
        parts = np.zeros((0, max_len), int)
        result = np.full((len(leaves), max_len), -1, np.int32)
        for width in range(max_len, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.append(rows, new_rows)
            parts = np.vstack([parts, byte_ids[starts[new_rows, None] + range(width)]])
            pairs = parts[:, :-1] << 32 | parts[:, 1:]
            ranks = self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            merge_pos = ranks.argmin(axis=1, keepdims=True)
            min_ranks = np.take_along_axis(ranks, merge_pos, axis=1)
            is_done = min_ranks[:, 0] == _NO_RANK
            result[rows[is_done], :width] = parts[is_done]
            parts = np.where(
                np.arange(width - 1) < merge_pos, parts[:, :-1], parts[:, 1:]
            )
            np.put_along_axis(parts, merge_pos, min_ranks, axis=1)
            rows, parts = rows[~is_done], parts[~is_done]
        return to_list_array(result[result >= 0], (result >= 0).sum(axis=1))

    def _bytes(self, ids: Sequence[int]) -> bytes:
        return b"".join([self._tokens[token] for token in ids])


def decode_ids(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """Decode each list of token ids to bytes by concatenating adjacent parts in a tree reduction."""
    parts = tokens.take(ids.flatten())
    counts = as_numpy(ids.value_lengths())
    while (counts != 1).any():
        parent_counts = np.maximum(1, -(-counts // _DECODING_FAN_IN))
        child_counts = np.full(parent_counts.sum(), _DECODING_FAN_IN)
        child_counts[np.cumsum(parent_counts) - 1] = (
            counts - (parent_counts - 1) * _DECODING_FAN_IN
        )
        parts = pc.binary_join(to_list_array(parts, child_counts), b"")
        counts = parent_counts
    return parts
