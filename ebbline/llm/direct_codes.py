"""Directly addressable codes for token ids (Brisaboa, Ladra and Navarro, 2013).

Each id is split into bit chunks, least significant first. Level k stores the k-th chunk of every id that
has one, plus a continuation bitmap marking the ids with more chunks. The rank of an id's bit (the number
of set bits before it) is its index in the next level, and a rank directory lets that be computed from one
64-byte bitmap block. Random access therefore takes a few small reads per level and decodes no neighboring ids.

The binary layout is little-endian:

    header   level count (1 byte); then, per level, chunk width (1 byte) and chunk count (4 bytes)
    levels   packed chunks; then, except for the last level, the block-padded bitmap and a 4-byte rank per block
"""

import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ReadAt = Callable[[int, int], bytes]

_LEVEL_HEADER = "<BI"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Cost in bits of one continuation flag, including the amortized rank directory overhead.
_FLAG_COST = 1 + 32 / _BLOCK_BITS


def encode(ids: np.ndarray) -> bytes:
    """Encode fewer than 2 ** 32 unsigned 32-bit ids, using the chunk widths that minimize the encoded size."""
    remaining = ids.astype("<u4")
    widths = find_optimal_widths(remaining)
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack(_LEVEL_HEADER, width, len(remaining)))
        body.append(_pack_bits(remaining, width))
        if level < len(widths):
            remaining = remaining >> width
            has_more = remaining != 0
            bitmap = np.packbits(
                np.pad(has_more, (0, -len(remaining) % _BLOCK_BITS)), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1)
            )
            body += [
                bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            ]
            remaining = remaining[has_more]
    return b"".join(header + body)


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the optimal chunk width for each level by dynamic programming over the level's start bit."""
    n_bits = max(1, int(ids.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for start in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(ids >= 1 << start) if start else len(ids)
        candidates = [(n_chunks * (n_bits - start), [n_bits - start])]
        for end, (cost, widths) in best.items():
            candidates.append(
                (n_chunks * (end - start + _FLAG_COST) + cost, [end - start, *widths])
            )
        best[start] = min(candidates)
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    """A level's chunk width, chunk count and the byte offsets of its sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


class DirectAccessCodes:
    """Random-access reader for encoded ids that fetches only the required bytes via `read(offset, length)`."""

    def __init__(self, read: ReadAt) -> None:
        self._read = read
        header = read(1, read(0, 1)[0] * struct.calcsize(_LEVEL_HEADER))
        self._levels, chunks_offset = [], 1 + len(header)
        for width, count in struct.iter_unpack(_LEVEL_HEADER, header):
            n_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = chunks_offset + -(-count * width // 8)
            directory_offset = bitmap_offset + n_blocks * _BLOCK_BITS // 8
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, directory_offset)
            )
            chunks_offset = directory_offset + 4 * n_blocks

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at the given positions, which need not be sorted."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("a position lies outside the encoded ids")
        ids = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            if not len(pending):
                break
            ids[pending] |= self._chunks(level, positions) << shift
            shift += level.width
            if level is not self._levels[-1]:
                has_more, ranks = self._ranks(level, positions)
                pending = pending[has_more]
                positions = ranks[has_more]
        return ids

    def all(self) -> np.ndarray:
        """Decode all ids. A sequential scan keeps the levels aligned, so the rank directories are not needed."""
        *lower_levels, last_level = self._levels
        ids = self._chunks(last_level, np.arange(last_level.count))
        for level in reversed(lower_levels):
            bitmap = np.frombuffer(
                self._read(level.bitmap, level.directory - level.bitmap), np.uint8
            )
            continuation_indices = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)
            )
            high_bits = ids
            ids = self._chunks(level, np.arange(level.count))
            ids[continuation_indices] |= high_bits << level.width
        return ids

    def _chunks(self, level: _Level, positions: np.ndarray) -> np.ndarray:
        if not len(positions):
            return np.zeros(0, np.uint32)
        bit_offsets = positions * level.width
        first_byte = int(bit_offsets.min()) // 8
        last_byte = (int(bit_offsets.max()) + level.width - 1) // 8
        data = self._read(
            level.chunks + first_byte, last_byte - first_byte + 1
        ) + bytes(7)
        word_at_byte = np.ndarray(last_byte - first_byte + 1, "<i8", data, strides=(1,))
        return (
            word_at_byte[(bit_offsets >> 3) - first_byte] >> (bit_offsets & 7)
            & (1 << level.width) - 1
        ).astype(np.uint32)

    def _ranks(
        self, level: _Level, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation bit at each position and its rank (the number of set bits before it)."""
        first_block = int(positions.min()) // _BLOCK_BITS
        n_blocks = int(positions.max()) // _BLOCK_BITS - first_block + 1
        words = np.frombuffer(
            self._read(
                level.bitmap + first_block * _BLOCK_BITS // 8,
                n_blocks * _BLOCK_BITS // 8,
            ),
            "<u8",
        )
        block_ranks = np.frombuffer(
            self._read(level.directory + 4 * first_block, 4 * n_blocks), "<u4"
        )
        popcounts = np.bitwise_count(words).astype(np.int64).reshape(-1, _BLOCK_WORDS)
        word_ranks = (
            block_ranks[:, None] + popcounts.cumsum(axis=1) - popcounts
        ).ravel()
        word_index = (positions >> 6) - first_block * _BLOCK_WORDS
        bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return words[word_index] & bit_mask != 0, word_ranks[
            word_index
        ] + np.bitwise_count(words[word_index] & bit_mask - 1)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the lowest `width` bits of each value. Each group of 64 values fills exactly `width` 64-bit words."""
    columns = (
        np.pad(values & (1 << width) - 1, (0, -len(values) % 64))
        .reshape(-1, 64)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((width, columns.shape[1]), "<u8")
    for i, column in enumerate(columns):
        word_index, shift = divmod(i * width, 64)
        words[word_index] |= column << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> 64 - shift
    return words.T.tobytes()[: -(-len(values) * width // 8)]
