"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Follows Brisaboa, Ladra and Navarro, "DACs" (2013). Values are replaced by their frequency rank, and
each rank is split into bytes. Level k holds the k-th byte of every rank that has one. A
continuation bitmap marks the ranks with more bytes, and the number of set bits before a position
gives the index of the next byte. A directory stores that prefix popcount for every 512th bit. The
layout is little-endian:

    header      uint32: the symbol count, then the byte count of each of the four levels
    symbols     uint32: the values, most frequent first
    per level   data bytes, then the bitmap and uint32 directory if the next level is non-empty
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LEVELS = 4
_WORD = np.dtype("<u4")
_HEADER_BYTES = (1 + _LEVELS) * _WORD.itemsize
_BITS_PER_ENTRY = 512


def encode(values: np.ndarray) -> bytes:
    """Encode an array of fewer than 2^32 token ids as DACs."""
    counts = np.bincount(values)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_symbol = np.zeros(len(counts), np.uint32)
    rank_by_symbol[symbols] = np.arange(len(symbols))
    remaining, level_sizes, parts = (
        rank_by_symbol.take(values),
        [],
        [symbols.astype(_WORD)],
    )
    for _ in range(_LEVELS):
        level_sizes.append(len(remaining))
        parts.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining.compress(has_next_byte) >> 8
        if len(remaining):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            parts += [
                bitmap,
                (popcounts.cumsum() - popcounts)[:: _BITS_PER_ENTRY // 8].astype(_WORD),
            ]
    header = np.array([len(symbols), *level_sizes], _WORD)
    return b"".join(part.tobytes() for part in (header, *parts))


class _Level(NamedTuple):
    """A level's data size in bytes and the offsets of its sections."""

    size: int
    chunks: int
    bitmap: int
    directory: int


class Reader:
    """Random-access reader for DACs at offset `start`, backed by `read_at(n_bytes, offset)`."""

    def __init__(self, read_at: Callable[[int, int], bytes], start: int = 0) -> None:
        self._read_at = read_at
        n_symbols, *level_sizes = np.frombuffer(
            read_at(_HEADER_BYTES, start), _WORD
        ).tolist()
        self._n_symbols = n_symbols
        self._length = level_sizes[0]
        self._symbols = start + _HEADER_BYTES
        self._levels: list[_Level] = []
        offset = self._symbols + n_symbols * _WORD.itemsize
        for size in filter(None, level_sizes):
            level = _Level(size, offset, offset + size, offset + size + -(-size // 8))
            self._levels.append(level)
            offset = level.directory + -(-size // _BITS_PER_ENTRY) * _WORD.itemsize

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> int:
        """Return the value at `index`, reading at most 69 bytes per level."""
        if not 0 <= index < self._length:
            raise IndexError(index)
        rank = 0
        for depth, level in enumerate(self._levels):
            rank |= self._integer(1, level.chunks + index) << 8 * depth
            if level is self._levels[-1]:
                break
            entry, bit_offset = divmod(index, _BITS_PER_ENTRY)
            bits = self._integer(
                bit_offset // 8 + 1, level.bitmap + entry * _BITS_PER_ENTRY // 8
            )
            if not bits >> bit_offset & 1:
                break
            prefix_count = self._integer(
                _WORD.itemsize, level.directory + entry * _WORD.itemsize
            )
            index = prefix_count + (bits & (1 << bit_offset) - 1).bit_count()
        return self._integer(_WORD.itemsize, self._symbols + rank * _WORD.itemsize)

    def read_all(self) -> np.ndarray:
        """Return all values as little-endian uint32."""
        ranks = np.empty(0, np.uint32)
        for level in reversed(self._levels):
            chunks = np.frombuffer(self._read_at(level.size, level.chunks), np.uint8)
            ranks, high_bits = chunks.astype(np.uint32), ranks << 8
            if len(high_bits):
                bitmap = self._read_at(level.directory - level.bitmap, level.bitmap)
                has_next_byte = np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), bitorder="little"
                )
                ranks[np.flatnonzero(has_next_byte.view(bool))] |= high_bits
        symbols = self._read_at(self._n_symbols * _WORD.itemsize, self._symbols)
        return np.frombuffer(symbols, _WORD).take(ranks)

    def _integer(self, n_bytes: int, offset: int) -> int:
        return int.from_bytes(self._read_at(n_bytes, offset), "little")
