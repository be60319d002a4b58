"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Each level's continuation
bitmap marks the values with more chunks, and a value's rank (the number of preceding set bits) is
its index in the next level. A rank directory stores that count every 512 bits, so a lookup takes
a constant number of small reads per level.
See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

Layout (little-endian): the level count (1 byte); each level's chunk width (1 byte) and chunk count
(8 bytes); then each level's packed chunks, bitmap and rank directory. The last level has no bitmap
or directory.
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LEVEL_HEADER = struct.Struct("<BQ")
_RANK_DTYPE = np.dtype("<u4")
_RANK_BITS = 512
_RANK_BYTES = _RANK_BITS // 8
_MAX_CHUNK_BITS = 8


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit values using space-optimal chunk widths."""
    widths = compute_optimal_widths(values)
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, 1):
        header.append(_LEVEL_HEADER.pack(width, len(values)))
        body.append(_pack(values.astype(np.uint8) & ((1 << width) - 1), width))
        if level < len(widths):
            has_next = values >= 1 << width
            bitmap = _pad_and_reshape(
                np.packbits(has_next, bitorder="little"), _RANK_BYTES
            )
            popcounts = np.bitwise_count(bitmap.view("<u8")).sum(axis=1)
            body += [
                bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype(_RANK_DTYPE).tobytes(),
            ]
            values = values.compress(has_next) >> width
    return b"".join(header + body)


def compute_optimal_widths(values: np.ndarray) -> list[int]:
    """Compute each level's optimal chunk width by dynamic programming over start bits."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 8 * _RANK_DTYPE.itemsize / _RANK_BITS
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << start) if start else len(values)
        best[start] = min(
            (
                count * (stop - start + flag_bits * (stop < max_bits)) + cost,
                [stop - start, *widths],
            )
            for stop, (cost, widths) in best.items()
            if stop - start <= _MAX_CHUNK_BITS
        )
    return best[0][1]


class CodeReader:
    """Read encoded values through a ``(size, offset)`` callable, such as a file's ``read_at``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read = read_at
        header = read_at(read_at(1, offset)[0] * _LEVEL_HEADER.size, offset + 1)
        self._levels: list[_Level] = []
        chunks_offset = offset + 1 + len(header)
        for width, count in _LEVEL_HEADER.iter_unpack(header):
            num_blocks = -(-count // _RANK_BITS)
            bitmap_offset = chunks_offset + -(-count // 8) * width
            ranks_offset = bitmap_offset + num_blocks * _RANK_BYTES
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + num_blocks * _RANK_DTYPE.itemsize

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Return the value at ``index`` without decoding any others."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            packed = self._number(
                level.width, level.chunks_at + index // 8 * level.width
            )
            value |= (
                packed >> (index % 8 * level.width) & ((1 << level.width) - 1)
            ) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _RANK_BITS)
            flags = self._number(_RANK_BYTES, level.bitmap_at + block * _RANK_BYTES)
            if not flags >> bit & 1:
                break
            block_rank = self._number(
                _RANK_DTYPE.itemsize, level.ranks_at + block * _RANK_DTYPE.itemsize
            )
            index = block_rank + (flags & ((1 << bit) - 1)).bit_count()
            shift += level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode all values, processing levels from last to first."""
        high_bits = None
        for level in reversed(self._levels):
            packed = self._bytes(level.chunks_at, level.bitmap_at)
            values = _unpack(packed, level.width)[: level.count].astype("<u4")
            if high_bits is not None:
                bitmap = self._bytes(level.bitmap_at, level.ranks_at)
                has_next = np.unpackbits(bitmap, bitorder="little").view(bool)
                values[np.flatnonzero(has_next)] |= high_bits << level.width
            high_bits = values
        return high_bits

    def _number(self, size: int, offset: int) -> int:
        return int.from_bytes(self._read(size, offset), "little")

    def _bytes(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._read(stop - start, start), np.uint8)


def _pad_and_reshape(values: np.ndarray, row_size: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % row_size)).reshape(-1, row_size)


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes."""
    rows = _pad_and_reshape(chunks, 8)
    words = np.zeros(len(rows), "<u8")
    for i in range(8):
        words |= rows[:, i].astype("<u8") << i * width
    return words.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = (
        np.pad(packed.reshape(-1, width), ((0, 0), (0, 8 - width))).view("<u8").ravel()
    )
    chunks = [(words >> i * width).astype(np.uint8) for i in range(8)]
    return np.stack(chunks, axis=1).ravel() & ((1 << width) - 1)
