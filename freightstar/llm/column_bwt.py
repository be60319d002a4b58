"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for string collections.

Row ``i`` of the index represents the ``i``-th smallest suffix across all strings. ``bwt[i]`` is the
symbol preceding that suffix and ``lcp[i]`` is the length of its longest common prefix (LCP) with
the previous row. Strings are right-aligned, and each pass inserts one more suffix of every string,
reading the current index from one file and writing the extended index to another using only
sequential I/O. See Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very
large collections of strings" (2016).

Strings are UTF-8 fragments shorter than 65,536 bytes. Each symbol is a byte value plus one, and 0
is the string terminator. Terminators sort in the order of their strings and never match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freightstar.llm.files import Draft, Folder

_LCP_DTYPE = np.dtype("<u2")
MAX_STRING_LENGTH = np.iinfo(_LCP_DTYPE).max


class BwtIndex(NamedTuple):
    """The BWT and LCP arrays of one string collection."""

    bwt: np.ndarray
    lcp: np.ndarray


def build_indexes(
    collections: Sequence[Sequence[bytes]], folder: Folder
) -> Iterator[BwtIndex]:
    """Index each collection using two shared temporary files, with one index in memory at a time."""
    builders = [_IndexBuilder(strings) for strings in collections]
    with Draft(folder) as current_file, Draft(folder) as next_file:
        with current_file.write() as target:
            for builder in builders:
                _write_index(target, builder.empty_suffixes())
        for column in range(1, max(len(builder.columns) for builder in builders)):
            with current_file.read() as source, next_file.write() as target:
                for builder in builders:
                    _write_index(
                        target,
                        builder.insert_column(_read(source, builder.size), column),
                    )
            current_file.discard()
            current_file, next_file = next_file, current_file
        with current_file.read() as source:
            for builder in builders:
                yield _read(source, builder.size)


def find_shared_prefix_runs(
    index: BwtIndex, lengths: np.ndarray, min_lcp: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find runs of suffixes that share a prefix of at least ``min_lcp`` symbols with another.

    Returns arrays of string index, start and stop. ``min_lcp`` may be specified per string. A
    suffix's longest match is always in an adjacent row. Rows are mapped to string offsets by
    following the LF mapping backwards from the ends of all strings at once.
    """
    max_lcp = np.maximum(index.lcp, np.append(index.lcp[1:], _LCP_DTYPE.type(0)))
    lf_mapping = np.empty(len(index.bwt), np.int64)
    lf_mapping[np.argsort(index.bwt, kind="stable")] = np.arange(len(index.bwt))

    has_match = np.zeros((len(lengths), lengths.max() + 2), bool)
    rows = np.arange(len(lengths))
    for length in range(1, lengths.max() + 1):
        rows = lf_mapping[rows]
        has_match[:, length] = (max_lcp[rows] >= min_lcp) & (length <= lengths)
    string_ids, boundaries = np.nonzero(has_match[:, 1:] != has_match[:, :-1])
    offsets = lengths[string_ids] - boundaries
    return string_ids[::2], offsets[1::2], offsets[::2]


class _IndexBuilder:
    """Build state for one collection: its symbol columns and each string's latest suffix row."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        width = max(map(len, strings)) + 1
        reversed_bytes = b"".join(
            string[::-1].ljust(width, b"\xff") for string in strings
        )
        self.columns = (
            (np.frombuffer(reversed_bytes, np.uint8) + 1).reshape(-1, width).T.copy()
        )
        self.size = len(strings)
        self._strings = self._rows = np.arange(len(strings))

    def empty_suffixes(self) -> BwtIndex:
        return BwtIndex(self.columns[0], np.zeros(self.size, _LCP_DTYPE))

    def insert_column(self, index: BwtIndex, column: int) -> BwtIndex:
        """Insert the suffixes of length ``column`` into the index."""
        bwt, lcp = index
        is_active = bwt[self._rows] != 0
        string_ids = self._strings[is_active]
        rows = self._rows[is_active]
        if not len(rows):
            return index

        # Prepending the same symbol preserves suffix order, so ranking by (symbol, row) gives the
        # new row. Its neighbours come from the nearest rows with the same symbol.
        ranks, prev_rows, next_rows = _rank_by_symbol(bwt, rows)
        prev_lcp, next_lcp = _extend_lcp(lcp, prev_rows, rows, next_rows)

        new_rows = ranks + len(rows)
        new_order = np.argsort(ranks)
        self.size += len(rows)
        self._strings, self._rows = string_ids[new_order], new_rows[new_order]
        is_old = np.ones(self.size, bool)
        is_old[new_rows] = False
        new_bwt = np.empty(self.size, np.uint8)
        new_lcp = np.empty(self.size + 1, _LCP_DTYPE)
        new_bwt[is_old], new_lcp[:-1][is_old] = bwt, lcp
        new_bwt[new_rows] = self.columns[column, string_ids]
        new_lcp[new_rows], new_lcp[new_rows + 1] = prev_lcp, next_lcp
        return BwtIndex(new_bwt, new_lcp[:-1])


def _rank_by_symbol(bwt: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's rank and the previous and next rows with the same symbol.

    A missing neighbour defaults to the row itself. ``rows`` must be sorted in ascending order.
    """
    # A stable sort of bytes is a counting sort, which takes linear time on any processor.
    order = np.argsort(bwt, kind="stable")
    is_requested = np.zeros(len(bwt), bool)
    is_requested[rows] = True
    ranks = np.flatnonzero(is_requested.take(order))
    ranks = ranks[np.argsort(order[ranks])]

    def find_neighbours(step: int) -> np.ndarray:
        candidates = order.take(ranks + step, mode="clip")
        return np.where(bwt[candidates] == bwt[rows], candidates, rows)

    return ranks, find_neighbours(-1), find_neighbours(1)


def _extend_lcp(
    lcp: np.ndarray, prev_rows: np.ndarray, rows: np.ndarray, next_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1 + each row's LCP with ``prev_rows`` and ``next_rows``, or 0 for the row itself.

    ``rows`` must be sorted in ascending order. Ranges are reduced in reverse so that ``reduceat``
    does not scan the gaps between them.
    """
    bounds = np.stack([prev_rows, rows, next_rows], axis=1)[::-1].ravel() + 1
    minima = np.minimum.reduceat(np.append(lcp, _LCP_DTYPE.type(0)), bounds).reshape(
        -1, 3
    )[::-1]
    return (minima[:, 0] + 1) * (prev_rows < rows), (minima[:, 1] + 1) * (
        rows < next_rows
    )


def _write_index(target: pa.NativeFile, index: BwtIndex) -> None:
    target.write(index.bwt)
    target.write(index.lcp)


def _read(source: pa.NativeFile, size: int) -> BwtIndex:
    bwt = np.frombuffer(source.read_buffer(size), np.uint8)
    return BwtIndex(
        bwt, np.frombuffer(source.read_buffer(size * _LCP_DTYPE.itemsize), _LCP_DTYPE)
    )
