"""Split texts into pieces so that identical byte windows fall in pieces with the same anchor.

Each window contains ``num_kgrams`` substrings of equal length (k-grams). Its anchor, or minimizer,
is their minimum hash, so it depends only on the window's content. Adjacent windows usually share
an anchor, and each such run forms a piece. See Schleimer, Wilkerson and Aiken, "Winnowing"
(SIGMOD 2003).
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_WINDOWS = 1 << 15


class Pieces(NamedTuple):
    """Parallel arrays of each piece's text index, range of window start offsets and anchor.

    ``hits`` counts the positions in the piece where the anchor was selected. Two identical windows
    always produce two hits, whether in one piece or in two. With a single hit, ``place`` is the
    offset within the piece of the anchor k-gram, which all its windows contain; otherwise it is -1.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray
    place: np.ndarray


def split_into_pieces(
    data: np.ndarray, bounds: np.ndarray, window: int, num_kgrams: int
) -> Pieces:
    """Assign every window of the texts delimited by ``bounds`` to exactly one piece.

    Each piece contains fewer than ``2 * num_kgrams`` windows.
    """
    if len(data) < window:
        return Pieces(*np.empty((len(Pieces._fields), 0), np.int64))
    run_starts, positions, anchors = _find_anchor_runs(data, window, num_kgrams)
    ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.unique(np.concatenate([run_starts, bounds, ends]))
    text_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < ends[text_idx]
    text_idx = text_idx[in_bounds]
    start = splits[:-1][in_bounds]
    stop = splits[1:][in_bounds]
    run_idx = np.searchsorted(run_starts, start, "right") - 1
    anchor = anchors[run_idx]
    offset = positions[run_idx] - start
    start = start - bounds[text_idx]
    stop = stop - bounds[text_idx]

    # Merge runs with the same anchor, or text with a short period would yield a piece per period.
    keys = np.stack([text_idx, anchor, start // num_kgrams])
    first = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    hits = np.diff(first, append=len(text_idx))
    offset = np.where(hits == 1, offset[first], -1)
    return Pieces(
        text_idx[first],
        start[first],
        stop[first + hits - 1],
        anchor[first],
        hits,
        offset,
    )


def _find_anchor_runs(data: np.ndarray, window: int, num_kgrams: int) -> np.ndarray:
    """Find runs of windows sharing an anchor position; return each start, position and hash."""
    position_bits = (_BLOCK_WINDOWS + num_kgrams).bit_length()
    positions = np.arange(_BLOCK_WINDOWS + num_kgrams, dtype=np.uint64)
    position_mask = np.uint64((1 << position_bits) - 1)
    runs, last_position = [], -1
    for offset in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        block = data[offset : offset + _BLOCK_WINDOWS + window - 1]
        hashes = _rolling_hashes(
            block, window - num_kgrams + 1, _BLOCK_WINDOWS + window
        )
        minima = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], num_kgrams
        )
        starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        selected = (minima[starts] & position_mask).astype(np.int64)
        block_runs = np.stack(
            [offset + starts, offset + selected, hashes[selected].view(np.int64)]
        )
        runs.append(block_runs[:, offset + selected != last_position])
        last_position = offset + selected[-1]
    return np.concatenate(runs, axis=1)


def _rolling_hashes(block: np.ndarray, length: int, max_block_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2**64, of every substring of ``length`` bytes."""
    powers, inverses = _compute_base_powers(max_block_size)
    prefix_sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(block * inverses[: len(block)], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[
        length : len(block) + 1
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@lru_cache(maxsize=1)
def _compute_base_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
