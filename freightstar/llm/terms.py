"""Bag-of-words features for linear models. A term is a word or a run of punctuation."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freightstar.llm.workers import unflatten_bytes, flatten_bytes

LENGTH_FEATURES = 2

_BLANK, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _BLANK
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize texts, returning each term's source row index and the lowercased terms."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_classes = _BYTE_CLASSES[data]
    # Detect Latin-1 symbols and general punctuation, such as curly quotes, by their lead bytes.
    byte_classes[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = _MARK
    lead_offsets = np.flatnonzero(data == 0xE2)
    byte_classes[lead_offsets[data[lead_offsets + 1] == 0x80, None] + np.arange(3)] = (
        _MARK
    )

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_term = byte_classes[boundaries[:-1]] != _BLANK
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return rows.compress(is_term), unflatten_bytes(data, boundaries).filter(is_term)


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct terms of each text."""
    rows, terms = split_terms(texts)
    encoded = terms.dictionary_encode()
    counts = _count_cells(rows, encoded.indices.to_numpy())
    return to_list_array(
        counts.rows,
        encoded.dictionary.cast(pa.binary()).take(counts.columns),
        len(texts),
    )


def extract_term_features(texts: pa.Array, vocabulary: pa.Array) -> SparseFeatures:
    """Build one feature per vocabulary term, followed by ``LENGTH_FEATURES`` text length features.

    Term values are square roots of length-normalized term frequencies. This emphasizes informative
    words in short texts, downweights incidental words in long texts, and dampens repeated words.
    """
    rows, terms = split_terms(texts)
    lengths = np.bincount(rows, minlength=len(texts)) + 100.0
    columns = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    in_vocabulary = columns >= 0
    counts = _count_cells(rows.compress(in_vocabulary), columns.compress(in_vocabulary))
    term_values = np.sqrt(100 * counts.values / lengths[counts.rows])

    length_rows = np.repeat(np.arange(len(texts)), LENGTH_FEATURES)
    length_columns = np.tile(len(vocabulary) + np.arange(LENGTH_FEATURES), len(texts))
    length_values = np.stack(
        [np.sqrt(100 / lengths), np.log10(lengths / 100)], axis=1
    ).ravel()
    row_ends = np.searchsorted(counts.rows, length_rows, "right")
    return SparseFeatures(
        np.insert(counts.rows, row_ends, length_rows),
        np.insert(counts.columns, row_ends, length_columns),
        np.insert(term_values, row_ends, length_values),
    )


def to_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into ``n_rows`` lists by row index. ``rows`` must be sorted ascending."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _count_cells(rows: np.ndarray, columns: np.ndarray) -> SparseFeatures:
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    return SparseFeatures(packed_keys >> 32, packed_keys.astype(np.int32), counts)
