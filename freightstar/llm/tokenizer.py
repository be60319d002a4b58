"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Each document's ids are serialized as one binary value of little-endian unsigned 32-bit integers.
"""

import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from freightstar.llm.workers import unflatten_bytes, flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_LENGTH = 32
_SPANS_PER_CALL = 256

# Byte classes. _WIDE_LEAD is a UTF-8 lead byte for U+00C0 to U+07FF, a range with no whitespace.
_UNKNOWN, _BLANK, _WIDE_LEAD, _PRINTABLE, _LETTER, _MARK = range(6)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _BLANK
_BYTE_CLASSES[0xC3:0xE0] = _WIDE_LEAD
_BYTE_CLASSES[0x21:0x7F] = _PRINTABLE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b'!"#$%&()*,.:;?')] = _MARK


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer definition and end-of-document token id, small enough to serialize with a task.

    With ``by_word``, texts are split at word boundaries and each worker encodes each distinct span
    once, which is several times faster. The ids are unchanged for tokenizers that never merge
    letters, punctuation and trailing whitespace, such as standard byte-level and end-of-word BPE.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, *, by_word: bool = False
    ) -> "TextEncoder":
        """Load a vocabulary file, resolving relative paths against ``$TOKENIZER_DIR`` if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(file.read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full, append ``end_id``, and return the flat ids and text offsets."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data)
            if self.by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        spans = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded_spans = _get_tokenizer(self.definition).encode(spans.dictionary)
        encoded, span_offsets = flatten_bytes(encoded_spans.take(spans.indices))
        offsets = (
            span_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_DTYPE.itemsize
        )
        return np.insert(
            encoded.view(TOKEN_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class _CachingTokenizer:
    """A per-worker tokenizer with a bounded cache of token ids for short spans."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task runs on one core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, spans: pa.Array) -> pa.Array:
        texts = spans.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, texts))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _SPANS_PER_CALL):
            batch = cache_misses[start : start + _SPANS_PER_CALL]
            for i, ids in zip(
                batch, self._encode_anew([texts[i].decode() for i in batch])
            ):
                encoded[i] = ids
                if (
                    len(self._known) < _MAX_CACHE_ENTRIES
                    and len(texts[i]) <= _MAX_CACHED_LENGTH
                ):
                    self._known[texts[i]] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_anew(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = np.cumsum([0, *map(len, ids)]) * TOKEN_DTYPE.itemsize
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE)
        return unflatten_bytes(flat_ids, offsets).to_numpy(zero_copy_only=False)


_get_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag printable-to-whitespace, letter-to-punctuation and single-newline-to-letter transitions."""
    byte_classes = _BYTE_CLASSES.take(data)
    byte_classes[np.flatnonzero(byte_classes == _WIDE_LEAD) + 1] = _PRINTABLE
    is_boundary = np.zeros(len(data) + 1, bool)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary[1:-1] = (before >= _PRINTABLE) & (after == _BLANK)
    is_boundary[1:-1] |= (before == _LETTER) & (after == _MARK)
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & (after == _LETTER)
    )
    return is_boundary
