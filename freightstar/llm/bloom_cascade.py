"""A Bloom filter cascade for exact set membership over a known universe of keys.

Level 0 stores the member keys. Level 1 stores level 0's false positives from the universe, level 2
stores the members that are false positives of level 1, and so on until a level has no false
positives. A key is a member if it passes an odd number of levels before being rejected. See Larisch
et al., "CRLite" (IEEE S&P 2017). The cascade takes a few bytes per member and grows only
logarithmically with the size of the universe.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)

from freightstar.llm.workers import (
    Batches,
    make_batched_udf,
    flatten_bytes,
    map_batches,
)
from freightstar.sources.scratch import materialize

_MIN_PROBES = 4
_WORD_BITS = 64

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class BloomLevel(NamedTuple):
    """A single Bloom filter with a false positive rate of about ``2 ** -probes``."""

    probes: int
    words: np.ndarray


class BloomCascade:
    """A Bloom filter cascade whose levels are broadcast to the executors."""

    def __init__(self, spark: SparkSession, levels: Sequence[BloomLevel]) -> None:
        self.levels = levels
        self._spark = spark
        broadcast_levels = spark.sparkContext.broadcast(levels)
        self._passed = lambda digests: _count_levels_passed(
            broadcast_levels.value, digests
        )

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        *,
        max_bytes: int = 256 << 20,
    ) -> "BloomCascade":
        """Build a cascade of ``members_df`` that is exact for every key in ``universe_df``.

        Both inputs need a ``key`` column. Duplicates are allowed, and null is treated as empty.
        Only the few universe keys that pass the first level are shuffled. Raises ``ValueError``
        if the cascade would exceed ``max_bytes``.
        """
        spark = members_df.sparkSession
        digest = _digest(col("key")).alias("digest")
        include_df = materialize(members_df.select(digest).distinct())
        exclude_df = universe_df.select(digest)
        levels: list[BloomLevel] = []
        exclude_count = universe_df.count()
        while include_count := include_df.count():
            probes = max(
                math.ceil(math.log2(max(exclude_count, 1) / include_count)), _MIN_PROBES
            )
            size = math.ceil(include_count * probes / math.log(2) / _WORD_BITS)
            if 8 * (size + sum(len(level.words) for level in levels)) > max_bytes:
                raise ValueError(f"The cascade would take more than {max_bytes} bytes.")
            levels = [*levels, _build_level(include_df, len(levels), probes, size)]
            false_positives_df = exclude_df.filter(
                cls(spark, levels)._count_levels("digest") == len(levels)
            )
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().join(
                    include_df, "digest", "left_anti"
                )
            include_df, exclude_df, exclude_count = (
                materialize(false_positives_df),
                include_df,
                include_count,
            )
        return cls(spark, levels)

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. Keys outside the universe may be false positives."""
        return self._count_levels(_digest(key)) % 2 == 1

    def contains_each(self, keys: Column) -> Column:
        """Apply ``contains`` to each key in an array. The array must not be null."""
        check_fn = partial(_check_list_membership, self._passed)
        return make_batched_udf(self._spark, check_fn, "array<boolean>")(
            transform(keys, _digest)
        )

    def _count_levels(self, digest: Column | str) -> Column:
        count_passed = self._passed
        return make_batched_udf(
            self._spark, lambda values: pa.array(count_passed(values)), "int"
        )(digest)


def _digest(key: Column) -> Column:
    return substring(unhex(sha2(coalesce(key, lit("")), 256)), 1, 16)


def _build_level(
    digests_df: DataFrame, depth: int, probes: int, size: int
) -> BloomLevel:
    """Build one Bloom filter. Tasks emit only the words they set, which are merged in a shuffle."""
    masks_df = map_batches(
        digests_df,
        partial(_emit_word_masks, depth, probes, size),
        "word long, bits long",
    )
    merged = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomLevel(probes, words)


def _emit_word_masks(depth: int, probes: int, size: int, batches: Batches) -> Batches:
    for batch in batches:
        for word_idx, mask in _iter_probes(
            _split_digests(batch["digest"]), depth, probes, size
        ):
            yield pa.record_batch({"word": word_idx, "bits": mask})


def _check_list_membership(
    passed: Callable[[pa.Array], np.ndarray], lists: pa.ListArray
) -> pa.Array:
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], passed(lists.flatten()) % 2 == 1
    )


def _count_levels_passed(levels: Sequence[BloomLevel], digests: pa.Array) -> np.ndarray:
    halves = _split_digests(digests)
    levels_passed = np.zeros(len(digests), np.int32)
    for depth, (probes, words) in enumerate(levels):
        active_idx = np.flatnonzero(levels_passed == depth)
        accepted = np.ones(len(active_idx), bool)
        for word_idx, mask in _iter_probes(
            halves[active_idx], depth, probes, len(words)
        ):
            accepted &= words[word_idx] & mask != 0
        levels_passed[active_idx] += accepted
    return levels_passed


def _split_digests(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view("<u8").reshape(-1, 2)


def _iter_probes(
    halves: np.ndarray, depth: int, probes: int, size: int
) -> Iterator[tuple]:
    """Yield every key's word index and bit mask per probe. Probes are independent across levels."""
    state = _mix_hash(halves[:, 0] + depth) ^ halves[:, 1]
    for _ in range(probes):
        state = state + _STEP
        word_idx, bit = np.divmod(
            (_mix_hash(state) % (size * _WORD_BITS)).view(np.int64), _WORD_BITS
        )
        yield word_idx, 1 << bit


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
