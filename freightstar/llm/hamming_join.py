"""Hamming distance self-join on 64-bit fingerprints, using deletion variants.

When split into ``distance // 2 + 1`` segments, a matching pair has a segment that differs in at
most one bit. Each segment value is indexed once per bit, with that bit as a wildcard, and an
equi-join on these variants finds values one bit apart. Candidates with equal or neighbouring
segment values are then compared in full. See Zhang et al., "HmSearch" (SSDBM 2013).

A bucket is the set of fingerprints that match on the bits of a ``mask``. Its ``wildcard`` is the
bit in which its pairs must differ, or 0 for an exact segment match.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    count,
    explode,
    lit,
    transform,
)

from freightstar.operators.combine import union_tables
from freightstar.operators.joins import lookup
from freightstar.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["mask", "wildcard", "value"]


def find_pairs_within_distance(
    fingerprints_df: DataFrame, distance: int, *, crowd: int = 1024
) -> DataFrame:
    """Return all pairs ``fingerprint < other`` within ``distance`` bits, possibly with duplicates.

    The input must be deduplicated and is scanned several times. Buckets with more than ``crowd``
    fingerprints are split before comparison, without losing any pairs.
    """
    if not 0 <= distance < _FINGERPRINT_BITS:
        raise ValueError(f"distance must be from 0 to {_FINGERPRINT_BITS - 1}.")
    bucketed_df = _split_oversized_buckets(
        _build_segment_buckets(fingerprints_df, distance // 2 + 1), distance, crowd
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    wildcard = col("wildcard")
    is_match = (
        (col("fingerprint") < col("other"))
        & (diff_bits.bitwiseAND(wildcard) == wildcard)
        & (bit_count(diff_bits) <= distance)
    )
    candidates_df = bucketed_df.withColumnRenamed("fingerprint", "other")
    return lookup(bucketed_df, candidates_df, _BUCKET_KEY, where=is_match).select(
        "fingerprint", "other"
    )


def _build_segment_buckets(fingerprints_df: DataFrame, num_segments: int) -> DataFrame:
    """Bucket fingerprints by their segment values and by shared deletion variants.

    Variants are built from distinct values, so each matches at most two rows regardless of skew.
    """
    mask = col("mask")
    value = col("value")
    wildcard = col("wildcard")
    segments_df = fingerprints_df.select(
        "fingerprint",
        explode(
            _build_bit_masks(
                bit * num_segments // _FINGERPRINT_BITS
                for bit in range(_FINGERPRINT_BITS)
            )
        ).alias("mask"),
    ).withColumn("value", col("fingerprint").bitwiseAND(mask))
    variants_df = (
        segments_df.select(mask, value)
        .distinct()
        .withColumn("wildcard", explode(_build_bit_masks(range(_FINGERPRINT_BITS))))
        .filter(mask.bitwiseAND(wildcard) != 0)
    )
    signature = mask, wildcard, value.bitwiseAND(bitwise_not(wildcard)).alias("rest")
    bit_unset_df = variants_df.filter(value.bitwiseAND(wildcard) == 0).select(
        *signature
    )
    bit_set_df = variants_df.filter(value.bitwiseAND(wildcard) != 0).select(*signature)
    both_values = array("rest", col("rest").bitwiseOR(wildcard))
    shared_variants_df = bit_unset_df.join(
        bit_set_df.hint("merge"), bit_unset_df.columns
    ).select(mask, wildcard, explode(both_values).alias("value"))
    neighbours_df = lookup(segments_df, shared_variants_df, ["mask", "value"]).select(
        "fingerprint", mask.bitwiseXOR(wildcard).alias("mask"), wildcard
    )
    return neighbours_df.union(segments_df.select("fingerprint", mask, lit(0)))


def _split_oversized_buckets(
    bucketed_df: DataFrame, distance: int, crowd: int
) -> DataFrame:
    """Split buckets larger than ``crowd`` and drop those with a single fingerprint.

    For any partition of the bits into ``distance + 1`` parts, a matching pair is equal on at least
    one part. An oversized bucket is therefore split into one bucket per part and part value, then
    split again with other bit partitions as needed. After the last round, few bits remain in which
    a bucket's distinct fingerprints can differ.
    """
    completed_dfs = []
    sized_df = _with_bucket_sizes(bucketed_df)
    for part_masks in _iter_bit_partitions(distance + 1):
        oversized_df = sized_df.filter(col("size") > crowd)
        if oversized_df.isEmpty():
            break
        completed_dfs.append(sized_df.filter(col("size") <= crowd))
        refined_mask = explode(
            transform(part_masks, lambda part_mask: part_mask.bitwiseOR(col("mask")))
        )
        split_df = oversized_df.select(
            "fingerprint", refined_mask.alias("mask"), "wildcard"
        )
        sized_df = _with_bucket_sizes(split_df.distinct())
    return union_tables([*completed_dfs, sized_df]).drop("size")


def _with_bucket_sizes(bucketed_df: DataFrame) -> DataFrame:
    value = col("fingerprint").bitwiseAND(col("mask"))
    bucketed_df = materialize(bucketed_df.withColumn("value", value))
    bucket_sizes_df = (
        bucketed_df.groupBy(_BUCKET_KEY)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(lookup(bucketed_df, bucket_sizes_df, _BUCKET_KEY))


def _iter_bit_partitions(num_parts: int) -> Iterator[Column]:
    """Yield non-empty masks that group the bits by each base-``num_parts`` digit of their index."""
    place_value = 1
    while 0 < place_value * (num_parts - 1) < _FINGERPRINT_BITS:
        yield _build_bit_masks(
            bit // place_value % num_parts for bit in range(_FINGERPRINT_BITS)
        )
        place_value *= num_parts


def _build_bit_masks(part_by_bit: Iterable[int]) -> Column:
    """Return an array column with a signed 64-bit mask for each part."""
    masks: dict[int, int] = {}
    for bit, part in enumerate(part_by_bit):
        masks[part] = masks.get(part, 0) + (
            1 << bit if bit < _FINGERPRINT_BITS - 1 else -1 << bit
        )
    return lit(list(masks.values())).cast("array<long>")
