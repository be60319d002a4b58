"""Deduplication operators.

The per-key operators use aggregations instead of windows: partial aggregation reduces each task's
input to one row per key, so a hot key shuffles only one row per task. They also work on streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

MAYBE_DUPLICATE_COLUMN = "_may_repeat"

# Maximum number of 64-bit words in the Bloom filter of duplicate fingerprints, for any input size.
_FILTER_WORDS = 1 << 19


def first_per_key(rows: DataFrame, key: str, position: str) -> DataFrame:
    """Return each key's row with the lowest ``position``, which must be unique and non-null.

    Columns are aggregated separately so that Spark can prune those not used downstream.
    """
    value_columns = (name for name in rows.columns if name != key)
    return rows.groupBy(key).agg(
        *(min_by(name, position).alias(name) for name in value_columns)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest ``order``. Tied rows must be exact duplicates."""
    value_columns = (name for name in rows.columns if name not in keys)
    last_row = max_by(struct(*value_columns), struct(*order)).alias("_last")
    return rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def short_hash(*columns: str) -> Column:
    """Return a 40-bit hash, which is cheap to shuffle and rarely collides."""
    return shiftrightunsigned(xxhash64(*columns), 24)


def flag_possible_duplicates(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Add ``MAYBE_DUPLICATE_COLUMN``, which is true for all duplicates and a few false positives.

    Only a fingerprint of each row is shuffled: its ``key`` if given, otherwise a 40-bit hash.
    Repeated fingerprints are added to a single-hash Bloom filter of bounded size, which is
    broadcast. False positives increase as the filter fills, but there are no false negatives.
    ``rows`` is read twice, so it should be a scan.
    """
    fingerprinted = rows.withColumn(
        "_print", col(key) if key else short_hash(*rows.columns)
    )
    word_index = pmod(shiftright(xxhash64("_print"), 6), lit(_FILTER_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(_print) & 63))")
    duplicates = fingerprinted.groupBy("_print").count().filter(col("count") > 1)
    bloom_filter = duplicates.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined = fingerprinted.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    return joined.select(*rows.columns, is_set.alias(MAYBE_DUPLICATE_COLUMN))


def deduplicate_rows(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Return the distinct rows of a scan, shuffling full rows only for possible duplicates."""
    flagged = flag_possible_duplicates(rows, key)
    maybe_duplicate = col(MAYBE_DUPLICATE_COLUMN)
    return (
        flagged.filter(~maybe_duplicate)
        .union(flagged.filter(maybe_duplicate).distinct())
        .drop(MAYBE_DUPLICATE_COLUMN)
    )
