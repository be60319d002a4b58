"""Row clustering for data skipping with Parquet min/max statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
)

_Z_ORDER_BITS = 12


def cluster_by_z_order(
    rows: DataFrame,
    partition_column: str,
    by: Mapping[str, tuple[int, int]],
    tiebreaker: Column | str,
    files: int | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Repartition and sort rows for a write that is partitioned by ``partition_column``.

    Within each table partition, rows are Z-ordered by up to five numeric columns. Every file then
    covers a narrow range of each, so a filter on any of them skips most files. Rows are split into
    equal-sized ranges, with the unique ``tiebreaker`` as the last key, so a large partition or hot
    key produces more files, not larger ones. Spark picks the range count unless ``files`` is given.

    ``by`` maps each column to its expected minimum and maximum; out-of-range values are clamped.
    ``derived`` provides expressions for partition or Z-order columns missing from ``rows``. Like
    the Z-value, they are computed before and after the shuffle to avoid shuffling them.
    """
    derived = dict(derived or {})
    columns = {name: derived.get(name, col(name)) for name in (partition_column, *by)}
    z_value = lit(0).cast("bigint")
    for bit_offset, (name, (low, high)) in enumerate(reversed(by.items())):
        clamped = greatest(least(columns[name], lit(high)), lit(low))
        bucket = floor((clamped - low) / (high - low + 1) * 2**_Z_ORDER_BITS)
        z_value = z_value.bitwiseOR(shiftleft(_spread(bucket, len(by)), bit_offset))
    range_keys = (columns[partition_column], z_value, tiebreaker)
    partitioned = rows.repartitionByRange(*([files] if files else []), *range_keys)
    with_z_value = partitioned.withColumns({**derived, "_curve": z_value})
    return with_z_value.sortWithinPartitions(partition_column, "_curve").drop("_curve")


def _spread(bucket: Column, stride: int) -> Column:
    """Space the bits of ``bucket`` ``stride`` positions apart, using a table lookup per half."""
    half_bits = _Z_ORDER_BITS // 2
    entries = (
        sum((n >> bit & 1) << bit * stride for bit in range(half_bits))
        for n in range(1 << half_bits)
    )
    table = expr(f"array({', '.join(f'{bits}L' for bits in entries)})")
    bucket_id = bucket.cast("int")
    low = table[bucket_id.bitwiseAND((1 << half_bits) - 1)]
    high = table[shiftright(bucket_id, half_bits)]
    return low.bitwiseOR(shiftleft(high, half_bits * stride))
