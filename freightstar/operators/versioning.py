"""Conversion of state history into numbered SCD Type 2 versions with validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from freightstar.functions.numbers import zero_if_null
from freightstar.operators.ordering import SLICE_COLUMN, assign_range_slices


def build_scd2_versions(
    history: DataFrame, key: str, since: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return a row per change in ``tracked_columns``, with ``version_no`` and a validity period.

    ``history`` has one row per key and ``since`` value, with nulls sorted first. A version is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the latest one.

    A hot key may have too many rows to sort in one task, so the history is range-partitioned into
    balanced slices that are processed independently. A summary row per key and slice supplies the
    context from other slices: the previous state, the preceding version count and the next change.
    """
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(since)
    sliced = assign_range_slices(history, [key, since]).withColumn(
        "_state", struct(*tracked_columns)
    )
    # Null on a key's first row in each slice, where the previous state is not yet known.
    flagged = sliced.withColumn(
        "_is_change", col("_state") != lag("_state").over(slice_window)
    )
    is_change = coalesce("_is_change", "_opens_with_change")
    return (
        flagged.join(_get_slice_boundaries(flagged, key, since), [key, SLICE_COLUMN])
        .filter(is_change)
        .select(
            key,
            (col("_versions_before") + row_number().over(slice_window))
            .cast("int")
            .alias("version_no"),
            *tracked_columns,
            col(since).alias("valid_from"),
            coalesce(lead(since).over(slice_window), "_next_change").alias("valid_to"),
        )
    )


def _get_slice_boundaries(flagged: DataFrame, key: str, since: str) -> DataFrame:
    entry = struct(since, "_state")
    summaries = flagged.groupBy(key, SLICE_COLUMN).agg(
        F.min(entry).alias("opening"),
        F.max(entry).alias("closing"),
        count_if("_is_change").alias("inner_changes"),
        F.min(when(col("_is_change"), col(since))).alias("first_inner_change"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc(SLICE_COLUMN))
    starts_with_change = col("_opens_with_change")
    change_count = col("inner_changes") + starts_with_change.cast("int")
    first_change = when(starts_with_change, col("opening")[since]).otherwise(
        col("first_inner_change")
    )
    return summaries.withColumn(
        "_opens_with_change",
        ~col("opening._state").eqNullSafe(lag("closing._state").over(key_window)),
    ).select(
        key,
        SLICE_COLUMN,
        starts_with_change,
        zero_if_null(F.sum(change_count).over(preceding_window)).alias(
            "_versions_before"
        ),
        F.min(first_change).over(following_window).alias("_next_change"),
    )
