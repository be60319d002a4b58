"""Global ranks, running totals and row numbers without a single-partition sort."""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from freightstar.operators.joins import broadcast_if_small
from freightstar.sources.literal import create_literal_df
from freightstar.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_MAX_DECIMAL_PRECISION = 38


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` into slices of similar size, numbered in ``SLICE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to keep the slices stable across
    later reads and task retries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def add_running_totals(
    df: DataFrame, order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a global running total for each named value. ``order`` must be unique.

    Totals are computed within each slice, then offset by the totals of all preceding slices.
    The running total of ``lit(1)`` is the rank. Values must not be null.
    """
    sliced = assign_range_slices(df, order)
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (F.sum(value).over(running_window) + col(f"_before_{name}")).alias(name)
        for name, value in values.items()
    )
    return _with_slice_offsets(sliced, values).select(*df.columns, *totals)


def add_surrogate_keys(df: DataFrame, key_column: str, start: int = 1) -> DataFrame:
    """Materialize the rows and prepend a column of unique, consecutive keys from ``start``.

    Key assignment is arbitrary, so facts must be loaded against dimensions from the same build.
    """
    return add_parquet_row_numbers(materialize(df), key_column, start)


def add_parquet_row_numbers(
    scan: DataFrame, output_column: str, start: int = 1
) -> DataFrame:
    """Add row numbers to a scan of whole Parquet files. The scan must be unfiltered.

    A row's number is its index within its file plus the row count of all preceding files. This
    needs no shuffle or sort, distinguishes duplicate rows, and is deterministic across repeated
    reads and task retries.
    """
    indexed = scan.withColumns(
        {
            SLICE_COLUMN: col("_metadata.file_name"),
            "_position": col("_metadata.row_index"),
        }
    )
    row_number = (col("_before_rows") + col("_position") + start).alias(output_column)
    return _with_slice_offsets(indexed, {"rows": lit(1)}).select(
        row_number, *scan.columns
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def _with_slice_offsets(sliced: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``_before_<name>``, the sum of each value over all preceding slices.

    The driver collects only one row per slice, that is, one per task that wrote the data.
    """
    offset_columns = [f"_before_{name}" for name in values]
    sums = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(*map(F.sum, values.values()))
        .toDF(SLICE_COLUMN, *offset_columns)
    )
    slice_totals = sorted(sums.collect())
    with localcontext(prec=_MAX_DECIMAL_PRECISION):
        prefix_sums = [
            list(accumulate((row[name] for row in slice_totals), initial=0))
            for name in offset_columns
        ]
    offset_rows = zip((row[SLICE_COLUMN] for row in slice_totals), *prefix_sums)
    offsets = create_literal_df(sliced.sparkSession, offset_rows, sums.schema)
    return sliced.join(broadcast_if_small(offsets, len(slice_totals)), SLICE_COLUMN)
