"""DataFrame transformations shared by several operators. All run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from freightstar.llm.text import sanitize_text
from freightstar.operators.joins import lookup
from freightstar.operators.ordering import SLICE_COLUMN, assign_range_slices

ROW_KEY = ["row_id", "row_hash"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_exclusive_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add each named value's sum over all preceding rows. ``lit(1)`` gives 0-based row numbers.

    Each range slice is summed independently. Only the slice totals, one row per shuffle
    partition, are processed in a single task and then broadcast.
    """

    def exclusive_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    sliced_df = assign_range_slices(df, order)
    global_window = Window.orderBy(SLICE_COLUMN)
    slice_window = Window.partitionBy(SLICE_COLUMN).orderBy(*order)
    totals_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets_df = totals_df.select(
        SLICE_COLUMN,
        *(exclusive_sum(col(name), global_window).alias(name) for name in values)
    )
    prefix_sums = {
        name: col(name) + exclusive_sum(value, slice_window)
        for name, value in values.items()
    }
    return (
        sliced_df.join(broadcast(offsets_df), SLICE_COLUMN)
        .withColumns(prefix_sums)
        .drop(SLICE_COLUMN)
    )


def null_safe_skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on a string or binary key, allowing AQE to split skewed keys."""
    key_hash = xxhash64(on)
    lookup_df = lookup_df.withColumn("_hashed", key_hash).withColumnRenamed(
        on, "_value"
    )
    keys_match = col(on).eqNullSafe(col("_value"))
    joined_df = lookup(
        df.withColumn("_hashed", key_hash), lookup_df, "_hashed", how, keys_match
    )
    return joined_df.drop("_hashed", "_value")


def row_key_columns(*extra_cols: Column | str) -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify a document even with a null or duplicate id.

    Rows have the same key if they match on ``doc_id``, ``text`` and ``extra_cols``.
    """
    doc_id = col("doc_id").cast("long")
    key_exprs = coalesce(doc_id, lit(0)), xxhash64(doc_id, sanitize_text(), *extra_cols)
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY)]


def fetch_rows(
    documents_df: DataFrame, keys_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Join each ``ROW_KEY`` in ``keys_df`` to one matching document, as the struct ``row``."""
    keyed_df = documents_df.select(
        *row_key_columns(*extra_cols), struct("*").alias("row")
    )
    return keyed_df.dropDuplicates(ROW_KEY).join(keys_df, ROW_KEY)
