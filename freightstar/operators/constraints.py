"""Data quality constraints as queries that return violations for reporting or enforcement."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from freightstar.functions.numbers import zero_if_null


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and its aggregates, in a single scan."""
    column_metrics = (
        struct(
            lit(column).alias("column_name"),
            *(metric.alias(name) for name, metric in build_metrics(column).items()),
        )
        for column in columns
    )
    return df.agg(array(*column_metrics).alias("columns")).select(inline("columns"))


def violations(
    df: DataFrame,
    required: Sequence[str],
    unique: Sequence[str],
    parent_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Return ``rule``, ``column_name``, ``violations`` and the total ``row_count`` per constraint.

    ``required`` columns (at most 63) must be non-null, and ``unique`` columns must have no
    duplicates. Each column in ``parent_keys`` is a nullable foreign key to a single-column parent.
    All key values and each row's null bitmask are counted in one aggregation, so the table is
    scanned and shuffled only once, regardless of the number of constraints.
    """
    keys = [*unique, *parent_keys]
    key_types = {df.schema[name].dataType for name in keys}
    common_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in key_types)
        else "string"
    )
    null_bits = (
        isnull(name).cast("bigint") * (1 << bit) for bit, name in enumerate(required)
    )
    values = [
        value.cast(common_type) for value in (*map(col, keys), sum(null_bits, lit(0)))
    ]
    unpivoted = posexplode(array(*values)).alias("place", "value")
    value_dfs = [df.select(unpivoted, lit(1).alias("uses"))]
    for index, parent in enumerate(parent_keys.values(), len(unique)):
        value_dfs.append(parent.select(lit(index), parent[0].cast(common_type), lit(0)))
    value_counts = (
        reduce(DataFrame.union, value_dfs)
        .groupBy("place", "value")
        .agg(F.sum("uses").alias("count"), (F.min("uses") == 0).alias("in_parent"))
    )

    def count_rows(index: int, condition: Column) -> Column:
        return zero_if_null(
            F.sum(when(col("place") == index, when(condition, col("count"))))
        )

    def build_result(rule: str, name: str, count: Column) -> Column:
        labels = lit(rule).alias("rule"), lit(name).alias("column_name")
        return struct(*labels, count.alias("violations"))

    null_mask = col("value").cast("bigint")
    is_orphan = ~col("in_parent") & ~isnull("value")
    results = [
        build_result(
            "required", name, count_rows(len(keys), null_mask.bitwiseAND(1 << bit) > 0)
        )
        for bit, name in enumerate(required)
    ]
    for index, name in enumerate(keys):
        if name in unique:
            results.append(
                build_result("unique", name, count_rows(index, col("count") > 1))
            )
        else:
            results.append(
                build_result("foreign_key", name, count_rows(index, is_orphan))
            )
    row_count = count_rows(len(keys), lit(True)).alias("row_count")
    totals = value_counts.agg(array(*results).alias("findings"), row_count)
    return totals.select(inline("findings"), "row_count")


def count_if_valid(
    df: DataFrame,
    required: Sequence[str],
    unique: Sequence[str],
    parent_keys: Mapping[str, DataFrame],
) -> int | None:
    """Return the row count if there are no ``violations``, else ``None``. Keys must be integers.

    Values are encoded as a bitmap with 64 consecutive values per word, and only the words are
    shuffled. A unique column must set one bit per row, and a foreign key's bits must be a subset
    of its parent's. The result is exact for any distribution of values.
    """
    keys = [*unique, *parent_keys]
    has_null = reduce(or_, map(isnull, required), lit(False))
    values = [value.cast("bigint") for value in (*map(col, keys), has_null)]
    unpivoted = posexplode(array(*values)).alias("place", "value")
    value_dfs = [df.select(unpivoted, lit(True).alias("is_own"))]
    for index, parent in enumerate(parent_keys.values(), len(unique)):
        value_dfs.append(
            parent.select(lit(index), parent[0].cast("bigint"), lit(False))
        )

    column_index = col("place")
    is_child = col("is_own")
    bit_mask = expr("shiftleft(1L, int(coalesce(value, 0) & 63))")
    bitmaps = (
        reduce(DataFrame.union, value_dfs)
        .groupBy(column_index, shiftright("value", 6).alias("word"))
        .agg(
            count_if(is_child).alias("uses"),
            bit_or(when(is_child, bit_mask).otherwise(0)).alias("used"),
            bit_or(when(is_child, 0).otherwise(bit_mask)).alias("known"),
        )
    )
    orphan_bits = col("used").bitwiseAND(bitwise_not("known"))
    is_violation = (
        when(column_index < len(unique), col("uses") > bit_count("used"))
        .when(column_index < len(keys), col("word").isNotNull() & (orphan_bits != 0))
        .otherwise(col("used") != 1)
    )
    row_count = zero_if_null(F.sum(when(column_index == len(keys), col("uses"))))
    violation_count, count = bitmaps.agg(count_if(is_violation), row_count).first()
    return None if violation_count else count


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that occur more than once, with ``row_count`` and ``version_count``.

    A single version means exact duplicates, which are safe to deduplicate. More mean a conflict.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``null_count`` along with the table's ``row_count``."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {"row_count": F.count("*"), "null_count": count_if(col(name).isNull())}

    return aggregate_per_column(df, columns, build_metrics)


def find_orphan_keys(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign key values missing from the parent, with their ``row_count``.

    Values are aggregated before the join, so a hot key cannot skew it.
    """
    grouped = df.filter(col(column).isNotNull()).groupBy(column)
    parent_values = parent.select(col(parent_key).alias(column)).distinct()
    return grouped.agg(F.count("*").alias("row_count")).join(
        parent_values, column, "left_anti"
    )


def count_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], id_column: str
) -> DataFrame:
    """Count the values over each column's character limit, and report the lowest offending id."""

    def build_metrics(name: str) -> dict[str, Column]:
        is_too_long = length(name) > max_lengths[name]
        return {
            "max_allowed": lit(max_lengths[name]),
            "value_count": F.count(name),
            "too_long_count": count_if(is_too_long),
            "max_length": F.max(length(name)),
            "example_id": F.min(when(is_too_long, col(id_column))),
        }

    return aggregate_per_column(df, max_lengths, build_metrics)


def count_type_mismatches(df: DataFrame, schema: StructType) -> DataFrame:
    """Count the values in each schema column that cannot be cast losslessly to its declared type.

    Strings are first parsed as numbers or timestamps, so ``12.0`` is a valid integer but ``2.5``
    is not.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        source_type = df.schema[name].dataType
        target_type = schema[name].dataType
        if isinstance(source_type, StringType) and not isinstance(
            target_type, StringType
        ):
            source_type = (
                "decimal(38,18)"
                if isinstance(target_type, NumericType)
                else "timestamp_ntz"
            )
        value = col(name).try_cast(source_type)
        is_lossless = value.try_cast(target_type).try_cast(source_type) == value
        return {
            "declared_type": lit(target_type.simpleString()),
            "value_count": F.count(name),
            "misfit_count": F.count(name) - count_if(is_lossless),
        }

    return aggregate_per_column(df, schema.names, build_metrics)
