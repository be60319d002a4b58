"""Joins that keep tasks balanced when join keys are skewed."""

import math
import zlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from freightstar.operators.combine import union_tables

BROADCAST_ROW_LIMIT = 1_000_000

# A key is hot if it has at least this many rows and would fill an average shuffle partition.
CROWD_ROWS = 100_000
_MIN_SHARES = 100
_SKETCH_LIMIT = 1_000_000


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if ``row_count`` is within the limit; larger tables are shuffled."""
    return broadcast(table) if row_count <= BROADCAST_ROW_LIMIT else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on integer keys so that adaptive query execution (AQE) can split skewed partitions.

    Spark broadcasts ``table`` if its measured size is small, and otherwise shuffles both sides. AQE
    can split a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the output partitioning. A plain join with a table that was just
    deduplicated on the key fails the first condition, and grouping or joining by the key afterwards
    fails the second. Both keys are therefore XORed with a mask derived from the two tables' column
    names, which matches the same rows under a partitioning that no other operator shares.

    Null keys never match. ``where`` is an additional join condition on the columns of both sides.
    """
    aliases = {key: f"_matched_{key}" for key in ([on] if isinstance(on, str) else on)}
    xor_mask = zlib.crc32(repr((rows.columns, table.columns)).encode()) % 4095 + 1
    conditions = [
        col(key).bitwiseXOR(xor_mask) == col(alias).bitwiseXOR(xor_mask)
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_with_copies(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` on rows that still contain duplicates, at the cost of an extra key scan.

    AQE measures partitions in compressed bytes, and duplicates compress so well that a skewed
    partition can look small. Hot keys are therefore detected explicitly, and their few matches are
    broadcast to avoid shuffling their rows.
    """
    remaining, hot_key_results = _broadcast_join_hot_keys(rows, table, on, how)
    return union_tables([lookup(remaining, table, on, how), *hot_key_results])


def lookup_as_of(
    rows: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    day: str,
    since: str,
    last_day: date,
    span_days: int = 128,
) -> DataFrame:
    """Left join each row to the latest version of its key effective on or before its ``day``.

    ``history`` must have one row per key and ``since`` date, and no row's ``day`` may be after
    ``last_day``. Each version is exploded into the ``span_days``-day buckets that it overlaps,
    which turns the range join into an equi-join. Each row then has at most ``span_days``
    candidates, and the rows of a hot key are never sorted in a single task.
    """

    def to_bucket(column: Column | str) -> Column:
        return floor(unix_date(column) / span_days)

    next_start = lead(since).over(Window.partitionBy(*on).orderBy(since))
    bucketed = (
        history.filter(col(since) <= lit(last_day))
        .withColumn("_until", coalesce(date_sub(next_start, 1), lit(last_day)))
        .withColumn("_span", explode(sequence(to_bucket(since), to_bucket("_until"))))
    )
    is_effective = col(day).between(col(since), col("_until"))
    joined = lookup(
        rows.withColumn("_span", to_bucket(day)),
        bucketed,
        [*on, "_span"],
        "left",
        is_effective,
    )
    return joined.drop("_span", "_until")


def fan_out(
    rows: DataFrame, table: DataFrame, on: str, block_size: int = 16
) -> DataFrame:
    """Perform a many-to-many inner join, salting the key to balance the output across tasks.

    Spark sizes tasks by their input, so it does not detect keys with a high fan-out. Each key's
    rows in ``table`` are salted into blocks of about ``block_size``, and ``rows`` is replicated per
    block and rebalanced before the join. Each task's output is then proportional to its input.
    """
    rows, hot_key_results = _broadcast_join_hot_keys(rows, table, on, "inner")
    block_counts = table.groupBy(on).agg(
        ceil(F.count("*") / block_size).alias("_blocks")
    )
    salt = pmod(xxhash64(*table.columns), col("_blocks"))
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_blocks") - 1))
    salted = lookup(table, block_counts, on).withColumn("_block", salt).drop("_blocks")
    replicated = (
        lookup(rows, block_counts, on).withColumn("_block", all_salts).drop("_blocks")
    )
    joined = lookup(replicated.hint("rebalance"), salted, [on, "_block"]).drop("_block")
    return union_tables([joined, *hot_key_results])


def blocked_cross_join(
    rows: DataFrame, table: DataFrame, column: str, block_size: int = 1024
) -> DataFrame:
    """Cross join rows with the distinct values of ``column``, such as products with warehouses.

    The values are collected into arrays of about ``block_size``, which are exploded only after the
    join, so the full Cartesian product is never shuffled here.
    """
    values = table.select(column).distinct()
    value_count = values.count()
    block_count = max(1, math.ceil(value_count / block_size))
    blocks = values.groupBy(pmod(F.hash(column), lit(block_count)).alias("_block")).agg(
        collect_list(column).alias("_members")
    )
    replicated = rows.withColumn(
        "_block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    joined = lookup(replicated, broadcast_if_small(blocks, value_count), "_block")
    return joined.select(*rows.columns, explode("_members").alias(column))


def _broadcast_join_hot_keys(
    rows: DataFrame, table: DataFrame, on: str, how: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Broadcast join the rows with hot keys. Return the remaining rows and any join result."""
    # The sketch counts null as 0, so the two are treated as one key; the result is unaffected.
    key = coalesce(col(on), lit(0))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = max(num_partitions, _MIN_SHARES)
    sketch_sizes = (lit(min(size, _SKETCH_LIMIT)) for size in (top_k, 5 * top_k))
    top_keys = call_function("approx_top_k", key, *sketch_sizes)
    total, key_counts = rows.agg(F.count("*"), top_keys).first()
    hot_keys = [
        item for item, count in key_counts if count >= max(CROWD_ROWS, total / top_k)
    ]
    if not hot_keys:
        return rows, []
    matches = table.filter(col(on).isin(hot_keys))
    match_count = matches.count()
    if match_count > BROADCAST_ROW_LIMIT:
        return rows, []
    hot_rows = rows.filter(key.isin(hot_keys))
    if match_count > len(hot_keys):
        # The join will fan out these rows, so repartition them evenly first.
        hot_rows = hot_rows.repartition(num_partitions)
    return rows.filter(~key.isin(hot_keys)), [
        lookup(hot_rows, broadcast(matches), on, how)
    ]
