"""Stock counts and the snapshots and positions derived from them.

Stock is semi-additive: it can be summed across warehouses and products but never across days.
The inventory fact repeats each count per supplier, so stock measures use these rows instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, to_date

from freightstar.functions.numbers import clip_lower
from freightstar.operators.screening import Screening
from freightstar.rules import DEFAULT_RULES, REPORT_DATE, Rules
from freightstar.warehouse.admission import build_stock_count_checks, screen_counts

POSITION_KEY = ("warehouse_id", "product_id")


def to_stock_counts(inventory: DataFrame) -> DataFrame:
    """Map raw inventory to staging columns, keeping the timestamp and raw level for deduplication."""
    return inventory.select(
        *POSITION_KEY,
        clip_lower("stock_level").alias("stock_quantity"),
        col("reorder_point").alias("reorder_level"),
        to_date("inventory_date").alias("inventory_date"),
        col("inventory_date").alias("counted_at"),
        "stock_level",
    )


def usable_counts(inventory: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return counts with a stock level and a valid date, without checking warehouse or product ids."""
    usable_df = Screening(
        to_stock_counts(inventory), build_stock_count_checks(rules)
    ).accepted()
    return usable_df.withColumnRenamed("inventory_date", "count_date")


def get_valid_counts(
    inventory: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return counts that pass validation, including recounts, with product and warehouse columns."""
    valid_df = screen_counts(
        to_stock_counts(inventory), products, warehouses, rules
    ).accepted()
    return valid_df.withColumnRenamed("inventory_date", "count_date")


def get_closing_counts(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest count per warehouse, product and any ``group_by`` columns.

    Timestamp ties are broken conservatively: lowest stock level, then highest reorder level.
    The result can be combined with new counts and passed to this function again.
    """
    group_keys = list(dict.fromkeys([*POSITION_KEY, *group_by]))
    sort_key = struct(
        "counted_at",
        bitwise_not("stock_level").alias("level_reversed"),
        "reorder_level",
    )
    return (
        counts.groupBy(*group_keys)
        .agg(F.max(sort_key).alias("last"))
        .select(
            *group_keys,
            "last.counted_at",
            clip_lower(bitwise_not("last.level_reversed")).alias("stock_quantity"),
            "last.reorder_level",
            bitwise_not("last.level_reversed").alias("stock_level"),
        )
    )


def snapshots(counts: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per warehouse, product and ``count_date``, with the requested attributes."""
    return get_closing_counts(counts, ["count_date", *attributes]).drop(
        "counted_at", "stock_level"
    )


def positions(
    counts: DataFrame, as_of: date = REPORT_DATE, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the last known stock per warehouse and product at the end of the ``as_of`` date."""
    counts_to_date = counts.filter(col("count_date") <= lit(as_of))
    return get_closing_counts(counts_to_date, attributes)
