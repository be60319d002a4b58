"""Stock level reports: shortfalls, valuation and stockout periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from freightstar.functions.dates import month_index, month_label
from freightstar.functions.numbers import money_sum, zero_if_null
from freightstar.operators.combine import union_tables
from freightstar.operators.joins import lookup_as_of
from freightstar.operators.time_series import get_min_max, accumulate_deltas
from freightstar.rules import REPORT_DATE
from freightstar.schemas import MONEY_TOTAL
from freightstar.sources.scratch import materialize
from freightstar.warehouse.stock import POSITION_KEY, get_closing_counts
from freightstar.warehouse.supply_chain import SupplyChain


def summarize_stock_risk(
    chain: SupplyChain, by: Sequence[str], as_of: date = REPORT_DATE
) -> DataFrame:
    """Count total, out-of-stock and at-risk positions per group, and sum their shortfall.

    A position is at risk when its stock is at or below its reorder level.
    """
    stock = col("stock_quantity")
    reorder_level = col("reorder_level")
    shortfall = when(stock <= reorder_level, reorder_level - stock)
    return (
        chain.positions(as_of, by)
        .groupBy(*by)
        .agg(
            count("*").alias("position_count"),
            count_if(stock == 0).alias("stockout_count"),
            count(shortfall).alias("at_risk_count"),
            zero_if_null(F.sum(shortfall)).alias("shortfall_units"),
        )
    )


def compute_month_end_value(chain: SupplyChain, by: Sequence[str]) -> DataFrame:
    """Return each group's position count, units and list value at every month end.

    A position's latest count is carried forward indefinitely. Only the deltas between counts are
    summed, which avoids generating a row per position for months with no activity.
    """

    def get_month_end_counts(counts: DataFrame, attributes: Sequence[str]) -> DataFrame:
        counts_with_month = counts.withColumn("month", month_index("count_date"))
        return get_closing_counts(counts_with_month, ["month", *attributes])

    prev_stock = lag("stock_quantity").over(
        Window.partitionBy(*POSITION_KEY).orderBy("month")
    )
    stock_delta = col("stock_quantity") - zero_if_null("earlier")
    deltas = materialize(
        chain.reduce_counts(get_month_end_counts, ["base_price", *by])
        .withColumn("earlier", prev_stock)
        .groupBy(*by, "month")
        .agg(
            count_if(col("earlier").isNull()).alias("position_count"),
            F.sum(stock_delta).alias("stock_units"),
            money_sum(stock_delta * zero_if_null("base_price")).alias("stock_value"),
        )
    )
    levels = accumulate_deltas(
        deltas, by, "month", last=lit(get_min_max(deltas, "month")[1])
    )
    return levels.select(month_label("month").alias("year_month"), "*").drop("month")


def find_stockout_periods(chain: SupplyChain) -> DataFrame:
    """Return each position's runs of consecutive out-of-stock snapshots and their restock dates.

    Out-of-stock snapshots belong to the same run exactly when they share the next restock date.
    """
    count_date = col("count_date")
    has_stock = col("stock_quantity") > 0
    desc_window = Window.partitionBy(*POSITION_KEY).orderBy(count_date.desc())
    return (
        chain.snapshots()
        .withColumn(
            "restock_date", F.min(when(has_stock, count_date)).over(desc_window)
        )
        .filter(~has_stock)
        .groupBy(*POSITION_KEY, "restock_date")
        .agg(
            F.min(count_date).alias("start_date"),
            F.max(count_date).alias("last_empty_date"),
            count("*").alias("snapshot_count"),
        )
        .select(
            *POSITION_KEY,
            "start_date",
            "last_empty_date",
            "snapshot_count",
            "restock_date",
        )
        .withColumn("days_out", datediff("restock_date", "start_date"))
    )


def find_idle_stock(
    chain: SupplyChain, as_of: date = REPORT_DATE, days: int = 180
) -> DataFrame:
    """Return positions with stock on hand but no shipments for at least ``days`` days.

    Idle days are measured from the last shipment, even one rejected by the data warehouse, or from
    the position's first count if that is later.
    """
    first_day = F.min("count_date").alias("count_date")
    first_counts = chain.reduce_counts(
        lambda counts, _: counts.groupBy(*POSITION_KEY).agg(first_day)
    )
    events = union_tables([chain.dispatches, first_counts])
    history = (
        events.filter(coalesce("ship_date", "count_date") <= lit(as_of))
        .groupBy(*POSITION_KEY)
        .agg(
            F.max("ship_date").alias("last_ship_date"),
            F.min("count_date").alias("first_counted"),
        )
    )
    stock = col("stock_quantity")
    idle_days = datediff(lit(as_of), greatest("last_ship_date", "first_counted"))
    return (
        chain.positions(as_of, ["base_price"])
        .join(history, list(POSITION_KEY))
        .filter((stock > 0) & (idle_days >= days))
        .select(
            *POSITION_KEY,
            stock,
            (stock * col("base_price")).cast(MONEY_TOTAL).alias("stock_value"),
            "last_ship_date",
            idle_days.alias("idle_days"),
        )
    )


def reconcile_snapshots(chain: SupplyChain) -> DataFrame:
    """Reconcile the change between a position's consecutive snapshots against the units shipped.

    Shipments have no unit count, so an order's full quantity is attributed to its first shipment. A
    positive residual implies receipts and a negative one a loss. Units are pre-aggregated by
    position and day, so each window partition has at most one row per calendar day.
    """
    earliest = F.min(
        struct("ship_date", "shipment_id", *POSITION_KEY, "quantity")
    ).alias("first")
    first_shipments = (
        chain.shipments.groupBy("order_id").agg(earliest).select("first.*")
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("to_date")
    shipped_units = col("shipped_so_far") - lag("shipped_so_far").over(position_window)
    stock_delta = col("closing_units").cast("bigint") - col("opening_units")
    return (
        union_tables([chain.snapshots(), first_shipments])
        .groupBy(*POSITION_KEY, coalesce("count_date", "ship_date").alias("to_date"))
        .agg(
            F.max("stock_quantity").alias("closing_units"),
            zero_if_null(F.sum("quantity")).alias("units"),
        )
        .withColumn("shipped_so_far", F.sum("units").over(position_window))
        .filter(col("closing_units").isNotNull())
        .select(
            *POSITION_KEY,
            lag("to_date").over(position_window).alias("from_date"),
            "to_date",
            lag("closing_units").over(position_window).alias("opening_units"),
            "closing_units",
            shipped_units.alias("shipped_units"),
        )
        .filter(col("from_date").isNotNull())
        .withColumn("unexplained_units", stock_delta + col("shipped_units"))
    )


def get_stock_at_shipment(chain: SupplyChain) -> DataFrame:
    """As-of join each shipment to its position's latest count and flag if it covered the order."""
    matched = lookup_as_of(
        chain.shipments,
        chain.snapshots(),
        POSITION_KEY,
        day="ship_date",
        since="count_date",
        last_day=chain.rules.calendar_end,
    )
    stock = col("stock_quantity")
    coverage = when(stock.isNull(), "uncounted").when(stock < col("quantity"), "short")
    return matched.select(
        "shipment_id",
        *POSITION_KEY,
        "count_date",
        stock,
        datediff("ship_date", "count_date").alias("age_days"),
        coverage.otherwise("covered").alias("coverage"),
    )
