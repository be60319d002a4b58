"""Backtest a reorder policy against each product's historical demand."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from freightstar.functions import let
from freightstar.functions.numbers import quotient, safe_divide
from freightstar.operators.time_series import get_min_max
from freightstar.rules import REPORT_DATE
from freightstar.sources.scratch import materialize
from freightstar.warehouse.supply_chain import SupplyChain


def backtest_reorder_policy(
    chain: SupplyChain, as_of: date = REPORT_DATE, cover_days: int = 30
) -> DataFrame:
    """Simulate the full order history day by day, using the current reorder level and lead time.

    Stock starts at its target: the reorder level plus ``cover_days`` of mean demand. Each day, due
    purchases are received and demand is filled from stock on hand. If the inventory position (stock
    plus open purchases) is then at or below the reorder level, one purchase restores it to the
    target. Unmet demand is treated as lost sales.

    Days without demand never trigger a purchase, so they are skipped. Each product's demand array
    has at most one entry per calendar day.
    """
    units = col("demand_units")
    target = col("target")
    daily = materialize(
        chain.orders.groupBy("product_id", unix_date("order_date").alias("day")).agg(
            F.sum(greatest("quantity", lit(0))).alias("units")
        )
    )
    first_day, last_day = (bound or 0 for bound in get_min_max(daily, "day"))
    num_days = last_day - first_day + 1
    entry = struct(
        (last_day + 1 - col("day")).cast("bigint").alias("days_left"), "units"
    )
    demand = (
        daily.filter(col("units") > 0)
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(entry), asc=False).alias("entries"),
            F.sum("units").alias("demand_units"),
        )
    )
    reorder_levels = (
        chain.positions(as_of)
        .groupBy("product_id")
        .agg(F.sum(greatest("reorder_level", lit(0))).alias("reorder_units"))
    )
    suppliers = chain.suppliers.filter(col("lead_time_days") > 0)
    lead_times = suppliers.groupBy("product_id").agg(
        F.min("lead_time_days").alias("lead_days")
    )

    zero = lit(0).cast("bigint")
    empty_array = array().cast(demand.schema["entries"].dataType)
    initial_state = _state(
        target, empty_array, zero, zero, zero, target.cast("double") * num_days
    )
    return (
        demand.join(reorder_levels, "product_id")
        .join(lead_times, "product_id")
        .withColumn("cover", quotient(cover_days * units + num_days - 1, num_days))
        .withColumn("target", col("reorder_units") + col("cover"))
        .select("*", inline(array(aggregate("entries", initial_state, _simulate_day))))
        .select(
            "product_id",
            "reorder_units",
            "lead_days",
            units,
            "served_units",
            safe_divide("served_units", units).alias("fill_rate"),
            "short_days",
            "purchase_count",
            (col("unit_days") / num_days).alias("avg_units_held"),
        )
    )


def _simulate_day(state: Column, demand: Column) -> Column:
    """Return the state after one day with demand. Days count down to the end of the simulation.

    ``position`` is the stock on hand plus the ``open`` purchases. ``unit_days`` is the sum of
    end-of-day stock over the whole simulation, assuming no further sales or purchases.
    """
    today = demand["days_left"]
    arrival = demand["days_left"] - col("lead_days")
    open_purchases = F.filter(
        state["open"], lambda purchase: purchase["days_left"] < today
    )
    on_hand = aggregate(
        open_purchases["units"], state["position"], lambda acc, x: acc - x
    )

    def build_next_state(served: Column) -> Column:
        position = state["position"] - served
        should_reorder = position <= col("reorder_units")
        purchase_units = when(should_reorder, col("target") - position).otherwise(0)
        purchase = struct(arrival.alias("days_left"), purchase_units.alias("units"))
        return _state(
            position + purchase_units,
            when(should_reorder, concat(open_purchases, array(purchase))).otherwise(
                open_purchases
            ),
            state["served_units"] + served,
            state["short_days"] + (served < demand["units"]).cast("int"),
            state["purchase_count"] + should_reorder.cast("int"),
            state["unit_days"]
            - served * today
            + purchase_units * greatest(arrival, lit(0)),
        )

    return let(least(on_hand, demand["units"]), build_next_state)


def _state(*values: Column) -> Column:
    names = (
        "position",
        "open",
        "served_units",
        "short_days",
        "purchase_count",
        "unit_days",
    )
    return struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )
