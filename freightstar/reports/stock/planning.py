"""Stock planning: replenishment, safety stock, warehouse transfers and order allocation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_add,
    desc,
    last,
    lead,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from freightstar.functions.numbers import clip_lower, zero_if_null
from freightstar.operators.combine import union_tables
from freightstar.operators.joins import lookup
from freightstar.operators.ordering import add_running_totals
from freightstar.reports.stock.turnover import Period
from freightstar.rules import REPORT_DATE
from freightstar.sources.scratch import materialize
from freightstar.warehouse.supply_chain import SupplyChain


def plan_purchases(
    chain: SupplyChain, as_of: date = REPORT_DATE, days: int = 90
) -> DataFrame:
    """Compute the units to buy now so that no product is below its reorder level on delivery.

    Demand over the fastest supplier's lead time is projected from the last ``days`` days.
    """
    recent_units_col = f"units_{days}d"
    stock_totals = (
        chain.positions(as_of)
        .groupBy("product_id")
        .agg(
            F.sum("stock_quantity").alias("stock_units"),
            zero_if_null(F.sum("reorder_level")).alias("reorder_units"),
        )
    )
    recent_sales = (
        chain.orders.filter(
            col("order_date").between(as_of - timedelta(days - 1), as_of)
        )
        .groupBy("product_id")
        .agg(clip_lower(F.sum("quantity")).alias(recent_units_col))
    )
    sort_key = struct(col("lead_time_days").isNull(), "lead_time_days", "supplier_id")
    fastest_suppliers = chain.suppliers.groupBy("product_id").agg(
        F.min(sort_key).alias("fastest")
    )

    demand = zero_if_null(recent_units_col)
    lead_demand = ceil(
        demand.cast("decimal(20,0)") * zero_if_null("fastest.lead_time_days") / days
    )
    buy_units = lead_demand.cast("bigint") + col("reorder_units") - col("stock_units")
    return (
        stock_totals.join(recent_sales, "product_id", "left")
        .join(fastest_suppliers, "product_id", "left")
        .select(
            *stock_totals.columns,
            demand.alias(recent_units_col),
            "fastest.supplier_id",
            "fastest.lead_time_days",
            buy_units.alias("buy_units"),
        )
        .filter(col("buy_units") > 0)
    )


def compute_safety_stock(
    orders: DataFrame, suppliers: DataFrame, z_score: float = 1.65
) -> DataFrame:
    """Each product's safety stock and reorder point, from how its daily demand varies.

    The default ``z_score`` covers demand in about 95% of lead times. Days without orders count as
    0, but get no rows: the variance is pooled from the days with orders and the days without.
    """
    demand_stats = materialize(
        orders.groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            count("*").alias("days"),
            F.sum("units").alias("units"),
            var_pop("units").alias("variance"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
        )
    )
    total_days = Period.covering(demand_stats).days
    active_share = col("days") / total_days
    active_mean = col("units") / col("days")
    mean = col("units") / total_days
    stddev = sqrt(
        active_share * (col("variance") + (1 - active_share) * active_mean**2)
    )
    safety_units = z_score * stddev * sqrt("lead_days")
    lead_times = (
        suppliers.filter(col("lead_time_days") >= 0)
        .groupBy("product_id")
        .agg(avg("lead_time_days").alias("lead_days"))
    )
    return demand_stats.join(lead_times, "product_id", "left").select(
        "product_id",
        mean.alias("mean_daily"),
        stddev.alias("stddev_daily"),
        "lead_days",
        safety_units.alias("safety_units"),
        (mean * col("lead_days") + safety_units).alias("reorder_units"),
    )


def plan_transfers(chain: SupplyChain, as_of: date = REPORT_DATE) -> DataFrame:
    """Plan transfers from warehouses above their reorder level to those below it.

    For each product, take separate running totals of surpluses and deficits, largest first, and
    merge them into one set of boundaries. Each interval between consecutive boundaries maps to one
    source and one destination warehouse, and its length is the transfer quantity. This needs only a
    sort rather than a pairwise join of warehouses.
    """
    balance = col("stock_quantity").cast("bigint") - col("reorder_level")
    is_source = col("gives")
    warehouse_id = col("warehouse_id")
    running_window = Window.partitionBy("product_id", is_source).orderBy(
        desc("units"), warehouse_id
    )
    boundaries = (
        chain.positions(as_of)
        .filter((col("reorder_level") >= 0) & (balance != 0))
        .withColumns({"gives": balance > 0, "units": F.abs(balance)})
        .repartition("product_id")
        .withColumn("end", F.sum("units").over(running_window))
        .groupBy("product_id", "end")
        .agg(
            F.max(when(is_source, warehouse_id)).alias("giver"),
            F.max(when(~is_source, warehouse_id)).alias("taker"),
        )
    )
    desc_window = Window.partitionBy("product_id").orderBy(desc("end"))
    return boundaries.select(
        "product_id",
        last("giver", ignorenulls=True).over(desc_window).alias("from_warehouse_id"),
        last("taker", ignorenulls=True).over(desc_window).alias("to_warehouse_id"),
        (col("end") - lead("end", default=0).over(desc_window)).alias("transfer_units"),
    ).dropna()


def allocate_stock(chain: SupplyChain, as_of: date = REPORT_DATE) -> DataFrame:
    """Allocate each product's stock to its unshipped orders, oldest first (FIFO).

    ``available_date`` is when an order can be filled: immediately, or when the fastest supplier
    could deliver. One global running total spans all products, so a high-volume product's orders
    are spread across tasks to avoid skew.
    """
    as_of_date = lit(as_of)
    quantity = col("quantity").cast("bigint")
    shipped = (
        chain.shipments.filter(col("ship_date") <= as_of_date)
        .select("order_id")
        .distinct()
    )
    sort_keys = ["product_id", "order_date", "order_id"]
    orders = chain.orders.filter((quantity > 0) & (col("order_date") <= as_of_date))
    backlog = materialize(
        orders.join(shipped, "order_id", "left_anti").select(*sort_keys, quantity)
    )
    queue = add_running_totals(backlog, sort_keys, wanted=quantity)
    queue = queue.withColumn("ahead", col("wanted") - quantity)

    suppliers = chain.suppliers.filter(col("lead_time_days") >= 0)
    product_supply = (
        union_tables([queue, chain.positions(as_of), suppliers])
        .groupBy("product_id")
        .agg(
            (F.min("ahead") + zero_if_null(F.sum("stock_quantity"))).alias("covered"),
            F.min("lead_time_days").alias("lead_days"),
        )
    )
    allocated = least(quantity, clip_lower(col("covered") - col("ahead")))
    in_date_range = col("lead_days") <= (date.max - as_of).days
    available_date = when(allocated == quantity, as_of_date).when(
        in_date_range, date_add(as_of_date, "lead_days")
    )
    return lookup(queue, product_supply, "product_id").select(
        "order_id",
        "product_id",
        allocated.alias("allocated_units"),
        (quantity - allocated).alias("short_units"),
        available_date.alias("available_date"),
    )
