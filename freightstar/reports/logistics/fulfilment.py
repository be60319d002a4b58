"""Order fulfilment reports: shipping progress, backlog and linked consignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    last_day,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from freightstar.functions.dates import month_index, month_start
from freightstar.functions.numbers import zero_if_null
from freightstar.operators.combine import union_and_sum
from freightstar.operators.components import connected_components
from freightstar.operators.joins import lookup
from freightstar.operators.time_series import get_min_max
from freightstar.reports.sales.revenue import aggregate_revenue
from freightstar.sources.scratch import materialize


def compute_order_progress(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order's first ship date, last delivery date and overall on-time status."""
    shipment_stats = shipments.groupBy("order_id").agg(
        count("*").alias("shipment_count"),
        count_distinct("warehouse_id").alias("warehouse_count"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("delivery_date").alias("last_delivery_date"),
        F.min("on_time_flag").alias("all_on_time"),
    )
    status = when(col("all_on_time") == 1, "on_time").when(
        col("all_on_time") == 0, "late"
    )
    return orders.join(shipment_stats, "order_id", "left").select(
        "order_id",
        "revenue",
        zero_if_null("shipment_count").alias("shipment_count"),
        zero_if_null("warehouse_count").alias("warehouse_count"),
        "first_ship_date",
        "last_delivery_date",
        datediff("first_ship_date", "order_date").alias("days_to_ship"),
        datediff("last_delivery_date", "order_date").alias("cycle_days"),
        status.otherwise("unshipped").alias("status"),
    )


def compute_backlog(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the count and revenue of orders with nothing shipped at each month end, by age band.

    Orders are aggregated by order date and first ship month before being exploded to month ends,
    so the size of that step is bounded by the date range rather than the number of orders.
    """
    first_ship_dates = shipments.groupBy("order_id").agg(
        F.min("ship_date").alias("ship_date")
    )
    cohort_cols = ["order_date", month_index("ship_date").alias("ship_month")]
    cohorts = materialize(
        aggregate_revenue(
            orders.join(first_ship_dates, "order_id", "left"), cohort_cols
        )
    )
    order_month = month_index("order_date")
    last_open_month = least(
        col("ship_month") - 1, lit(get_min_max(cohorts, order_month)[1])
    )
    month_end = last_day(month_start("month"))
    age = datediff(month_end, "order_date")
    age_band = (
        when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    backlog = (
        cohorts.filter(order_month <= last_open_month)
        .withColumn("month", explode(sequence(order_month, last_open_month)))
        .select(
            month_end.alias("month_end"),
            age_band.alias("age_band"),
            "order_count",
            "revenue",
        )
    )
    return union_and_sum(["month_end", "age_band"], backlog)


def group_consignments(shipments: DataFrame) -> DataFrame:
    """Group shipments into connected components linked by shared orders and loads.

    A load is the set of shipments with the same carrier, warehouse, customer and ship date. Loads
    are the graph's nodes. Only orders split across loads add edges, from each load to the order's
    first load. This avoids pairwise shipment edges and keeps the graph far smaller than the table.
    """
    join_keys = ["customer_id", "warehouse_id", "day"]
    shipment_keys = shipments.withColumn("day", unix_date("ship_date"))
    shipment_keys = materialize(
        shipment_keys.select("shipment_id", "order_id", "carrier_name", *join_keys)
    )
    loads = shipment_keys.groupBy(*join_keys, col("carrier_name").alias("carrier")).agg(
        F.min("shipment_id").alias("node")
    )
    shipment_nodes = lookup(
        shipment_keys, loads, join_keys, where=col("carrier_name") == col("carrier")
    )
    shipment_nodes = materialize(
        shipment_nodes.select("shipment_id", "order_id", "node")
    )
    orders = materialize(
        shipment_nodes.groupBy("order_id").agg(
            F.min("node").alias("first_load"),
            (F.max("node") > F.min("node")).alias("is_split"),
            count("*").alias("parcels"),
        )
    )
    edges = lookup(shipment_nodes, orders.filter("is_split"), "order_id").select(
        "node", "first_load"
    )
    components = connected_components(edges)

    def with_component(df: DataFrame) -> DataFrame:
        joined_df = lookup(df, components, "node", "left")
        return joined_df.withColumn("component", coalesce("component", "node"))

    groups = (
        with_component(orders.withColumnRenamed("first_load", "node"))
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            F.sum("parcels").alias("group_shipments"),
            count("*").alias("group_orders"),
        )
    )
    grouped_shipments = lookup(with_component(shipment_nodes), groups, "component")
    return grouped_shipments.select(
        "shipment_id", "group_id", "group_shipments", "group_orders"
    )
