"""Audits of changes made by cleaning and loading, and of gaps in data coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, min_by, when

from freightstar.cleaning.tables import fill_prices, repair_dates, with_list_price
from freightstar.functions.numbers import zero_if_null, null_if_outside_int_range
from freightstar.operators.combine import union_and_sum, union_tables
from freightstar.operators.joins import blocked_cross_join, lookup, lookup_with_copies
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.sources.tables import Tables
from freightstar.warehouse.stock import POSITION_KEY


def count_repairs_by_rule(raw: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the raw rows checked and changed by each cleaning rule."""
    row_count = F.count("*")

    is_restated = ~col("region").eqNullSafe(rules.region_of(col("country")))
    customers = (
        raw["customers"]
        .groupBy("customer_id")
        .agg(row_count.alias("lines"), min_by(is_restated, "line_no").alias("restated"))
    )
    line_count = zero_if_null(F.sum("lines"))

    # With no valid lead times there is no median, so nothing is imputed.
    valid_lead_times = F.count(null_if_outside_int_range("lead_time_days"))
    imputed_lead_times = when(
        valid_lead_times > 0, row_count - valid_lead_times
    ).otherwise(0)

    missing_ship_date = col("ship_date").isNull()
    order_dates = raw["orders"].select("order_id", "order_date").distinct()
    joined_df = lookup_with_copies(
        raw["shipments"].filter(missing_ship_date), order_dates, "order_id", "left"
    )
    shipments = repair_dates(
        union_tables([raw["shipments"].filter(~missing_ship_date), joined_df]), rules
    )

    orders = fill_prices(with_list_price(raw["orders"], raw["products"]))
    is_negative = col("stock_level") < 0
    return union_tables(
        [
            _count_rule_changes(
                customers,
                line_count,
                customer_repeat=line_count - row_count,
                customer_region=count_if("restated"),
            ),
            _count_rule_changes(
                raw["suppliers"], row_count, lead_time=imputed_lead_times
            ),
            _count_rule_changes(orders, row_count, unit_price=count_if("price_filled")),
            _count_rule_changes(
                shipments,
                row_count,
                ship_date=count_if("ship_date_filled"),
                delivery_date=count_if("delivery_date_filled"),
                date_order=count_if("dates_reordered"),
            ),
            _count_rule_changes(
                raw["inventory"], row_count, negative_stock=count_if(is_negative)
            ),
        ]
    )


def audit_stock_fanout(stock_counts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Report per product whether the inventory fact drops, preserves or duplicates stock counts.

    Fact totals equal the source totals times the supplier count, so the fact table is not built.
    """
    product_totals = stock_counts.groupBy("product_id").agg(
        F.count("*").alias("counted_rows"),
        F.sum("stock_quantity").alias("counted_units"),
    )
    supplier_counts = suppliers.groupBy("product_id").agg(
        count_distinct("supplier_id").alias("supplier_count")
    )
    fanout = zero_if_null("supplier_count")
    effect = when(fanout == 0, "lost").when(fanout == 1, "exact").otherwise("repeated")
    return product_totals.join(supplier_counts, "product_id", "left").select(
        "product_id",
        fanout.alias("supplier_count"),
        "counted_rows",
        "counted_units",
        (col("counted_rows") * fanout).alias("fact_rows"),
        (col("counted_units") * fanout).alias("fact_units"),
        effect.alias("effect"),
    )


def find_uncounted_positions(raw: Tables) -> DataFrame:
    """Return the warehouse-product pairs that have no stock count, with their shipment counts."""
    order_products = raw["orders"].select("order_id", "product_id").distinct()
    shipments = (
        raw["shipments"].select("shipment_id", "order_id", "warehouse_id").distinct()
    )
    shipped_products = lookup(shipments, order_products, "order_id")
    activity = union_and_sum(
        POSITION_KEY,
        shipped_products.select(*POSITION_KEY, lit(1).alias("shipment_count")),
        raw["inventory"].select(*POSITION_KEY, lit(1).alias("count_rows")),
    )
    products = raw["products"].select("product_id").distinct()
    all_positions = blocked_cross_join(products, raw["warehouses"], "warehouse_id")
    return (
        all_positions.join(activity, list(POSITION_KEY), "left")
        .filter(zero_if_null("count_rows") == 0)
        .select(*POSITION_KEY, zero_if_null("shipment_count").alias("shipment_count"))
    )


def _count_rule_changes(
    df: DataFrame, checked_count: Column, **changed_counts: Column
) -> DataFrame:
    totals = df.agg(
        checked_count.alias("rows_checked"),
        *(count.alias(rule) for rule, count in changed_counts.items())
    )
    unpivoted_df = totals.unpivot(
        "rows_checked", list(changed_counts), "rule_name", "rows_changed"
    )
    return unpivoted_df.select("rule_name", "rows_checked", "rows_changed")
