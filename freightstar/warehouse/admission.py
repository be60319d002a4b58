"""Validation rules and rejection reasons for fact rows.

Batch loads, streams and reports all apply these validations, so they accept the same rows. Each
validation joins in all columns of the parent tables it is given: attributes for a report,
surrogate keys for a load. Parent tables must have one row per ID.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from freightstar.cleaning.tables import fill_prices, add_delivery_metrics, repair_dates
from freightstar.operators.joins import lookup, lookup_with_copies
from freightstar.operators.screening import Screening
from freightstar.rules import DEFAULT_RULES, Rules


def validate_suppliers(suppliers: DataFrame) -> Screening:
    """Check that each supplier has a non-null ``product_id``."""
    return Screening(suppliers, {"no_product": col("product_id").isNotNull()})


def validate_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> Screening:
    """Check raw or clean orders for a known customer and product, an in-range date and revenue."""
    priced_df = fill_prices(_join_parent(orders, products, "product"))
    return Screening(
        _join_parent(priced_df, customers, "customer"),
        {
            "unknown_customer": _has_parent("customer"),
            "unknown_product": _has_parent("product"),
            "bad_date": rules.in_calendar(col("order_date")),
            "no_revenue": col("revenue").isNotNull(),
        },
    )


def validate_staged_shipments(
    shipments: DataFrame,
    orders: DataFrame,
    warehouses: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> Screening:
    """Check shipments for a loaded order, a known warehouse, a carrier and in-range dates.

    ``orders.order_loaded`` indicates whether each order passed validation. Rejected orders may be
    omitted, in which case their shipments fail as ``unknown_order`` instead of ``rejected_order``.
    """
    ship_date = col("ship_date")
    delivery_date = col("delivery_date")
    return Screening(
        _join_warehouse(_join_parent(shipments, orders, "order"), warehouses),
        {
            "unknown_order": _has_parent("order"),
            "rejected_order": col("order_loaded"),
            "unknown_warehouse": _has_parent("warehouse"),
            "no_carrier": col("carrier_name").isNotNull(),
            "bad_date": rules.in_calendar(ship_date) & rules.in_calendar(delivery_date),
        },
    )


def validate_raw_shipments(
    shipments: DataFrame,
    orders: DataFrame,
    warehouses: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> Screening:
    """Clean and validate shipments with one join to orders, which must include date and region."""
    renamed_df = shipments.withColumnRenamed("carrier", "carrier_name")
    validation = validate_staged_shipments(renamed_df, orders, warehouses, rules)
    return Screening(
        add_delivery_metrics(repair_dates(validation.rows, rules), rules),
        validation.requirements,
    )


def screen_counts(
    stock_counts: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> Screening:
    """Check staged counts for a known product and warehouse, a quantity and an in-range date."""
    position_validation = validate_stock_positions(
        stock_counts, products, warehouses, lookup_with_copies
    )
    return position_validation.also(**build_stock_count_checks(rules))


def validate_stock_positions(
    df: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    join_fn: Callable = lookup,
) -> Screening:
    """Check for a known product and warehouse. The default join suits deduplicated rows."""
    return Screening(
        _join_warehouse(_join_parent(df, products, "product", join_fn), warehouses),
        {
            "unknown_product": _has_parent("product"),
            "unknown_warehouse": _has_parent("warehouse"),
        },
    )


def build_stock_count_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the stock count checks that need no join to a parent table."""
    return {
        "no_stock_level": col("stock_quantity").isNotNull(),
        "bad_date": rules.in_calendar(col("inventory_date")),
    }


def _join_parent(
    df: DataFrame, parent_df: DataFrame, parent_name: str, join_fn: Callable = lookup
) -> DataFrame:
    return join_fn(
        df,
        parent_df.withColumn(f"_known_{parent_name}", lit(True)),
        f"{parent_name}_id",
        "left",
    )


def _join_warehouse(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    return _join_parent(
        df, warehouses.withColumnRenamed("region", "warehouse_region"), "warehouse"
    )


def _has_parent(parent_name: str) -> Column:
    return col(f"_known_{parent_name}").isNotNull()
