"""Cleaning rules for each raw table.

Cleaning is idempotent. It repairs values and drops no rows except duplicate customers. Rows are
validated for loading later, in ``freightstar.warehouse.admission``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit, struct, when

from freightstar.functions.numbers import (
    clip_lower,
    line_amount,
    whole_number,
    null_if_outside_int_range,
)
from freightstar.functions.text import standard_region
from freightstar.operators.combine import union_tables
from freightstar.operators.dedupe import first_per_key
from freightstar.operators.joins import lookup, lookup_with_copies
from freightstar.operators.quantiles import exact_median
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import CLEAN_SCHEMAS, STAGING_TABLES
from freightstar.settings import get_session_rules
from freightstar.sources.raw import read_raw_tables
from freightstar.sources.tables import LazyTables, Tables


def clean_tables_from_folder(spark: SparkSession, data_dir: str) -> Tables:
    """Read the raw tables in ``data_dir`` and clean them using the session's rules."""
    return clean_tables(read_raw_tables(spark, data_dir), get_session_rules(spark))


def clean_tables(raw_tables: Tables, rules: Rules = DEFAULT_RULES) -> Tables:
    """Return all seven clean tables by name. Products and warehouses pass through unchanged."""
    tables = clean_tables_with_provenance(raw_tables, rules)
    return LazyTables(
        CLEAN_SCHEMAS, lambda name: tables[name].select(CLEAN_SCHEMAS[name].names)
    )


def clean_tables_with_provenance(
    raw_tables: Tables, rules: Rules = DEFAULT_RULES
) -> Tables:
    """Return the clean tables, each with its staging table's provenance columns appended."""

    def build_table(name: str) -> DataFrame:
        df = raw_tables[name]
        match name:
            case "customers":
                df = clean_customers(df, rules)
            case "suppliers":
                df = fill_lead_times(df)
            case "orders":
                df = fill_prices(with_list_price(df, raw_tables["products"]))
            case "shipments":
                df = _join_order_attributes(
                    df, raw_tables["orders"], tables["customers"]
                )
                df = df.withColumn("given_dates", struct("ship_date", "delivery_date"))
                df = add_delivery_metrics(repair_dates(df, rules), rules)
            case "inventory":
                provenance = {
                    "counted_at": col("inventory_date"),
                    "given_level": col("stock_level"),
                }
                df = clean_inventory(df.withColumns(provenance))
        return df.select(
            *CLEAN_SCHEMAS[name].names, *STAGING_TABLES[name].provenance.names
        )

    tables = LazyTables(CLEAN_SCHEMAS, build_table)
    return tables


def clean_customers(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate customers, keeping the first record, and derive the region from the country.

    Raw regions conflict with the country too often to be reliable; see ``compare_regions``.
    """
    deduplicated = first_per_key(customers, "customer_id", "line_no")
    return deduplicated.drop("line_no").withColumn(
        "region", rules.region_of(col("country"))
    )


def compare_regions(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standardize each row's raw region and flag whether the country's region overrides it."""
    return customers.select(
        "line_no",
        "customer_id",
        standard_region("region").alias("region_label"),
        rules.region_of(col("country")).alias("country_region"),
    ).withColumn("overridden", ~col("region_label").eqNullSafe(col("country_region")))


def clean_suppliers(suppliers: DataFrame, strict: bool = False) -> DataFrame:
    """Return suppliers with lead times in whole days. With ``strict``, fractions fail the job."""
    return fill_lead_times(suppliers, strict).select(*CLEAN_SCHEMAS["suppliers"].names)


def fill_lead_times(suppliers: DataFrame, strict: bool = False) -> DataFrame:
    """Impute null or invalid lead times with the median valid value; set ``lead_time_missing``."""
    valid_days = null_if_outside_int_range("lead_time_days")
    imputed = coalesce(valid_days, lit(exact_median(suppliers, valid_days)))
    return suppliers.withColumns(
        {
            "lead_time_days": whole_number(imputed, strict),
            "lead_time_missing": valid_days.isNull(),
        }
    )


def clean_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fill missing order prices with the list price and compute revenue."""
    return fill_prices(with_list_price(orders, products)).select(
        *CLEAN_SCHEMAS["orders"].names
    )


def with_list_price(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``base_price`` to orders with a null price. Most orders have one and skip the join."""
    is_unpriced = col("unit_price").isNull()
    price_list = products.select("product_id", "base_price").distinct()
    enriched = lookup_with_copies(
        orders.filter(is_unpriced), price_list, "product_id", "left"
    )
    return union_tables([orders.filter(~is_unpriced), enriched])


def fill_prices(orders: DataFrame) -> DataFrame:
    """Fill ``unit_price`` from ``base_price``, flag it in ``price_filled`` and add ``revenue``."""
    is_filled = col("unit_price").isNull() & col("base_price").isNotNull()
    if "price_filled" in orders.columns:
        is_filled |= col("price_filled")
    return orders.withColumns(
        {"unit_price": coalesce("unit_price", "base_price"), "price_filled": is_filled}
    ).withColumn("revenue", line_amount("quantity", "unit_price"))


def clean_shipments(
    shipments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Repair shipment dates and add the cleaned customer's region and an on-time flag.

    Input columns outside the raw schema are preserved and placed last.
    """
    enriched = _join_order_attributes(shipments, orders, customers)
    schema_cols = CLEAN_SCHEMAS["shipments"].names
    extra_cols = (name for name in shipments.columns if name not in schema_cols)
    return add_delivery_metrics(repair_dates(enriched, rules), rules).select(
        *schema_cols, *extra_cols
    )


def get_order_attributes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order date, customer and customer region used to enrich shipments."""
    distinct_orders = orders.select("order_id", "order_date", "customer_id").distinct()
    return lookup(
        distinct_orders,
        customers.select("customer_id", "region"),
        "customer_id",
        "left",
    )


def repair_dates(shipments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute missing shipment dates and fix inverted ones. Requires an ``order_date`` column.

    Repairs are applied in sequence, so an imputed ship date can move the delivery date later.
    ``ship_date_filled``, ``delivery_date_filled`` and ``dates_reordered`` record which repairs
    changed a row.
    """
    ship = col("ship_date")
    delivery = col("delivery_date")
    repairs = (
        (
            "ship_date_filled",
            "ship_date",
            ship.isNull(),
            "order_date",
            rules.days_to_ship,
        ),
        (
            "delivery_date_filled",
            "delivery_date",
            delivery.isNull(),
            ship,
            rules.days_to_deliver,
        ),
        (
            "dates_reordered",
            "delivery_date",
            delivery < ship,
            ship,
            rules.days_if_inverted,
        ),
    )
    for flag, column, needs_repair, base_date, offset_days in repairs:
        imputed_date = when(needs_repair, date_add(base_date, offset_days))
        shipments = shipments.withColumns(
            {column: coalesce(imputed_date, column), flag: imputed_date.isNotNull()}
        )
    return shipments


def date_source() -> Column:
    """Return the provenance of the dates in a row produced by ``repair_dates``.

    The value is the first that applies of ``delivery_filled``, ``reordered``, ``ship_filled`` and
    ``observed``. Only observed dates reflect the actual delivery time.
    """
    return (
        when(col("delivery_date_filled"), "delivery_filled")
        .when(col("dates_reordered"), "reordered")
        .when(col("ship_date_filled"), "ship_filled")
        .otherwise("observed")
    )


def add_delivery_metrics(
    shipments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``delivery_days`` and an ``on_time_flag`` based on the delivery target for ``region``."""
    days = datediff("delivery_date", "ship_date")
    return shipments.withColumns(
        {"delivery_days": days, "on_time_flag": rules.on_time_flag(days, col("region"))}
    )


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Clip negative stock levels to 0."""
    return inventory.withColumn("stock_level", clip_lower("stock_level"))


def _join_order_attributes(
    shipments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    return lookup_with_copies(
        shipments, get_order_attributes(orders, customers), "order_id", "left"
    )
