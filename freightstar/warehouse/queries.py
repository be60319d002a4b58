"""Standalone queries that build each dimension and fact from the raw tables in a data folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freightstar.cleaning.tables import clean_tables_from_folder
from freightstar.functions.dates import date_key
from freightstar.operators.combine import union_with_source
from freightstar.operators.joins import lookup
from freightstar.operators.ordering import add_surrogate_keys
from freightstar.operators.screening import Screening
from freightstar.schemas import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_WAREHOUSE,
    QUARANTINE_TABLES,
)
from freightstar.session import run_concurrently
from freightstar.settings import get_session_rules
from freightstar.sources.raw import read_raw_tables, read_raw
from freightstar.sources.scratch import create_scratch_folder
from freightstar.sources.versioned import SnapshotTable
from freightstar.warehouse import facts
from freightstar.warehouse.admission import (
    build_stock_count_checks,
    validate_orders,
    validate_raw_shipments,
)
from freightstar.warehouse.dimensions import build_dimension
from freightstar.warehouse.stock import POSITION_KEY
from freightstar.warehouse.supply_chain import SupplyChain, admitted_shipments


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's first record, deriving region from country."""
    return build_dimension(DIM_CUSTOMER, SupplyChain.open(spark, data_dir).customers)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return build_dimension(DIM_PRODUCT, SupplyChain.open(spark, data_dir).products)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension from suppliers with a product, imputing missing lead times."""
    suppliers = SupplyChain.open(spark, data_dir).suppliers
    return build_dimension(DIM_SUPPLIER, suppliers).select(DIM_SUPPLIER.schema.names)


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse dimension."""
    return build_dimension(DIM_WAREHOUSE, SupplyChain.open(spark, data_dir).warehouses)


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier dimension from the distinct raw carrier names on shipments, including null."""
    shipments = read_raw(spark, data_dir, "shipments")
    return build_dimension(
        DIM_CARRIER, shipments.withColumnRenamed("carrier", "carrier_name")
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact: one row per valid order, with customer and product keys."""
    customers, products = _run_queries_concurrently(
        spark, data_dir, dim_customer, dim_product
    )
    orders = read_raw(spark, data_dir, "orders").distinct()
    validation = validate_orders(orders, customers, products, get_session_rules(spark))
    fact_df = facts.build_order_facts(validation.accepted())
    key_columns = ("order_id", "order_date_key", "customer_key", "product_key")
    value_columns = ("customer_id", "product_id", "quantity", "unit_price", "revenue")
    return add_surrogate_keys(fact_df.select(*key_columns, *value_columns), "order_key")


def fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment fact: one row per valid shipment, with order, warehouse and carrier keys."""
    orders, warehouses, carriers = _run_queries_concurrently(
        spark, data_dir, _build_order_lookup, dim_warehouse, dim_carrier
    )
    shipments = read_raw(spark, data_dir, "shipments")
    shipments = admitted_shipments(
        shipments, orders, warehouses, get_session_rules(spark)
    )
    fact_df = facts.build_shipment_facts(shipments, carriers)
    key_columns = (
        "order_key",
        "ship_date_key",
        "delivery_date_key",
        "warehouse_key",
        "carrier_key",
    )
    value_columns = (
        "order_id",
        "warehouse_id",
        "carrier_name",
        "delivery_days",
        "on_time_flag",
    )
    return add_surrogate_keys(
        fact_df.select("shipment_id", *key_columns, *value_columns), "shipment_key"
    )


def fact_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock fact: the latest count per warehouse, product and count date."""
    return (
        SupplyChain.open(spark, data_dir)
        .snapshots()
        .select(
            *POSITION_KEY,
            date_key("count_date").alias("date_key"),
            "stock_quantity",
            "reorder_level",
        )
    )


def quarantine_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the orders and shipments a load would reject, and return their ids and reasons."""
    raw_tables = read_raw_tables(spark, data_dir)
    rules = get_session_rules(spark)
    chain = SupplyChain.from_raw(raw_tables, rules)
    folder = create_scratch_folder(spark, "quarantine")
    orders = validate_orders(
        raw_tables["orders"].distinct(), chain.customers, chain.products, rules
    )
    order_statuses = (
        orders.judged()
        .withColumn("order_loaded", col("reason").isNull())
        .drop("reason")
    )
    shipments = validate_raw_shipments(
        raw_tables["shipments"].distinct(), order_statuses, chain.warehouses, rules
    )

    def write_quarantine(
        name: str, rejected_df: DataFrame, id_column: str
    ) -> DataFrame:
        table = SnapshotTable(spark, f"{folder}/{name}", QUARANTINE_TABLES[name].schema)
        table.replace(rejected_df)
        return table.read().select(col(id_column).alias("record_id"), "reason")

    rejected_orders, rejected_shipments = run_concurrently(
        spark,
        [
            partial(write_quarantine, "orders", orders.rejected(), "order_id"),
            partial(write_quarantine, "shipments", shipments.rejected(), "shipment_id"),
        ],
    )
    return union_with_source(
        {"fact_orders": rejected_orders, "fact_shipments": rejected_shipments}
    )


def _build_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact's keys and the columns needed to repair shipments."""
    orders = SupplyChain.open(spark, data_dir).orders.select(
        "order_id", "order_date", "region"
    )
    return add_surrogate_keys(orders, "order_key")


def _run_queries_concurrently(
    spark: SparkSession,
    data_dir: str,
    *queries: Callable[[SparkSession, str], DataFrame],
) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(query, spark, data_dir) for query in queries]
    )
