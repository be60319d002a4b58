"""Denormalized views over a stored star schema, so reports reflect its latest loads."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error

from freightstar.functions.dates import day_of_key
from freightstar.operators.combine import union_tables
from freightstar.operators.joins import lookup
from freightstar.schemas import (
    CUSTOMER_MESSAGES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_WAREHOUSE,
    FACT_ORDERS,
    FACT_SHIPMENTS,
    FACT_STOCK,
    TIMESTAMP_NTZ,
    QUARANTINE_TABLES,
    STAGING_TABLES,
    Table,
)
from freightstar.sources.tables import LazyTables, Tables
from freightstar.warehouse.database import MONTH_COLUMN, Warehouse
from freightstar.warehouse.stock import POSITION_KEY

_ENTITY_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SUPPLIER, DIM_WAREHOUSE)
_TABLES_BY_VIEW = {
    table.source: table
    for table in (*_ENTITY_DIMENSIONS, FACT_ORDERS, FACT_SHIPMENTS, FACT_STOCK)
}


def read_star_views(
    warehouse: Warehouse, excluded_dimensions: Collection[Table] = ()
) -> Tables:
    """Read the ``SupplyChain`` views from a warehouse.

    ``excluded_dimensions`` lists dimensions whose columns are not needed. Keys are validated on
    write, so skipping those joins does not affect which rows are returned, but Spark cannot infer that.
    """
    custom_readers = {
        "dispatches": _read_dispatches,
        "customer_updates": _read_customer_updates,
    }

    def read_view(name: str) -> DataFrame:
        if name in custom_readers:
            return custom_readers[name](warehouse)
        df = _denormalize(warehouse, _TABLES_BY_VIEW[name], excluded_dimensions)
        if name == "inventory":
            return df.withColumnRenamed("date", "count_date")
        return df.drop(_TABLES_BY_VIEW[name].primary_key)

    return LazyTables([*_TABLES_BY_VIEW, *custom_readers], read_view)


def _denormalize(
    warehouse: Warehouse, table: Table, excluded_dimensions: Collection[Table] = ()
) -> DataFrame:
    """Read a table, recursively replacing each foreign key with the parent table's columns."""
    df = warehouse.read(table, traced=True).drop(MONTH_COLUMN)
    for name in table.provenance.names:
        # Evaluated lazily, so only reports that use the column can raise this error.
        error_message = (
            f"{table.name} was staged from clean files, which do not tell {name}"
        )
        df = df.withColumn(name, coalesce(name, raise_error(error_message)))
    for key in table.foreign_keys:
        if key.parent is DIM_DATE:
            df = df.withColumn(key.column.removesuffix("_key"), day_of_key(key.column))
            continue
        if key.parent in excluded_dimensions:
            continue
        parent_df = _denormalize(warehouse, key.parent, excluded_dimensions)
        if key.parent is DIM_WAREHOUSE:
            parent_df = parent_df.withColumnRenamed("region", "warehouse_region")
        df = lookup(df, parent_df, key.column)
    return df.drop(*(key.column for key in table.foreign_keys))


def _read_dispatches(warehouse: Warehouse) -> DataFrame:
    orders = union_tables(
        [
            _denormalize(warehouse, FACT_ORDERS),
            warehouse.read(QUARANTINE_TABLES["orders"]),
        ]
    )
    quarantined = warehouse.read(QUARANTINE_TABLES["shipments"])
    quarantined_with_product = lookup(
        quarantined, orders.select("order_id", "product_id"), "order_id"
    )
    loaded_shipments = _denormalize(warehouse, FACT_SHIPMENTS)
    return union_tables([loaded_shipments, quarantined_with_product]).select(
        *POSITION_KEY, "ship_date"
    )


def _read_customer_updates(warehouse: Warehouse) -> DataFrame:
    """Return all customer update messages, plus an initial record for each staged customer.

    Initial records come from staging because a merge may overwrite the dimension's values.
    """
    min_timestamp = lit(datetime.min.isoformat()).cast(TIMESTAMP_NTZ)
    initial_records = warehouse.read(STAGING_TABLES["customers"]).withColumn(
        "updated_at", min_timestamp
    )
    return union_tables([warehouse.read_or_empty(CUSTOMER_MESSAGES), initial_records])
