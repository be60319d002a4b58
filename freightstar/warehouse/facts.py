"""Add the remaining foreign keys to validated rows, which already have their parent keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freightstar.functions.dates import date_key
from freightstar.functions.numbers import clip_lower
from freightstar.operators.dedupe import (
    MAYBE_DUPLICATE_COLUMN,
    flag_possible_duplicates,
    short_hash,
)
from freightstar.operators.joins import fan_out
from freightstar.warehouse.stock import get_closing_counts


def build_order_facts(orders: DataFrame) -> DataFrame:
    """Add the order date key to each order."""
    return orders.withColumn("order_date_key", date_key("order_date"))


def build_shipment_facts(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the carrier, ship date and delivery date keys to each shipment.

    A carrier missing from the dimension leaves ``carrier_key`` null, so the load fails instead of
    silently dropping the shipment.
    """
    return shipments.join(carriers, "carrier_name", "left").withColumns(
        {
            "ship_date_key": date_key("ship_date"),
            "delivery_date_key": date_key("delivery_date"),
        }
    )


def build_inventory_facts(
    counts: DataFrame, suppliers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the date key to stock counts and fan them out to each supplier of the product.

    Each supplier gets the full count, and products with no supplier are dropped. The fact shows
    how much stock depends on a supplier and must not be summed across suppliers.
    ``extra_columns`` lists additional supplier columns to include.
    """
    with_date_key = counts.withColumn("date_key", date_key("inventory_date"))
    supplier_lookup = suppliers.select(
        "product_id", "supplier_key", "supplier_id", *extra_columns
    )
    return fan_out(with_date_key, supplier_lookup, "product_id")


def build_stock_facts(counts: DataFrame) -> DataFrame:
    """Return the latest stock count per ``warehouse_key``, ``product_key`` and day.

    Rows that are unique at this grain need no deduplication, so only possible duplicates are shuffled.
    """
    key_mapping = {"warehouse_id": "warehouse_key", "product_id": "product_key"}
    keyed_counts = counts.withColumns(
        {name: col(key) for name, key in key_mapping.items()}
    )
    with_date_key = keyed_counts.withColumn("date_key", date_key("counted_at"))
    flagged = flag_possible_duplicates(
        with_date_key.withColumn("_cell", short_hash(*key_mapping, "date_key")), "_cell"
    )
    deduplicated = get_closing_counts(
        flagged.filter(col(MAYBE_DUPLICATE_COLUMN)), ["date_key"]
    )
    unique = flagged.filter(~col(MAYBE_DUPLICATE_COLUMN)).withColumn(
        "stock_quantity", clip_lower("stock_level")
    )
    return deduplicated.union(unique.select(deduplicated.columns)).withColumnsRenamed(
        key_mapping
    )
