"""Queries that read tables from a data directory and inject defects into them."""

from pyspark.sql import DataFrame, SparkSession

from freightstar.sources.raw import read_raw
from freightstar.synthetic.defects import corrupt_customers, corrupt_shipments
from freightstar.warehouse.supply_chain import SupplyChain


def inject_shipment_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct shipments, some with null or inverted dates, to exercise the repair rules."""
    return corrupt_shipments(read_raw(spark, data_dir, "shipments").distinct())


def inject_customer_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add region spelling variants and ten duplicates to clean customers to exercise cleaning."""
    corrupted_df = corrupt_customers(SupplyChain.open(spark, data_dir).customers)
    return corrupted_df.select("customer_id", "copy_no", "segment", "country", "region")
