"""Standard logistics reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightstar.functions.dates import month_index, month_label
from freightstar.reports.logistics import delivery, fulfilment
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.supply_chain import SupplyChain


@sized_to_input
def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of shipments that met their target, by customer region and month of shipping."""
    group_cols = ["region", month_index("ship_date").alias("year_month")]
    rates = delivery.compute_on_time_rate(_shipments(spark, data_dir), group_cols)
    return rates.withColumn("year_month", month_label("year_month"))


@sized_to_input
def on_time_repair_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much imputed and corrected dates inflate the on-time rate."""
    return delivery.compute_repair_bias(_shipments(spark, data_dir))


@sized_to_input
def logistics_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers and warehouses by volume, late shipments and transit time."""
    return delivery.scorecard(_shipments(spark, data_dir))


@sized_to_input
def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit time and punctuality from each warehouse to each customer country."""
    return delivery.summarize_lanes(_shipments(spark, data_dir))


@sized_to_input
def daily_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments in transit each day, by warehouse and carrier."""
    return delivery.count_in_transit(
        _shipments(spark, data_dir), ["warehouse_id", "carrier_name"]
    )


@sized_to_input
def audit_sample_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 200 shipments per warehouse."""
    return delivery.sample_for_audit(_shipments(spark, data_dir))


@sized_to_input
def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's fulfilment progress from placement to last delivery."""
    chain = SupplyChain.open(spark, data_dir)
    return fulfilment.compute_order_progress(chain.orders, chain.shipments)


@sized_to_input
def order_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of unshipped orders at each month end, by age band."""
    chain = SupplyChain.open(spark, data_dir)
    return fulfilment.compute_backlog(chain.orders, chain.shipments)


@sized_to_input
def linked_consignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shipments by shared orders and loads to scope a recall or damage claim."""
    return fulfilment.group_consignments(_shipments(spark, data_dir))


def _shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupplyChain.open(spark, data_dir).shipments
