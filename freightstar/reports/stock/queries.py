"""Standard stock reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightstar.operators.combine import union_and_sum
from freightstar.reports.stock import backtest, levels, planning
from freightstar.reports.stock.turnover import compute_quarterly_turnover, turnover
from freightstar.settings import report_date
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.supply_chain import SupplyChain


@sized_to_input
def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's inventory turnover over the full order history."""
    return turnover(SupplyChain.open(spark, data_dir), ["product_id"]).drop(
        "days_of_inventory"
    )


@sized_to_input
def days_of_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days of sales covered by average stock, per category and quarter."""
    return compute_quarterly_turnover(
        SupplyChain.open(spark, data_dir), ["category"]
    ).drop("turnover")


def stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stockouts and positions at or below their reorder level for every warehouse."""
    chain = SupplyChain.open(spark, data_dir)
    by = ["warehouse_id"]
    risk_summary = levels.summarize_stock_risk(chain, by, report_date(spark))
    return union_and_sum(by, chain.warehouses.select(*by), risk_summary)


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end units on hand and their list value, per warehouse and category."""
    return levels.compute_month_end_value(
        SupplyChain.open(spark, data_dir), ["warehouse_id", "category"]
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods per warehouse and product, with the days taken to restock."""
    return levels.find_stockout_periods(SupplyChain.open(spark, data_dir))


@sized_to_input
def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock that has not shipped from its warehouse for 180 days, with its list value."""
    return levels.find_idle_stock(SupplyChain.open(spark, data_dir), report_date(spark))


@sized_to_input
def stock_at_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment with the last known stock of its product in its warehouse."""
    return levels.get_stock_at_shipment(SupplyChain.open(spark, data_dir))


@sized_to_input
def replenishment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products projected to be below their reorder level before a supplier could deliver."""
    return planning.plan_purchases(
        SupplyChain.open(spark, data_dir), report_date(spark)
    )


@sized_to_input
def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's safety stock and reorder point."""
    chain = SupplyChain.open(spark, data_dir)
    return planning.compute_safety_stock(chain.orders, chain.suppliers)


def stock_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to warehouses below their reorder level."""
    return planning.plan_transfers(
        SupplyChain.open(spark, data_dir), report_date(spark)
    )


@sized_to_input
def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive stock counts against units shipped to infer receipts and losses."""
    return levels.reconcile_snapshots(SupplyChain.open(spark, data_dir))


@sized_to_input
def backlog_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock on hand to unshipped orders and estimate when each could be filled."""
    return planning.allocate_stock(
        SupplyChain.open(spark, data_dir), report_date(spark)
    )


@sized_to_input
def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest current reorder levels on historical demand, reporting fill rate and mean stock."""
    return backtest.backtest_reorder_policy(
        SupplyChain.open(spark, data_dir), report_date(spark)
    )
