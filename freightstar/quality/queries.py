"""Data quality checks and audits that run on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightstar.cleaning.tables import clean_tables_from_folder
from freightstar.operators.combine import union_with_source
from freightstar.quality import audits, profile
from freightstar.schemas import RAW_SCHEMAS
from freightstar.settings import get_session_rules
from freightstar.sources.raw import read_raw_tables, read_untyped
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.supply_chain import SupplyChain


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, missing value and approximate distinct counts for every raw column."""
    raw = read_raw_tables(spark, data_dir)
    return union_with_source(
        {f"raw_{name}": profile.profile_columns(df) for name, df in raw.items()}
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and duplicate row counts after cleaning, without writing output."""
    return profile.build_quality_report(clean_tables_from_folder(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows changed by each cleaning rule."""
    return audits.count_repairs_by_rule(
        read_raw_tables(spark, data_dir), get_session_rules(spark)
    )


def stock_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stock per product that the supplier-grain inventory fact drops or duplicates."""
    raw = read_raw_tables(spark, data_dir)
    stock_counts = SupplyChain.from_raw(raw, get_session_rules(spark)).counts
    return audits.audit_stock_fanout(stock_counts, raw["suppliers"])


def stock_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse-product pairs that have no stock count, with their shipment counts."""
    return audits.find_uncounted_positions(read_raw_tables(spark, data_dir))
