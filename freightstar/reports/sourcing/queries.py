"""Standard supplier reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightstar.reports.sourcing import suppliers
from freightstar.settings import report_date
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.supply_chain import SupplyChain


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supplier lead times by country of origin."""
    return suppliers.summarize_lead_times(
        SupplyChain.open(spark, data_dir).suppliers, ["country"]
    )


@sized_to_input
def supplier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank suppliers by lead time, late shipments and stock at risk."""
    return suppliers.compute_risk_scores(
        SupplyChain.open(spark, data_dir), as_of=report_date(spark)
    )


@sized_to_input
def sourcing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue exposure to products with no supplier, one supplier or one source country."""
    return suppliers.compute_sourcing_exposure(SupplyChain.open(spark, data_dir))
