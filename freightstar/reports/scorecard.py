"""Per-product sales, delivery, stock and supplier metrics, with counts of imputed values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from freightstar.functions.numbers import money_sum
from freightstar.operators.combine import union_and_sum
from freightstar.schemas import DIM_CARRIER, DIM_CUSTOMER, PRODUCT_SCORECARD
from freightstar.sources.sizing import bounded_tasks, get_input_file_bytes
from freightstar.warehouse.database import Warehouse
from freightstar.warehouse.supply_chain import SupplyChain


def product_scorecard(chain: SupplyChain, as_of: date) -> DataFrame:
    """Return one row of metrics per product, using data up to and including ``as_of``."""
    stock = col("stock_quantity")
    row_count = count("*")
    orders = chain.orders.filter(col("order_date") <= lit(as_of))
    shipments = chain.shipments.filter(col("ship_date") <= lit(as_of))
    metrics = union_and_sum(
        ["product_id"],
        chain.products.select("product_id", lit(1).alias("known")),
        orders.groupBy("product_id").agg(
            row_count.alias("order_count"),
            money_sum("revenue").alias("revenue"),
            count_if("price_filled").alias("filled_price_count"),
        ),
        shipments.groupBy("product_id").agg(
            row_count.alias("shipment_count"),
            F.sum("on_time_flag").alias("on_time_count"),
            count_if(col("date_source") != "observed").alias("repaired_count"),
        ),
        chain.positions(as_of)
        .groupBy("product_id")
        .agg(
            F.sum(stock).alias("stock_units"),
            count_if(stock <= col("reorder_level")).alias("at_risk_count"),
        ),
        chain.suppliers.groupBy("product_id").agg(
            row_count.alias("supplier_count"),
            count_if("lead_time_missing").alias("filled_lead_count"),
        ),
    )
    return metrics.filter("known = 1").drop("known")


def publish_scorecard(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build the scorecard from the star schema only, store it in the warehouse and read it back."""
    chain = SupplyChain.from_star(warehouse, without=(DIM_CUSTOMER, DIM_CARRIER))
    scorecard = product_scorecard(chain, as_of)
    with bounded_tasks(warehouse.spark, get_input_file_bytes(scorecard)):
        warehouse.store(
            PRODUCT_SCORECARD, scorecard.withColumn("report_date", lit(as_of))
        )
    return warehouse.read(PRODUCT_SCORECARD).drop("report_date")
