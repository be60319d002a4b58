"""Executive overview combining sales, inventory and delivery metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freightstar.functions.numbers import percent
from freightstar.operators.combine import union_and_sum, union_tables
from freightstar.reports.logistics.delivery import compute_on_time_rate
from freightstar.reports.stock.turnover import (
    Period,
    compute_average_stock,
    sales,
    with_stock_ratios,
)
from freightstar.sources.scratch import materialize
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.supply_chain import SupplyChain


def overview(
    chain: SupplyChain, group_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Return revenue, turnover, days of inventory and on-time rate by product attributes.

    The metrics cover the period from the first order to the last. An extra row, flagged by
    ``is_total``, holds the grand total; its ratios are computed from totals, not from group ratios.
    """
    delivery_counts = compute_on_time_rate(chain.shipments, group_cols).drop(
        "on_time_pct"
    )
    sales_and_deliveries = materialize(
        union_tables([sales(chain.orders, group_cols), delivery_counts])
    )
    period = Period.covering(sales_and_deliveries)
    avg_stock = compute_average_stock(chain.snapshots(group_cols), period, group_cols)
    subtotals = materialize(
        union_and_sum(
            group_cols, sales_and_deliveries.drop("first_day", "last_day"), avg_stock
        )
    )
    grand_total = union_and_sum([], subtotals.drop(*group_cols)).withColumn(
        "is_total", lit(True)
    )
    combined_df = union_tables(
        [subtotals.withColumn("is_total", lit(False)), grand_total]
    )
    return with_stock_ratios(combined_df, period.days).select(
        "is_total",
        *group_cols,
        "revenue",
        "units_sold",
        "avg_units_held",
        "turnover",
        "days_of_inventory",
        "shipment_count",
        percent("on_time_count", "shipment_count").alias("on_time_pct"),
    )


@sized_to_input
def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview for a data directory by product category, with a grand total."""
    return overview(SupplyChain.open(spark, data_dir))
