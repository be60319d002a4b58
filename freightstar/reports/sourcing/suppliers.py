"""Supplier metrics. Facts are aggregated per product before the supplier join to avoid fan-out."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from freightstar.functions.numbers import zero_if_null, safe_divide
from freightstar.operators.combine import union_and_sum
from freightstar.operators.joins import lookup
from freightstar.operators.ordering import add_running_totals
from freightstar.operators.quantiles import with_quantile
from freightstar.operators.time_series import get_min_max
from freightstar.reports.logistics.delivery import compute_on_time_rate
from freightstar.reports.sales.revenue import aggregate_revenue
from freightstar.reports.stock.levels import summarize_stock_risk
from freightstar.rules import REPORT_DATE
from freightstar.sources.scratch import materialize
from freightstar.warehouse.supply_chain import SupplyChain

# Maximum points, out of 100, that each component contributes to the risk score.
RISK_WEIGHTS = {"lead_score": 50, "late_share": 30, "at_risk_share": 20}


def summarize_lead_times(suppliers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's supplier count, missing lead time count and cleaned lead time stats."""
    days = col("lead_time_days")
    count = col("suppliers")
    histogram = suppliers.groupBy(*by, days).agg(
        F.count("*").alias("suppliers"), count_if("lead_time_missing").alias("missing")
    )
    return (
        with_quantile(histogram, by, "lead_time_days", "suppliers", 0.5, "median_days")
        .groupBy(*by)
        .agg(
            F.sum(count).alias("supplier_count"),
            F.sum("missing").alias("missing_count"),
            F.min(days).alias("min_days"),
            safe_divide(F.sum(days * count), F.sum(count)).alias("mean_days"),
            F.max("median_days").alias("median_days"),
            F.max(days).alias("max_days"),
        )
    )


def compute_risk_scores(
    chain: SupplyChain,
    weights: Mapping[str, float] = RISK_WEIGHTS,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Score and rank suppliers, highest risk first.

    The three components range from 0 to 1 and default to 0 when undefined: the min-max scaled lead
    time; the share of the product's shipments that were late; and the share of its stock positions
    that are at or below their reorder level.
    """
    by = ["product_id"]
    product_metrics = union_and_sum(
        by,
        compute_on_time_rate(chain.shipments, by),
        summarize_stock_risk(chain, by, as_of),
    )
    min_days, max_days = get_min_max(
        chain.suppliers, col("lead_time_days").cast("double")
    )
    components = {
        "lead_score": safe_divide(
            col("lead_time_days") - min_days, lit(max_days) - min_days
        ),
        "late_share": safe_divide(
            col("shipment_count") - col("on_time_count"), "shipment_count"
        ),
        "at_risk_share": safe_divide("at_risk_count", "position_count"),
    }
    scored = materialize(
        lookup(chain.suppliers, product_metrics, by, "left")
        .select(
            "supplier_id",
            *by,
            *(zero_if_null(expr).alias(name) for name, expr in components.items())
        )
        .withColumn(
            "risk_score", sum(col(name) * weight for name, weight in weights.items())
        )
    )
    scores = scored.select("risk_score").distinct()
    ranks = add_running_totals(scores, [desc("risk_score")], risk_rank=lit(1))
    return scored.join(ranks, "risk_score").select(*scored.columns, "risk_rank")


def compute_sourcing_exposure(chain: SupplyChain) -> DataFrame:
    """Aggregate products and revenue by sourcing: none, one supplier, one country or diverse."""
    origin = struct("country")
    supplier_stats = chain.suppliers.groupBy("product_id").agg(
        F.count("*").alias("suppliers"),
        (F.min(origin) == F.max(origin)).alias("one_country"),
        F.min("country").alias("country"),
    )
    sourcing = (
        when(col("suppliers").isNull(), "none")
        .when(col("suppliers") == 1, "single_supplier")
        .when(col("one_country"), "single_country")
        .otherwise("diverse")
    )
    country = when(col("one_country"), col("country"))
    return (
        chain.products.join(supplier_stats, "product_id", "left")
        .join(aggregate_revenue(chain.orders, ["product_id"]), "product_id", "left")
        .groupBy(sourcing.alias("sourcing"), country.alias("country"))
        .agg(
            F.count("*").alias("product_count"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
