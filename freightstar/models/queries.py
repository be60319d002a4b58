"""Queries that fit each model to a data folder. Holdout predictions are returned with actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightstar.models import demand, effects, prices, segments, stockouts, transit
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.supply_chain import SupplyChain

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_QUARTER = (date(2024, 10, 1), date(2024, 12, 31))


@sized_to_input
def late_shipment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability, at ship time, that a shipment misses its delivery target."""
    return transit.predict_late_probabilities(
        SupplyChain.open(spark, data_dir).shipments, TRAINING_CUTOFF
    )


@sized_to_input
def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transit times, which can replace the fixed defaults on repaired shipments."""
    chain = SupplyChain.open(spark, data_dir)
    return transit.predicted_days(chain.shipments, TRAINING_CUTOFF, chain.rules)


@sized_to_input
def transit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days each carrier, warehouse and customer adds, controlling for route mix."""
    return effects.estimate_transit_effects(SupplyChain.open(spark, data_dir).shipments)


@sized_to_input
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose price is likely a data entry error."""
    return prices.find_price_outliers(SupplyChain.open(spark, data_dir).orders)


@sized_to_input
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity per product category and customer segment."""
    return prices.elasticity(
        SupplyChain.open(spark, data_dir).orders, ["category", "segment"]
    )


@sized_to_input
def intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's current daily demand using Croston's method."""
    return demand.croston_forecast(
        SupplyChain.open(spark, data_dir).orders, ["product_id"]
    )


@sized_to_input
def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily units one quarter ahead, alongside actual sales."""
    orders = SupplyChain.open(spark, data_dir).orders
    return demand.seasonal_forecast(orders, ["category"], *FORECAST_QUARTER)


def stockout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a warehouse is out of a product at its next stock count."""
    snapshots = SupplyChain.open(spark, data_dir).snapshots()
    return stockouts.predict_stockout_probabilities(snapshots, TRAINING_CUTOFF)


@sized_to_input
def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value (RFM)."""
    return segments.cluster_customers_by_rfm(SupplyChain.open(spark, data_dir).orders)
