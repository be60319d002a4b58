"""Standard sales reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightstar.functions.numbers import percent
from freightstar.reports.sales import baskets, estimates, revenue, trends
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.dimensions import build_date_dimension
from freightstar.warehouse.supply_chain import SupplyChain


@sized_to_input
def revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue by customer region and month."""
    return trends.aggregate_monthly(_orders(spark, data_dir), ["region"])


@sized_to_input
def revenue_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with date dimension attributes, including days with no sales."""
    chain = SupplyChain.open(spark, data_dir)
    return trends.aggregate_by_calendar_day(
        chain.orders, build_date_dimension(spark, chain.rules)
    )


@sized_to_input
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue and customer counts over region, segment, category and quarter."""
    return revenue.build_revenue_cube(_orders(spark, data_dir))


@sized_to_input
def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date revenue by product category and day."""
    return trends.to_date(_orders(spark, data_dir), ["category"])


@sized_to_input
def revenue_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly revenue with month-over-month and year-over-year change."""
    return trends.compute_period_change(_orders(spark, data_dir), ["product_id"])


@sized_to_input
def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and product range effects."""
    return trends.build_yearly_revenue_bridge(_orders(spark, data_dir), ["category"])


@sized_to_input
def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who reorder in each later month."""
    return trends.compute_cohort_retention(_orders(spark, data_dir))


@sized_to_input
def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day revenue for each customer and order date."""
    return trends.compute_rolling_revenue(
        _orders(spark, data_dir), ["customer_id"], days=30
    )


@sized_to_input
def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue per region and quarter, with their revenue share."""
    ranked_df = revenue.rank_quarterly_leaders(
        _orders(spark, data_dir), "customer_id", "revenue", count=10, by=["region"]
    )
    return ranked_df.withColumn("share_pct", percent("revenue", "group_total")).drop(
        "group_total"
    )


@sized_to_input
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share to guide inventory control."""
    return revenue.assign_abc_classes(_orders(spark, data_dir), "product_id")


@sized_to_input
def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with list prices by product category and customer segment."""
    return revenue.compute_price_realisation(
        _orders(spark, data_dir), ["category", "segment"]
    )


@sized_to_input
def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs customers often order on the same day, so they can be stocked together."""
    return baskets.find_frequent_pairs(_orders(spark, data_dir))


@sized_to_input
def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category by month, quarter and year."""
    return estimates.active_customers(_orders(spark, data_dir), ["category"])


@sized_to_input
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order revenue by region and category."""
    return estimates.estimate_order_value_quantiles(
        _orders(spark, data_dir), ["region", "category"]
    )


@sized_to_input
def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most often ordered products of each quarter.

    The counts are in fact exact. A frequent-items sketch would save little after each task has
    summed its own rows, and would name fewer than twenty products when demand is flat.
    """
    ranked_df = revenue.rank_quarterly_leaders(
        _orders(spark, data_dir), "product_id", "order_count", count=20
    )
    return ranked_df.toDF(
        "year_quarter", "rank_no", "product_id", "order_estimate", "quarter_orders"
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupplyChain.open(spark, data_dir).orders
