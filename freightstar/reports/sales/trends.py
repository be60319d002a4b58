"""Revenue trends. Orders are pre-aggregated by day or month to keep window partitions small."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from freightstar.functions.dates import month_index, month_label
from freightstar.functions.numbers import money_sum, zero_if_null, percent, safe_divide
from freightstar.operators.combine import union_and_sum
from freightstar.operators.time_series import (
    get_min_max,
    with_period_to_date_totals,
    with_rolling_totals,
    with_period_lags,
)
from freightstar.reports.sales.revenue import aggregate_revenue
from freightstar.schemas import MONEY_TOTAL
from freightstar.sources.scratch import materialize


def aggregate_monthly(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return order count, units and revenue per group and ``year_month``."""
    totals = aggregate_revenue(
        orders, [*by, month_index("order_date").alias("year_month")]
    )
    return totals.withColumn("year_month", month_label("year_month"))


def aggregate_by_calendar_day(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add order count, units and revenue to every calendar day, using 0 for days without orders."""
    daily = aggregate_revenue(orders, [col("order_date").alias("full_date")])
    totals = (zero_if_null(name).alias(name) for name in daily.columns[1:])
    return calendar.join(daily, "full_date", "left").select(*calendar.columns, *totals)


def to_date(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return daily and month-, quarter- and year-to-date revenue per group and day with orders."""
    periods = {"mtd_revenue": "month", "qtd_revenue": "quarter", "ytd_revenue": "year"}
    daily = _aggregate_daily(orders, by).drop("order_count")
    return with_period_to_date_totals(daily, by, "order_date", "day_revenue", periods)


def compute_rolling_revenue(
    orders: DataFrame, by: Sequence[str], days: int = 30
) -> DataFrame:
    """Return daily revenue and trailing ``days``-day totals per group and day with orders."""
    totals = {f"revenue_{days}d": "day_revenue", f"orders_{days}d": "order_count"}
    return (
        with_rolling_totals(
            _aggregate_daily(orders, by), by, "order_date", days, totals
        )
        .withColumn(f"daily_mean_{days}d", safe_divide(f"revenue_{days}d", lit(days)))
        .drop("order_count")
    )


def compute_period_change(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return revenue per group for every month, with month-over-month and year-over-year change."""
    totals = aggregate_revenue(
        orders, [*by, month_index("order_date").alias("year_month")]
    )
    totals = materialize(totals.select(*by, "year_month", "revenue"))
    lags = {"prev_month_revenue": 1, "prev_year_revenue": 12}
    prev_month_revenue, prev_year_revenue = map(col, lags)
    return with_period_lags(totals, by, "year_month", "revenue", lags).withColumns(
        {
            "year_month": month_label("year_month"),
            "mom_pct": percent(col("revenue") - prev_month_revenue, prev_month_revenue),
            "yoy_pct": percent(col("revenue") - prev_year_revenue, prev_year_revenue),
        }
    )


def build_yearly_revenue_bridge(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Decompose each group's year-over-year revenue change into volume, price and range effects.

    For a product that sold units in both years, ``volume_effect`` is the change in units at the
    prior year's mean price, and ``price_effect`` is the remainder. The change for any other
    product, such as a new or discontinued one, is ``range_effect``. The effects sum to the total
    change, to the cent.
    """
    product_keys = list(dict.fromkeys([*by, "product_id"]))
    yearly = materialize(
        aggregate_revenue(orders, [*product_keys, F.year("order_date").alias("year")])
    )
    first_year, last_year = get_min_max(yearly, "year")
    year = col("year")
    units = col("units")
    revenue = col("revenue")
    prev_year_totals = yearly.select(
        *product_keys,
        (year + 1).alias("year"),
        units.alias("old_units"),
        revenue.alias("old_revenue"),
    )
    prev_units = col("old_units")
    prev_revenue = col("old_revenue")
    is_comparable = (units > 0) & (prev_units > 0)
    numerator = (units - prev_units) * prev_revenue
    truncated = numerator - numerator % (prev_units * Decimal("0.01"))
    effects = {
        "volume_effect": col("volume"),
        "price_effect": revenue - prev_revenue - col("volume"),
        "range_effect": when(~is_comparable, revenue - prev_revenue),
    }
    return (
        union_and_sum([*product_keys, "year"], yearly, prev_year_totals)
        .filter((year > first_year) & (year <= last_year))
        .withColumn(
            "volume", when(is_comparable, (truncated / prev_units).cast(MONEY_TOTAL))
        )
        .groupBy(*by, "year")
        .agg(
            F.sum(prev_revenue).alias("prev_year_revenue"),
            *(
                zero_if_null(money_sum(effect)).alias(name)
                for name, effect in effects.items()
            ),
            F.sum(revenue).alias("revenue"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    month = month_index("order_date").alias("month")
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        aggregate_revenue(orders, ["customer_id", month])
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            month_label("cohort").alias("first_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "active_customers",
            percent("active_customers", cohort_size).alias("retention_pct"),
            "revenue",
        )
    )


def _aggregate_daily(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = aggregate_revenue(orders, [*by, "order_date"])
    return totals.drop("units").withColumnRenamed("revenue", "day_revenue")
