"""Inventory turnover and days of inventory.

Metrics are in units because the data has no costs, and are grouped only by product attributes
because orders have no warehouse. Counts are taken at irregular intervals, so each warehouse-product
position is averaged over its own snapshots before summing. A position with no snapshot in the
period carries forward its latest earlier one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from freightstar.functions.dates import quarter_index, quarter_label, quarter_start
from freightstar.functions.numbers import money_sum, safe_divide
from freightstar.operators.combine import union_and_sum
from freightstar.sources.scratch import materialize
from freightstar.warehouse.stock import POSITION_KEY
from freightstar.warehouse.supply_chain import SupplyChain


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Both bounds are ``None`` when derived from an empty DataFrame."""

    first: date | None
    last: date | None

    @classmethod
    def covering(cls, totals: DataFrame) -> "Period":
        """Return the period from the earliest ``first_day`` to the latest ``last_day``."""
        return cls(*totals.agg(F.min("first_day"), F.max("last_day")).first())

    @property
    def days(self) -> Column:
        """The number of days in the period, as a column."""
        return datediff(lit(self.last), lit(self.first)) + 1


def sales(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``revenue``, ``units_sold`` and the first and last order dates per group."""
    return orders.groupBy(*by).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )


def compute_average_stock(
    snapshots: DataFrame, period: Period, by: Sequence[str]
) -> DataFrame:
    """Return ``avg_units_held`` per warehouse and product, with the ``by`` columns to sum it by."""
    count_date = col("count_date")
    units = col("stock_quantity")
    period_mean = avg(when(count_date.between(period.first, period.last), units))
    last_known = max_by(units, when(count_date <= period.last, count_date))
    avg_stock = coalesce(period_mean, last_known, lit(0))
    return (
        snapshots.groupBy(*dict.fromkeys([*POSITION_KEY, *by]))
        .agg(avg_stock.alias("avg_units_held"))
        .select(*by, "avg_units_held")
    )


def with_stock_ratios(totals: DataFrame, days: Column) -> DataFrame:
    """Add ``turnover`` and ``days_of_inventory`` columns for a period of ``days`` days."""
    avg_stock = col("avg_units_held")
    units_sold = col("units_sold")
    return totals.withColumns(
        {
            "turnover": safe_divide(units_sold, avg_stock),
            "days_of_inventory": safe_divide(days * avg_stock, units_sold),
        }
    )


def turnover(
    chain: SupplyChain, by: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Return units sold, average stock and their ratios for a period (default: all order dates)."""
    if period is None:
        sales_totals = materialize(sales(chain.orders, by).drop("revenue"))
        period = Period.covering(sales_totals)
    else:
        sales_totals = sales(
            chain.orders.filter(col("order_date").between(period.first, period.last)),
            by,
        )
    totals = union_and_sum(
        by,
        chain.products.select(*by),
        sales_totals.select(*by, "units_sold"),
        compute_average_stock(
            chain.snapshots(by).filter(col("count_date") <= period.last), period, by
        ),
    )
    return with_stock_ratios(totals, period.days)


def compute_quarterly_turnover(chain: SupplyChain, by: Sequence[str]) -> DataFrame:
    """Return units sold, average stock and their ratios per group for each quarter with orders."""
    quarter = col("year_quarter")
    by_quarter = chain.orders.groupBy(
        *by, quarter_index("order_date").alias("year_quarter")
    )
    quarterly_sales = materialize(by_quarter.agg(F.sum("quantity").alias("units_sold")))
    quarters = lit(quarterly_sales.agg(collect_set(quarter)).first()[0]).cast(
        "array<int>"
    )
    avg_stock = _compute_quarterly_average_stock(
        chain.snapshots(by), by, array_max(quarters)
    )
    totals = union_and_sum(
        [*by, "year_quarter"],
        chain.products.select(*by)
        .distinct()
        .withColumn("year_quarter", explode(quarters)),
        quarterly_sales,
        avg_stock.filter(array_contains(quarters, quarter)),
    )
    days = datediff(quarter_start(quarter + 1), quarter_start(quarter))
    return with_stock_ratios(totals, days).withColumn(
        "year_quarter", quarter_label(quarter)
    )


def _compute_quarterly_average_stock(
    snapshots: DataFrame, by: Sequence[str], last_quarter: Column
) -> DataFrame:
    """Compute average stock by quarter.

    Closing stock is aggregated before it is forward-filled into quarters with no snapshots.
    """
    count_quarter = col("counted")
    units = col("stock_quantity")
    next_count_quarter = lead(count_quarter).over(
        Window.partitionBy(*POSITION_KEY).orderBy(count_quarter)
    )
    avg_stock = when(col("year_quarter") == count_quarter, col("mean")).otherwise(
        col("closing")
    )
    return (
        snapshots.withColumn("counted", quarter_index("count_date"))
        .filter(count_quarter <= last_quarter)
        .groupBy(*dict.fromkeys([*POSITION_KEY, *by]), count_quarter)
        .agg(avg(units).alias("mean"), max_by(units, "count_date").alias("closing"))
        .withColumn("carried_to", coalesce(next_count_quarter - 1, last_quarter))
        .groupBy(*by, count_quarter, "carried_to")
        .agg(F.sum("mean").alias("mean"), F.sum("closing").alias("closing"))
        .withColumn("year_quarter", explode(sequence(count_quarter, "carried_to")))
        .select(*by, "year_quarter", avg_stock.alias("avg_units_held"))
    )
