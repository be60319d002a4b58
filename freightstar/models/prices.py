"""Models of the prices actually charged. Imputed prices are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from freightstar.operators.sigma_clipping import find_clipped_outliers
from freightstar.sources.scratch import materialize


def elasticity(
    orders: DataFrame, group_cols: Sequence[str], min_orders: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log(price / list price) for each group.

    Prices outside 0.5 to 1.5 times the list price are excluded as data entry errors. Coefficients
    are null for groups with fewer than ``min_orders`` orders or only one distinct relative price.
    """
    price = _to_cents("unit_price")
    list_price = _to_cents("base_price")
    is_plausible = (list_price > 0) & (price * 2).between(list_price, list_price * 3)
    relative_price = try_divide(price, list_price)
    x, y = log(relative_price), log("quantity")
    can_fit = (count("*") >= min_orders) & (
        F.min(relative_price) < F.max(relative_price)
    )
    return (
        orders.filter(~col("price_filled") & (col("quantity") > 0) & is_plausible)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("order_count"),
            when(can_fit, regr_slope(y, x)).alias("elasticity"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
        )
    )


def find_price_outliers(orders: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Find orders whose price is an outlier for their product, using iterative sigma clipping.

    An extreme outlier inflates the standard deviation enough to mask smaller ones, so clipping
    repeats on the remaining rows until none are removed. ``round_no`` is the iteration that removed
    an order, and ``typical_price`` is the mean of the retained prices.
    """
    observed = orders.filter(~col("price_filled")).select(
        "order_id", "product_id", "unit_price"
    )
    with_cents = materialize(observed.withColumn("cents", _to_cents("unit_price")))
    return find_clipped_outliers(with_cents, "product_id", "cents", num_stddevs).select(
        *observed.columns,
        col("pass_no").alias("round_no"),
        (col("final_mean") / 100).alias("typical_price"),
    )


def _to_cents(amount_col: str) -> Column:
    return (col(amount_col) * 100).cast("bigint")
