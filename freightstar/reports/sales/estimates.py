"""Approximate dashboard metrics that shuffle only one sketch per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from freightstar.functions.dates import (
    month_index,
    month_label,
    month_start,
    quarter_index,
    quarter_label,
)
from freightstar.functions.numbers import distinct_sketch

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_customers(orders: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each group's orders and approximate distinct customers by month, quarter and year.

    HLL sketches are built once at monthly grain, then merged for quarters and years.
    """
    monthly_sketches = orders.groupBy(
        *group_cols, month_index("order_date").alias("month")
    ).agg(
        count("*").alias("order_count"), distinct_sketch("customer_id").alias("buyers")
    )
    first_day = month_start("month")
    period_labels = {
        "month": month_label("month"),
        "quarter": quarter_label(quarter_index(first_day)),
        "year": year(first_day).cast("string"),
    }
    return (
        monthly_sketches.withColumns(period_labels)
        .unpivot(
            [*group_cols, "order_count", "buyers"],
            list(period_labels),
            "grain",
            "period_label",
        )
        .groupBy("grain", "period_label", *group_cols)
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customer_estimate"),
        )
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = _QUANTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate order revenue quantiles per group, with relative rank error up to 1/``accuracy``."""
    quantiles_df = orders.groupBy(*group_cols).agg(
        count("*").alias("order_count"),
        percentile_approx("revenue", list(quantiles.values()), accuracy).alias(
            "values"
        ),
    )
    quantile_cols = (
        col("values")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return quantiles_df.select(*group_cols, "order_count", *quantile_cols)
