"""Exact quantiles without collecting all of a column's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    when,
)

_SKETCH_ACCURACY = 10_000
_MARGIN = 4 / _SKETCH_ACCURACY


def exact_median(
    df: DataFrame, column: Column, gather_limit: int = 1_000_000
) -> float | None:
    """Return the exact median of a column, ignoring nulls and averaging the two middle values.

    Spark's ``median`` holds every distinct value in one task. Clamping the values to bounds that
    enclose the middle preserves the median and leaves only the distinct values within the bounds.
    A quantile sketch narrows the bounds by a factor of about a thousand per pass, until at most
    ``gather_limit`` values lie between them.
    """
    values = df.select(column.cast("double").alias("value")).dropna()
    value = col("value")
    low = float("-inf")
    high = float("inf")
    while True:
        is_in_range = (value > low) & (value < high)
        total, below_count, in_range_count = values.agg(
            F.count("*"), count_if(value <= low), count_if(is_in_range)
        ).first()
        if in_range_count <= gather_limit:
            clamped = least(greatest(value, lit(low)), lit(high))
            return values.agg(median(clamped)).first()[0]
        median_fraction = min(max((total / 2 - below_count) / in_range_count, 0.0), 1.0)
        fractions = [
            max(median_fraction - _MARGIN, 0.0),
            min(median_fraction + _MARGIN, 1.0),
        ]
        sketch = percentile_approx(value, fractions, _SKETCH_ACCURACY)
        new_low, new_high = values.filter(is_in_range).agg(sketch).first()[0]
        low = new_low if fractions[0] > 0 else low
        high = new_high if fractions[1] < 1 else high


def with_quantile(
    histogram: DataFrame,
    by: Sequence[str],
    value: str,
    count: str,
    fraction: float,
    output_column: str,
) -> DataFrame:
    """Add each group's exact, linearly interpolated quantile to the rows of a histogram.

    ``histogram`` has one row per group and value, with the number of occurrences in ``count``.
    Null values are ignored.
    """
    window = Window.partitionBy(*by).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = when(col(value).isNotNull(), col(count))
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(frequency).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_position": (F.sum(frequency).over(full_window) - 1) * fraction,
        }
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("_reached") > position, col(value).cast("double"))).over(
            full_window
        )

    lower = get_value_at(floor("_position"))
    upper = get_value_at(ceil("_position"))
    quantile = lower + (upper - lower) * (col("_position") - floor("_position"))
    return cumulative.select(*histogram.columns, quantile.alias(output_column))
