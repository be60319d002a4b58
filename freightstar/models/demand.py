"""Demand forecasts. Orders are pre-aggregated by day, so a series has at most one row per date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from freightstar.functions.numbers import zero_if_null, safe_divide
from freightstar.operators.combine import union_and_sum
from freightstar.sources.scratch import materialize

# All windows span whole weeks, so every weekday is equally represented.
_YEAR_DAYS = 364
_GROWTH_WINDOW_DAYS = 182
_RECENT_WINDOW_DAYS = 56
_SEASONAL_WINDOW_DAYS = 35

# If a group's year-over-year growth is outside these bounds, its prior season is not comparable.
_GROWTH_BOUNDS = (1 / 3, 3.0)


def croston_forecast(
    orders: DataFrame, group_cols: Sequence[str], alpha: float = 0.1
) -> DataFrame:
    """Estimate each group's current daily rate using Croston's method for intermittent demand.

    Demand sizes and intervals are smoothed separately. Exponential smoothing is a weighted sum
    whose weights depend only on a value's position from the end of the series, so it needs no loop.
    """
    latest_first_window = Window.partitionBy(*group_cols).orderBy(desc("order_date"))

    def smooth_exponentially(value: Column, is_first: Column) -> Column:
        weight = F.pow(lit(1 - alpha), "age") * when(is_first, 1.0).otherwise(alpha)
        return F.sum(weight * value)

    interval = datediff("order_date", "previous")
    return (
        orders.groupBy(*group_cols, "order_date")
        .agg(F.sum("quantity").alias("units"))
        .filter(col("units") > 0)
        .withColumns(
            {
                "age": row_number().over(latest_first_window) - 1,
                "previous": lead("order_date", 1).over(latest_first_window),
                "before_previous": lead("order_date", 2).over(latest_first_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("demand_days"),
            smooth_exponentially(col("units"), col("previous").isNull()).alias(
                "smoothed_units"
            ),
            smooth_exponentially(interval, col("before_previous").isNull()).alias(
                "smoothed_gap"
            ),
        )
        .filter(col("demand_days") >= 2)
        .withColumn("daily_rate", safe_divide("smoothed_units", "smoothed_gap"))
    )


def seasonal_forecast(
    orders: DataFrame, group_cols: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return daily forecast and actual units per group, fitted only on data before ``start_date``.

    A day's forecast is the five-week mean centred on the same day a year earlier, multiplied by
    the group's year-over-year growth and a global day-of-week factor. If the prior year is not
    comparable, the mean of the last eight weeks replaces the first two factors.
    """
    horizon = (end_date - start_date).days + 1
    if not 0 < horizon <= _YEAR_DAYS - _SEASONAL_WINDOW_DAYS // 2:
        raise ValueError(f"cannot forecast {horizon} days from the year before")
    day = col("day")
    by_day = orders.groupBy(
        *group_cols, datediff("order_date", lit(start_date)).alias("day")
    )
    daily = materialize(by_day.agg(F.sum("quantity").alias("units")))
    history = daily.filter(day < 0)
    day_offsets = explode(sequence(lit(0), lit(horizon - 1)))
    date_spine = history.select(*group_cols).distinct().withColumn("day", day_offsets)
    series = union_and_sum([*group_cols, "day"], daily, date_spine)

    group_window = Window.partitionBy(*group_cols)

    def sum_units_before(end: int, days: int) -> Column:
        return zero_if_null(
            F.sum(when(day.between(end - days, end - 1), col("units"))).over(
                group_window
            )
        )

    half_width = _SEASONAL_WINDOW_DAYS // 2
    prior_year_window = group_window.orderBy(day).rangeBetween(
        -_YEAR_DAYS - half_width, -_YEAR_DAYS + half_width
    )
    prior_season_units = F.sum("units").over(prior_year_window)
    growth = safe_divide(
        sum_units_before(0, _GROWTH_WINDOW_DAYS),
        sum_units_before(-_YEAR_DAYS, _GROWTH_WINDOW_DAYS),
    )
    level = coalesce(
        when(
            growth.between(*_GROWTH_BOUNDS),
            growth * zero_if_null(prior_season_units) / _SEASONAL_WINDOW_DAYS,
        ),
        sum_units_before(0, _RECENT_WINDOW_DAYS) / _RECENT_WINDOW_DAYS,
    )
    weekday_factor = coalesce(get(_weekday_factors(history), pmod(day, 7)), lit(1.0))
    return (
        series.withColumns(
            {"level": level, "first_sale": F.min(day).over(group_window)}
        )
        .filter(day.between(0, horizon - 1) & (col("first_sale") < 0))
        .select(
            *group_cols,
            date_add(lit(start_date), day).alias("forecast_date"),
            col("units").alias("actual_units"),
            greatest(col("level") * weekday_factor, lit(0.0)).alias("forecast_units"),
        )
    )


def _weekday_factors(history: DataFrame) -> Column:
    """Return an array of weekday demand relative to the daily mean, indexed by ``day`` mod 7."""
    weekday_units = (
        when(pmod("day", 7) == weekday, col("units")) for weekday in range(7)
    )
    factors = (
        safe_divide(7 * zero_if_null(F.sum(units)), F.sum("units"))
        for units in weekday_units
    )
    return history.agg(array(*factors)).scalar()
