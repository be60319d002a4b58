"""Time series totals. Inputs have one row per group and period, which bounds the window sizes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
    year,
)

from freightstar.functions.numbers import zero_if_null


def with_period_to_date_totals(
    daily: DataFrame,
    by: Sequence[str],
    day: str,
    value: str,
    periods: Mapping[str, str],
) -> DataFrame:
    """Add running totals that reset each ``month``, ``quarter`` or ``year``.

    ``periods`` maps each output column name to its period.
    """

    def sum_period_to_date(period: str) -> Column:
        # Partition every window by year so that all periods share one shuffle.
        window = Window.partitionBy(*by, "_year", trunc(day, period)).orderBy(day)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    by_year = daily.withColumn("_year", year(day)).repartition(*by, "_year")
    totals = (
        sum_period_to_date(period).alias(name) for name, period in periods.items()
    )
    return by_year.select(*daily.columns, *totals)


def with_rolling_totals(
    daily: DataFrame,
    by: Sequence[str],
    day: str,
    window_days: int,
    values: Mapping[str, str],
) -> DataFrame:
    """Add rolling totals over the ``window_days`` calendar days ending on each row's day.

    ``values`` maps each output column name to the column to sum.
    """
    window = (
        Window.partitionBy(*by).orderBy(unix_date(day)).rangeBetween(1 - window_days, 0)
    )
    return daily.withColumns(
        {name: F.sum(value).over(window) for name, value in values.items()}
    )


def with_period_lags(
    totals: DataFrame,
    by: Sequence[str],
    period: str,
    value: str,
    lags: Mapping[str, int],
) -> DataFrame:
    """Fill in missing periods for each group and add lagged values.

    Periods are consecutive integers from the minimum to the maximum across all groups. Missing
    totals are filled with 0, and lags before the first period are null. ``lags`` maps each output
    column name to its offset in periods. ``totals`` is read twice.
    """
    first, last = (lit(bound).cast("int") for bound in get_min_max(totals, period))
    series = totals.groupBy(*by).agg(
        map_from_entries(collect_list(struct(period, value))).alias("_series")
    )

    def get_lagged_value(lag: int) -> Column:
        lag_period = col(period) - lag
        return when(
            lag_period >= first, zero_if_null(try_element_at("_series", lag_period))
        )

    return series.withColumn(period, explode(sequence(first, last))).select(
        *by,
        period,
        *(
            get_lagged_value(lag).alias(name)
            for name, lag in {value: 0, **lags}.items()
        ),
    )


def accumulate_deltas(
    deltas: DataFrame, by: Sequence[str], period: str, last: Column | None = None
) -> DataFrame:
    """Convert deltas into a running balance for each group and period.

    ``period`` is an integer column, and all columns other than ``by`` and ``period`` are summed.
    Balances run from a group's first delta to its last, or to period ``last``, and are
    forward-filled through gaps. A long interval therefore needs two deltas, not a row per period.
    """
    amount_columns = [name for name in deltas.columns if name not in (*by, period)]
    net_deltas = deltas.groupBy(*by, period).agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    window = Window.partitionBy(*by).orderBy(period)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    end_period = coalesce(
        lead(period).over(window) - 1, period if last is None else last
    )
    balances = net_deltas.select(
        *by,
        sequence(period, end_period).alias(period),
        *(F.sum(name).over(running_window).alias(name) for name in amount_columns),
    )
    return balances.withColumn(period, explode(period))


def get_min_max(df: DataFrame, column: Column | str) -> tuple:
    """Return a column's minimum and maximum, or ``(None, None)`` if it has no non-null values."""
    return tuple(df.agg(F.min(column), F.max(column)).first())
