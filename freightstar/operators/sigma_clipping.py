"""Sigma clipping: iterative outlier removal per group, using exact arithmetic.

Whether x lies more than k standard deviations from the mean is tested in integer arithmetic, so a
value exactly on the threshold is always retained. Write the mean as c + e/n with integers c and e,
let d be x - c, and let V be the group's sum of squares about c. Then x is an outlier if

    n * (k² V - n d² + 2 d e)  <  (k² + 1) e²

Sums of squared 18-digit values overflow Spark's 38-digit decimals, so values are split into two
9-digit halves and V is stored as three sums of their products.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
)

from freightstar.functions.numbers import quotient
from freightstar.operators.combine import union_tables
from freightstar.operators.joins import lookup
from freightstar.sources.scratch import materialize

_WIDE_DECIMAL = "decimal(38,0)"
_SPLIT_BASE = 10**9

# A square expands to high*high, 2*high*low and low*low, in descending powers of _SPLIT_BASE.
# Each term is (coefficient, i, j), where i and j index the (high, low) halves.
_SQUARE_TERMS = ((1, 0, 0), (2, 0, 1), (1, 1, 1))


def find_clipped_outliers(
    df: DataFrame, group_key: str, value: str, sigma: int
) -> DataFrame:
    """Return the clipped rows, with the ``pass_no`` that removed each and the ``final_mean``.

    ``group_key`` is an integer id, and ``value`` an integer of up to 18 digits. Each pass removes
    values strictly more than ``sigma`` population standard deviations from the mean of those
    remaining, until a pass removes nothing. ``df`` is read twice, so it should be materialized.

    Passes operate on each group's distinct values and their counts. Converged groups are dropped,
    so a pass reads only groups changed by the previous one. No group is collected in one task.
    """
    x = col(value)
    low = col("_low")
    high = col("_high")
    has_outliers = _is_outlier(low, sigma) | _is_outlier(high, sigma)
    is_inlier = x.between(low, high) & ~_is_outlier(x, sigma)
    histogram = materialize(
        df.groupBy(group_key, value).agg(
            F.count("*").cast(_WIDE_DECIMAL).alias("_rows")
        )
    )
    compute_moments = _make_moments_aggregator(group_key, x, col("_rows"))
    pass_stats = []
    while True:
        pass_stats.append(
            materialize(
                compute_moments(histogram).withColumn("_unsettled", has_outliers)
            )
        )
        unconverged = pass_stats[-1].filter("_unsettled")
        if unconverged.isEmpty():
            break
        histogram = materialize(
            lookup(histogram, unconverged, group_key, where=is_inlier).select(
                histogram.columns
            )
        )

    group_bounds = (
        union_tables(pass_stats)
        .groupBy(group_key)
        .agg(
            collect_list(struct(low, high)).alias("_ranges"),
            F.max(low).alias("_low"),
            F.min(high).alias("_high"),
            min_by("_mean", "_n").alias("final_mean"),
        )
        .filter(size("_ranges") > 1)
    )
    enclosing_ranges = F.filter(
        "_ranges", lambda bounds: x.between(bounds["_low"], bounds["_high"])
    )
    outliers = lookup(df, group_bounds, group_key, where=~x.between(low, high))
    return outliers.select(
        *df.columns, size(enclosing_ranges).alias("pass_no"), "final_mean"
    )


def _make_moments_aggregator(
    group_key: str, x: Column, count: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that reduces a histogram to group count, range, mean and sums of squares."""
    halves = _split_high_low(x)
    products = (halves[i] * halves[j] for _, i, j in _SQUARE_TERMS)
    aggregates = (
        F.sum(count).alias("_n"),
        F.min(x).alias("_low"),
        F.max(x).alias("_high"),
        array(*(F.sum(count * half) for half in halves)).alias("_sums"),
        array(*(F.sum(count * product) for product in products)).alias("_spread"),
    )
    n = col("_n")
    sums = col("_sums")
    centre = _split_high_low(col("_centre"))
    total = sums[0] * _SPLIT_BASE + sums[1]
    mean_columns = {
        "_centre": quotient(total, n),
        "_excess": total % n,
        "_mean": total.cast("double") / n,
    }

    def compute_centred_term(term_index: int) -> Column:
        _, i, j = _SQUARE_TERMS[term_index]
        correction = centre[i] * sums[j] + centre[j] * (sums[i] - n * centre[i])
        return col("_spread")[term_index] - correction

    sums_of_squares = {
        "_spread": array(*map(compute_centred_term, range(len(_SQUARE_TERMS))))
    }
    return (
        lambda df: df.groupBy(group_key)
        .agg(*aggregates)
        .withColumns(mean_columns)
        .withColumns(sums_of_squares)
    )


def _is_outlier(x: Column, sigma: int) -> Column:
    n = col("_n")
    remainder = col("_excess")
    k_squared = sigma**2
    deviation = [
        half - centre
        for half, centre in zip(_split_high_low(x), _split_high_low(col("_centre")))
    ]
    margin = lit(0).cast(_WIDE_DECIMAL)
    for term_index, (coefficient, i, j) in enumerate(_SQUARE_TERMS):
        term = k_squared * col("_spread")[term_index] - n * deviation[i] * deviation[j]
        margin = _clamp(margin, digits=28) * _SPLIT_BASE + coefficient * term
        if term_index > 0:
            margin += 2 * remainder * deviation[term_index - 1]
    return n * _clamp(margin, digits=19) < (k_squared + 1) * remainder * remainder


def _split_high_low(value: Column) -> tuple[Column, Column]:
    return quotient(value, _SPLIT_BASE), value % _SPLIT_BASE


def _clamp(value: Column, digits: int) -> Column:
    """Cap a value's magnitude at ``10**digits``, beyond which no later term can change its sign."""
    limit = lit(str(10**digits)).cast(_WIDE_DECIMAL)
    return greatest(least(value, limit), -limit)
