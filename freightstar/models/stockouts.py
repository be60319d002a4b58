"""Predict whether an inventory position will be out of stock at its next snapshot."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    datediff,
    floor,
    lag,
    lead,
    lit,
    log2,
    when,
)

from freightstar.functions.dates import date_key
from freightstar.functions.numbers import safe_divide
from freightstar.models.additive import AdditiveModel
from freightstar.sources.scratch import materialize
from freightstar.warehouse.stock import POSITION_KEY

_FEATURES = {
    "cover": ["cover"],
    "fullness": ["fullness"],
    "counts left": ["counts_left"],
    "cover at this pace of counting": ["cover", "usual_gap"],
    "cover after": ["cover", "previous_cover"],
    "often empty": ["empty_share"],
}


def predict_stockout_probabilities(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Predict the next-snapshot stockout probability for each snapshot on or after the cutoff.

    The model is trained on snapshots whose label was known before the cutoff. ``next_empty`` is
    the actual outcome, or null if there is no later snapshot.
    """
    with_features = materialize(_build_features(snapshots))
    training = with_features.filter(col("next_date") < lit(cutoff))
    model = AdditiveModel.fit(
        training, _FEATURES, col("next_empty"), "binomial", prior=0.5
    )
    holdout = with_features.filter(col("count_date") >= lit(cutoff))
    return model.predict(holdout, "stockout_probability").select(
        *POSITION_KEY,
        date_key("count_date").alias("date_key"),
        "next_empty",
        "stockout_probability",
    )


def _build_features(snapshots: DataFrame) -> DataFrame:
    """Build each snapshot's label and bucketed features. Features never use later snapshots."""
    count_date = col("count_date")
    stock = col("stock_quantity")
    position_window = Window.partitionBy(*POSITION_KEY).orderBy(count_date)
    running_window = position_window.rowsBetween(Window.unboundedPreceding, 0)
    consumption = lag(stock).over(position_window) - stock
    with_deltas = snapshots.withColumns(
        {
            "cover": _bucketize(
                safe_divide(stock, "reorder_level"), width=0.5, bands=10
            ),
            "gap": datediff(count_date, lag(count_date).over(position_window)),
            "used": when(consumption > 0, consumption),
        }
    )
    return with_deltas.select(
        *POSITION_KEY,
        count_date,
        "cover",
        ceil(lag("cover").over(position_window) / 3).alias("previous_cover"),
        _bucketize(
            safe_divide(stock, F.max(stock).over(running_window)), width=0.2, bands=5
        ).alias("fullness"),
        _bucketize(
            safe_divide(stock, avg("used").over(running_window)), width=0.5, bands=6
        ).alias("counts_left"),
        floor(log2(avg("gap").over(running_window))).alias("usual_gap"),
        _bucketize(
            avg((stock == 0).cast("int")).over(running_window), 0.15, bands=3
        ).alias("empty_share"),
        lead(count_date).over(position_window).alias("next_date"),
        (lead(stock).over(position_window) == 0).cast("int").alias("next_empty"),
    )


def _bucketize(value: Column, width: float, bands: int) -> Column:
    """Bucket by ``width``, capped at ``bands``. Non-positive values map to 0; nulls stay null."""
    return (
        when(value <= 0, 0)
        .when(value > width * bands, bands)
        .otherwise(ceil(value / width))
    )
