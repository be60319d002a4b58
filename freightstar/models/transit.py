"""Predict transit times and late deliveries from features available at ship time.

Models are trained only on shipments with observed dates that were delivered before the cutoff.
Shipments sent on or after the cutoff are held out for evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, month, when

from freightstar.models.additive import AdditiveModel, Features
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.sources.scratch import materialize


def predict_late_probabilities(shipments: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted late probability and actual outcome for each holdout shipment."""
    observed = _prepare_model_input(shipments.filter(_is_observed()))
    observed = observed.withColumn("is_late", 1 - col("on_time_flag"))
    training = observed.filter(col("delivery_date") < lit(cutoff))
    model = AdditiveModel.fit(
        training, _build_features(), col("is_late"), "binomial", prior=0.5
    )
    scored = model.predict(
        observed.filter(col("ship_date") >= lit(cutoff)), "late_probability"
    )
    return scored.select("shipment_id", "is_late", "late_probability")


def predicted_days(
    shipments: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict transit days for ``holdout`` shipments and all shipments with ``repaired`` dates."""
    shipments = _prepare_model_input(shipments)
    training = shipments.filter(_is_observed() & (col("delivery_date") < lit(cutoff)))
    label = col("delivery_days")
    model = AdditiveModel.fit(
        training, _build_features(), label, "gaussian", rules.days_to_deliver
    )
    to_score = shipments.filter(~_is_observed() | (col("ship_date") >= lit(cutoff)))
    return model.predict(to_score, "expected").select(
        "shipment_id",
        when(_is_observed(), "holdout").otherwise("repaired").alias("row_kind"),
        "delivery_days",
        greatest("expected", lit(0.0)).alias("predicted_days"),
    )


def _is_observed() -> Column:
    return col("date_source") == "observed"


def _build_features() -> Features:
    return {
        "carrier": ["carrier_name"],
        "carrier in region": ["carrier_name", "region"],
        "warehouse": ["warehouse_id"],
        "regions": ["warehouse_region", "region"],
        "lane": ["warehouse_id", "region"],
        "destination": ["warehouse_region", "country"],
        "season": [month("ship_date")],
    }


def _prepare_model_input(shipments: DataFrame) -> DataFrame:
    route_cols = (
        "carrier_name",
        "warehouse_id",
        "warehouse_region",
        "country",
        "region",
    )
    timing_cols = (
        "ship_date",
        "delivery_date",
        "date_source",
        "delivery_days",
        "on_time_flag",
    )
    return materialize(shipments.select("shipment_id", *route_cols, *timing_cols))
