"""Test models on holdout data or against brute-force implementations on synthetic data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from freightstar.models import (
    demand,
    effects,
    prices,
    queries,
    segments,
    stockouts,
    transit,
)
from freightstar.models.additive import AdditiveModel
from freightstar.plain_sql import inline_dependencies
from freightstar.warehouse.stock import snapshots
from freightstar.warehouse.supply_chain import SupplyChain
from tests.support import create_df, collect_sorted

CUTOFF = queries.TRAINING_CUTOFF
SHIPMENTS_TABLE = "admitted_shipments"
OBSERVED_PREDICATE = "coalesce(raw_delivery >= raw_ship, false)"
TRAINING_SOURCE_SQL = (
    f"admitted_shipments WHERE {OBSERVED_PREDICATE} AND delivery_date < '{CUTOFF}'"
)


def test_transit_effects_match_dense_ridge_solution(cluster):
    rng = random.Random(3)
    rows = [
        (rng.choice("ABC"), rng.randrange(4), customer_id, rng.randrange(20))
        for customer_id in [0] * 150 + rng.choices(range(15), k=150)
    ]
    schema = "carrier_name string, warehouse_id bigint, customer_id bigint, delivery_days int"
    shipments_df = create_df(cluster, schema, rows).withColumn(
        "date_source", lit("observed")
    )
    fitted = collect_sorted(
        effects.estimate_transit_effects(shipments_df),
        "factor",
        "member_label",
        "effect_days",
    )

    factors = ["carrier", "warehouse", "customer"]
    levels = [(factors.index(factor), label) for factor, label, _ in fitted]
    design = np.array(
        [[int(str(row[i]) == label) for i, label in levels] for row in rows]
    )
    days = np.array([row[-1] for row in rows])
    normal_matrix = design.T @ design + 10 * np.eye(len(levels))
    ridge_coefs = np.linalg.solve(normal_matrix, design.T @ (days - days.mean()))
    assert [effect for *_, effect in fitted] == pytest.approx(ridge_coefs, abs=1e-3)


def test_price_outliers_match_exact_sigma_clipping(spark):
    max_cents = 10**18 - 1
    cents_by_product = [
        [100] * 9 + [731],
        [100] * 10 + [731],
        [-100] * 10 + [-101],
        [0] * 9 + [max_cents],
        [0] * 10 + [-max_cents],
        [max_cents] * 9 + [max_cents - 1],
        [max_cents] * 200 + [max_cents - 1],
        [max_cents] * 180 + [-max_cents] * 20,
        [max_cents] * 181 + [-max_cents] * 20,
        [10**9 - 1] * 9 + [10**9 + 4],
        [10**9 - 2, 10**9 + 1] * 10 + [10**9 + 6, 10**9 - 9],
        [5],
        [7] * 30,
        [*range(990, 1010)] * 2 + [0, 2000, 10**5, 10**7],
    ]
    orders, expected = [], []
    for product_id, all_cents in enumerate(cents_by_product):
        inliers = {
            product_id * 1000 + i: Fraction(cents) for i, cents in enumerate(all_cents)
        }
        orders += [
            (order_id, product_id, Decimal(int(inliers[order_id])) / 100, False)
            for order_id in inliers
        ]
        outliers_by_round = []
        while True:
            mean = sum(inliers.values()) / len(inliers)
            variance = sum((cents - mean) ** 2 for cents in inliers.values()) / len(
                inliers
            )
            outliers = [
                order_id
                for order_id, cents in inliers.items()
                if (cents - mean) ** 2 > 9 * variance
            ]
            if not outliers:
                break
            outliers_by_round.append(outliers)
            inliers = {
                order_id: cents
                for order_id, cents in inliers.items()
                if order_id not in outliers
            }
        typical_price = pytest.approx(float(mean / 100))
        for round_no, outliers in enumerate(outliers_by_round, start=1):
            expected += [(order_id, round_no, typical_price) for order_id in outliers]

    schema = "order_id bigint, product_id bigint, unit_price decimal(18,2), price_filled boolean"
    outliers_df = prices.find_price_outliers(create_df(spark, schema, orders))
    assert collect_sorted(
        outliers_df, "order_id", "round_no", "typical_price"
    ) == sorted(expected)


def test_forecast_captures_seasonality_growth_and_weekday_and_ignores_future_orders(
    spark,
):
    start_date = date(2024, 10, 1)

    def simulate_demand(day):
        offset = (day - start_date).days
        in_season = -60 <= (offset + 182) % 364 - 182 < 60
        growth = 2 if offset >= -240 else 1
        return (6 if day.weekday() < 5 else 1) * (30 if in_season else 10) * growth

    history_dates = [start_date - timedelta(offset) for offset in range(1, 729)]
    orders = [("seasonal", day, simulate_demand(day)) for day in history_dates]
    orders += [("seasonal", start_date, 10**6), ("new", start_date, 5)]
    schema = "category string, order_date date, quantity int"
    forecast_dates = [start_date + timedelta(offset) for offset in range(14)]
    orders_df = create_df(spark, schema, orders)
    forecast_df = demand.seasonal_forecast(
        orders_df, ["category"], start_date, forecast_dates[-1]
    )
    assert collect_sorted(
        forecast_df, "category", "forecast_date", "forecast_units"
    ) == [
        ("seasonal", day, pytest.approx(simulate_demand(day), rel=0.03))
        for day in forecast_dates
    ]


def test_transit_predictions_ignore_deliveries_on_or_after_cutoff(spark, folders):
    shipments_df = SupplyChain.open(spark, folders["awkward"]).shipments
    delay = when(col("delivery_date") >= CUTOFF, 50).otherwise(0)
    delayed_df = shipments_df.withColumn("delivery_days", col("delivery_days") + delay)
    before, after = (
        dict(
            collect_sorted(
                transit.predicted_days(df, CUTOFF), "shipment_id", "predicted_days"
            )
        )
        for df in (shipments_df, delayed_df)
    )
    assert after == pytest.approx(before)


def test_stockout_predictions_ignore_future_stock_counts(spark, folders):
    counts_df = SupplyChain.open(spark, folders["awkward"]).counts
    early_counts_df = counts_df.filter(col("counted_at") < datetime(2024, 12, 1))
    all_preds, early_preds = (
        {
            row[:3]: row[-1]
            for row in collect_sorted(
                stockouts.predict_stockout_probabilities(df, CUTOFF)
            )
        }
        for df in map(snapshots, (counts_df, early_counts_df))
    )
    assert 0 < len(early_preds) < len(all_preds)
    assert early_preds == pytest.approx({key: all_preds[key] for key in early_preds})


@pytest.mark.parametrize(
    "outcomes, expected", [([], 0.5), ([1, 1], 1.0), ([0, 1, 1, 1], 0.75)]
)
def test_model_without_feature_variance_predicts_a_constant(spark, outcomes, expected):
    train_df = create_df(
        spark, "carrier string, late int", [("only", late) for late in outcomes]
    )
    model = AdditiveModel.fit(
        train_df, {"carrier": ["carrier"]}, col("late"), "binomial", prior=0.5
    )
    unseen_df = create_df(spark, "carrier string", [("other",), (None,)])
    assert (
        collect_sorted(model.predict(unseen_df, "chance"), "chance")
        == [(expected,)] * 2
    )


@pytest.mark.parametrize(
    "revenues, expected", [([0, -1, -2], [1, 1, 1]), ([5, 900, 5, 70], [3, 1, 3, 2])]
)
def test_few_distinct_rfm_profiles_get_one_cluster_each(spark, revenues, expected):
    schema = "customer_id bigint, order_date date, revenue decimal(18,2)"
    orders = [
        (customer_id, CUTOFF, Decimal(revenue))
        for customer_id, revenue in enumerate(revenues)
    ]
    clustered_df = segments.cluster_customers_by_rfm(create_df(spark, schema, orders))
    assert collect_sorted(clustered_df, "customer_id", "cluster_no") == [
        *enumerate(expected)
    ]


def test_models_distinguish_high_volume_carriers_at_high_cardinality(spark):
    row_id = col("id")
    train_date = lit(CUTOFF - timedelta(90))
    carrier = when(row_id < 10_000, "slow").when(row_id < 20_000, "fast")
    days = (
        when(row_id < 10_000, 20)
        .when(row_id < 20_000, 2)
        .otherwise(row_id % 20)
        .cast("int")
    )
    ship_date = when(row_id.isin(0, 10_000), CUTOFF).otherwise(train_date)
    shipments_df = spark.range(25_500).select(
        row_id.alias("shipment_id"),
        (row_id % 997).alias("customer_id"),
        carrier.otherwise(row_id.cast("string")).alias("carrier_name"),
        *(lit(1).alias(name) for name in ("warehouse_id", "warehouse_region")),
        *(lit("any").alias(name) for name in ("country", "region")),
        ship_date.alias("ship_date"),
        date_add(ship_date, days).alias("delivery_date"),
        lit("observed").alias("date_source"),
        days.alias("delivery_days"),
        (days <= 7).cast("int").alias("on_time_flag"),
    )
    predicted_days = collect_sorted(
        transit.predicted_days(shipments_df, CUTOFF), "shipment_id", "predicted_days"
    )
    late_probs = collect_sorted(
        transit.predict_late_probabilities(shipments_df, CUTOFF),
        "shipment_id",
        "late_probability",
    )
    assert dict(predicted_days) == pytest.approx({0: 20, 10_000: 2}, abs=0.1)
    assert dict(late_probs) == pytest.approx({0: 1, 10_000: 0}, abs=0.02)

    carriers_df = effects.estimate_transit_effects(shipments_df).filter(
        "factor = 'carrier'"
    )
    effect_days = dict(collect_sorted(carriers_df, "member_label", "effect_days"))
    assert (len(effect_days), effect_days["slow"] - effect_days["fast"]) == (
        5502,
        pytest.approx(18, abs=0.1),
    )
