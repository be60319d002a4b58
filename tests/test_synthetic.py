"""Tests for synthetic data: value ranges, injected defect rates and reproducibility."""

import math
from dataclasses import replace
from datetime import date

import pytest
from freightstar.schemas import RAW_SCHEMAS
from freightstar.synthetic import defects, queries
from tests.generator import CARRIERS, Generator
from tests.support import collect_sorted


def binomial(trials, probability):
    """Return the expected binomial count with a tolerance of five standard deviations."""
    expected = trials * probability
    return pytest.approx(expected, abs=5 * math.sqrt(expected * (1 - probability)))


@pytest.fixture(scope="module")
def generated(spark):
    tables = Generator().tables(spark)
    for name, df in tables.items():
        assert df.schema.simpleString() == RAW_SCHEMAS[name].simpleString()
    return {
        name: df.toArrow().to_pandas(date_as_object=False)
        for name, df in tables.items()
    }


def test_tables_have_expected_row_counts(generated):
    assert {name: len(df) for name, df in generated.items()} == {
        "customers": 510,
        "products": 100,
        "suppliers": 40,
        "warehouses": 8,
        "orders": 20_000,
        "shipments": 20_000,
        "inventory": 800,
    }
    assert generated["customers"].line_no.is_unique
    assert not generated["inventory"].duplicated(["warehouse_id", "product_id"]).any()


def test_values_are_within_expected_ranges(generated):
    orders = (
        generated["orders"].merge(generated["products"]).merge(generated["shipments"])
    )
    assert set(orders.customer_id) == set(generated["customers"].customer_id)
    assert set(orders.warehouse_id) == set(generated["warehouses"].warehouse_id)
    assert set(orders.carrier) == set(CARRIERS)
    assert orders.order_date.dt.date.between(date(2023, 1, 1), date(2024, 12, 31)).all()
    assert orders.order_date.nunique() == 731
    assert (orders.quantity.min(), orders.quantity.mean()) == (
        1,
        pytest.approx(6, abs=0.1),
    )
    assert orders.base_price.between(10, 500).all()
    relative_prices = orders.unit_price.astype(float) / orders.base_price.astype(float)
    assert relative_prices.dropna().between(0.899, 1.101).all()
    assert set((orders.ship_date - orders.order_date).dropna().dt.days) == {1, 2, 3}
    assert set((orders.delivery_date - orders.ship_date).dropna().dt.days) == {
        -2,
        *range(3, 11),
    }
    assert generated["suppliers"].lead_time_days.dropna().between(5, 30).all()
    assert generated["inventory"].stock_level.between(0, 500).all()
    assert generated["inventory"].reorder_point.between(50, 150).all()


def test_defects_are_injected_at_expected_rates(generated):
    shipments = generated["shipments"]
    assert generated["orders"].unit_price.isna().sum() == binomial(20_000, 0.05)
    assert generated["suppliers"].lead_time_days.isna().sum() == binomial(40, 0.1)
    assert shipments.ship_date.isna().sum() == binomial(20_000, 0.05)
    assert shipments.ship_date.isna().equals(shipments.delivery_date.isna())
    assert (shipments.delivery_date < shipments.ship_date).sum() == binomial(
        19_000, 0.03
    )


def test_rows_depend_on_the_seed_but_not_on_partitioning(spark):
    generator = Generator().scaled(0.02)
    orders = generator.orders(generator.products(spark))
    shipments = collect_sorted(generator.shipments(orders))
    assert collect_sorted(generator.shipments(orders.repartition(5))) == shipments
    assert collect_sorted(replace(generator, seed=7).shipments(orders)) != shipments


def test_all_rows_are_duplicated_when_requested_count_exceeds_row_count(spark):
    duplicated = defects.inject_duplicates(spark.range(2), "id", 10)
    assert collect_sorted(duplicated) == [(0, 1), (0, 2), (1, 1), (1, 2)]
