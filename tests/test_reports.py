"""Report tests using small synthetic datasets and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from freightstar.reports.logistics import fulfilment
from freightstar.reports.overview import overview
from freightstar.reports.sales import baskets, revenue, trends
from freightstar.reports.stock import levels, planning
from freightstar.reports.stock.queries import reorder_policy_backtest
from freightstar.reports.stock.turnover import (
    Period,
    compute_quarterly_turnover,
    turnover,
)
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import RAW_SCHEMAS
from freightstar.sources.tables import LazyTables
from freightstar.warehouse.supply_chain import SupplyChain
from tests.support import create_df, get_physical_plan, collect_sorted

FOOD, TOOLS, TOYS = 1, 2, 3


@pytest.fixture
def chain_of(spark):
    """Return a SupplyChain factory with one US customer, three products and five warehouses."""
    dimensions = {
        "customers": [(2, 1, "Shop", "USA", None)],
        "products": [(FOOD, "Food", None), (TOOLS, "Tools", None), (TOYS, None, None)],
        "warehouses": [(warehouse_id, None, None) for warehouse_id in range(1, 6)],
    }

    def build_chain(rules=DEFAULT_RULES, **facts):
        tables = {**dimensions, **facts}
        raw = LazyTables(
            RAW_SCHEMAS,
            lambda name: create_df(spark, RAW_SCHEMAS[name], tables.get(name, [])),
        )
        return SupplyChain.from_raw(raw, rules)

    return build_chain


def make_orders(*sales):
    """Build order rows from (day, product_id, quantity, price) tuples, with IDs starting at 1."""
    return [
        (order_id, day, 1, product_id, quantity, Decimal(price))
        for order_id, (day, product_id, quantity, price) in enumerate(sales, start=1)
    ]


def test_overview_includes_category_with_inventory_only_after_last_order(chain_of):
    chain = chain_of(
        orders=make_orders(
            (date(2024, 1, 1), FOOD, 4, 1), (date(2024, 1, 10), FOOD, 6, 1)
        ),
        inventory=[
            (1, FOOD, 5, 0, datetime(2023, 5, 1)),
            (1, TOOLS, 9, 0, datetime(2024, 2, 1)),
        ],
    )
    assert collect_sorted(overview(chain)) == [
        (False, "Food", 10, 10, 5.0, 2.0, 5.0, 0, None),
        (False, "Tools", 0, 0, 0.0, None, None, 0, None),
        (True, None, 10, 10, 5.0, 2.0, 5.0, 0, None),
    ]


def test_stock_is_averaged_per_warehouse_and_product_and_forward_filled(chain_of):
    counts = [(1, 10, 1), (1, 30, 2), (1, 500, 12), (2, 7, 3)]
    chain = chain_of(
        orders=make_orders(
            (date(2024, 2, 1), FOOD, 54, 1), (date(2024, 8, 1), FOOD, 74, 1)
        ),
        inventory=[
            (warehouse_id, FOOD, qty, 0, datetime(2024, month, 1))
            for warehouse_id, qty, month in counts
        ],
    )
    q1_turnover = turnover(
        chain, ["category"], Period(date(2024, 1, 1), date(2024, 3, 31))
    )
    assert ("Food", 54, 27.0, 2.0, 45.5) in collect_sorted(q1_turnover)
    assert collect_sorted(
        compute_quarterly_turnover(chain, ["category"]).filter("category = 'Food'")
    ) == [
        ("Food", "2024-Q1", 54, 27.0, 2.0, 45.5),
        ("Food", "2024-Q3", 74, 37.0, 2.0, 46.0),
    ]


def test_positions_use_valid_stock_counts_and_are_evaluated_lazily(chain_of, spark):
    noon = datetime(2024, 1, 1, 12)
    later = datetime(2024, 2, 1)
    duplicates = [(1, FOOD, 9, 0, noon)] * 3
    recount = (1, FOOD, 4, 0, noon)
    invalid_rows = [
        (1, FOOD, None, 0, later),
        (1, 99, 7, 0, later),
        (99, FOOD, 7, 0, later),
    ]
    chain = chain_of(inventory=[*duplicates, recount, *invalid_rows])

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    positions = chain.positions(attributes=["category"])
    assert set(get_job_ids()) <= job_ids_before
    assert collect_sorted(positions, "warehouse_id", "category", "stock_quantity") == [
        (1, "Food", 4)
    ]


def test_transfers_fill_largest_shortage_first_from_largest_surplus(chain_of):
    stock = {1: 16, 2: 14, 3: 3, 4: 5, 5: 9}
    inventory = [
        (warehouse_id, FOOD, qty, 10, datetime(2024, 1, 1))
        for warehouse_id, qty in stock.items()
    ]
    transfers = planning.plan_transfers(chain_of(inventory=inventory))
    assert collect_sorted(transfers) == [
        (FOOD, 1, 3, 6),
        (FOOD, 2, 3, 1),
        (FOOD, 2, 4, 3),
    ]


def test_idle_stock_requires_180_days_in_stock_without_shipments(chain_of):
    first_counts = {1: (2024, 7, 4), 2: (2024, 7, 5), 3: (2023, 1, 1), 4: (2023, 1, 1)}
    null_carrier_shipment = (2, 1, 4, date(2024, 12, 1), None, None)
    chain = chain_of(
        orders=make_orders((date(2024, 1, 1), FOOD, 1, 1)),
        shipments=[(1, 1, 3, date(2024, 6, 30), None, "A"), null_carrier_shipment],
        inventory=[
            (warehouse_id, FOOD, 9, 0, datetime(*day))
            for warehouse_id, day in first_counts.items()
        ],
    )
    idle_stock = collect_sorted(
        levels.find_idle_stock(chain), "warehouse_id", "last_ship_date", "idle_days"
    )
    assert idle_stock == [(1, None, 180), (3, date(2024, 6, 30), 184)]


def test_retention_groups_customers_by_first_purchase_month(spark):
    purchases = [(1, 11), (1, 11), (2, 11), (1, 13), (3, 12), (3, 13)]
    rows = [
        (customer, date(2023 + month // 12, month % 12 + 1, 9), 1, Decimal(10))
        for customer, month in purchases
    ]
    schema = "customer_id long, order_date date, quantity int, revenue decimal(18,2)"
    orders = create_df(spark, schema, rows)
    assert collect_sorted(trends.compute_cohort_retention(orders)) == [
        ("2023-12", 0, 2, 100, 30),
        ("2023-12", 2, 1, 50, 10),
        ("2024-01", 0, 1, 100, 10),
        ("2024-01", 1, 1, 100, 10),
    ]


def test_largest_basket_counts_toward_pair_support_threshold(spark):
    basket_items = [
        range(40),
        [0, 1],
        [0, 1],
        [2, 3],
        *([product] for product in [*range(40)] * 2),
    ]
    day = date(2024, 1, 1)
    rows = [
        (customer, day, item, 1)
        for customer, items in enumerate(basket_items)
        for item in items
    ]
    orders = create_df(
        spark, "customer_id long, order_date date, product_id long, quantity int", rows
    )
    lift = pytest.approx(3 * 84 / 25)
    assert collect_sorted(baskets.find_frequent_pairs(orders)) == [
        (0, 1, 3, 5, 5, 0.6, 0.6, lift)
    ]


def test_abc_classes_at_exact_cumulative_share_thresholds(chain_of):
    day = date(2024, 1, 1)
    orders = make_orders(
        (day, FOOD, 1, "0.80"), (day, TOOLS, 1, "0.15"), (day, TOYS, 1, "0.05")
    )
    classes = revenue.assign_abc_classes(chain_of(orders=orders).orders, "product_id")
    assert collect_sorted(classes, "cumulative_pct", "abc_class") == [
        (80, "A"),
        (95, "B"),
        (100, "C"),
    ]


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(chain_of):
    prior_date = date(2023, 6, 1)
    current_date = date(2024, 6, 1)
    orders = make_orders(
        (prior_date, FOOD, 10, 2),
        (current_date, FOOD, 15, 3),
        (prior_date, TOOLS, 1, 7),
        (current_date, TOYS, 1, 4),
    )
    bridge = trends.build_yearly_revenue_bridge(chain_of(orders=orders).orders, by=[])
    assert collect_sorted(bridge) == [(2024, 27, 10, 15, -3, 49)]


def test_consignments_group_shipments_transitively_by_order_and_load(chain_of):
    rows = [
        (9, 1, 1, "A"),
        (8, 1, 2, "A"),
        (7, 2, 2, "A"),
        (6, 2, 3, "A"),
        (5, 3, 3, "A"),
    ]
    rows.append((4, 4, 3, "a"))
    chain = chain_of(
        orders=make_orders(*[(date(2024, 1, 1), FOOD, 1, 1)] * 4),
        shipments=[
            (shipment, order, 1, date(2024, 1, day), None, carrier)
            for shipment, order, day, carrier in rows
        ],
    )
    expected = [(4, 4, 1, 1), *((shipment, 5, 5, 3) for shipment in range(5, 10))]
    assert collect_sorted(fulfilment.group_consignments(chain.shipments)) == expected


def test_custom_rules_override_calendar_regions_and_delivery_targets(chain_of):
    day = date(2030, 1, 1)
    facts = {
        "orders": make_orders((day, FOOD, 1, 1)),
        "shipments": [(1, 1, 1, day, None, "A")],
    }
    rules = Rules(("Mexico",), {"APAC": 4}, calendar_end=date(2030, 12, 31))
    assert collect_sorted(chain_of(**facts).shipments) == []
    assert collect_sorted(
        chain_of(rules, **facts).shipments, "region", "on_time_flag"
    ) == [("APAC", 0)]


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, folders):
    cluster.conf.set("spark.sql.maxMetadataStringLength", "1000")
    orders = SupplyChain.open(cluster, folders["sf0.01"]).orders
    plan = get_physical_plan(
        revenue.aggregate_revenue(
            orders.filter("order_date >= '2024-10-01'"), ["region"]
        )
    )
    assert "GreaterThanOrEqual(order_date,2024-10-01)" in plan
    assert "struct<line_no:bigint,customer_id:bigint,country:string>" in plan
    assert "struct<product_id:bigint,base_price:decimal(18,2)>" in plan


def test_plan_referencing_orders_twice_scans_them_once(spark, folders):
    chain = SupplyChain.open(spark, folders["awkward"])
    progress = fulfilment.compute_order_progress(chain.orders, chain.shipments)
    progress.collect()
    final_plan = get_physical_plan(progress).partition("Initial Plan")[0]
    assert final_plan.count("FileScan parquet [order_id") == 1
