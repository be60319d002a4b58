"""Test the cleaning job on the worked example and individual rules on synthetic dirty data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from freightstar.cleaning import labels, tables, uploads
from freightstar.cleaning.queries import resolve_label_variants
from freightstar.plans.clean_layer import read_clean_layer, write_clean_layer
from freightstar.rules import DEFAULT_RULES
from freightstar.schemas import RAW_SCHEMAS, RAW_FEED_SCHEMAS
from freightstar.sources.raw import read_raw_tables
from tests.support import create_df, collect_sorted


@pytest.fixture(scope="module")
def cleaned(spark, folders, tmp_path_factory):
    """Build the example's clean layer and report, overwriting another dataset's output."""
    clean_dir = str(tmp_path_factory.mktemp("layers") / "not" / "there")
    write_clean_layer(spark, folders["awkward"], clean_dir)
    report_df = write_clean_layer(spark, folders["example"], clean_dir)
    return {**read_clean_layer(spark, clean_dir), "report": report_df}


def test_keeps_first_customer_record_and_derives_region_from_country(cleaned):
    assert collect_sorted(cleaned["customers"]) == [
        (1, "Retail", "USA", "North America"),
        (2, "Wholesale", "Japan", "APAC"),
        (3, "Distributor", "Canada", "North America"),
        (4, "Retail", None, "APAC"),
    ]


def test_lead_times_prices_and_stock_are_repaired(cleaned):
    lead_times = collect_sorted(cleaned["suppliers"], "supplier_id", "lead_time_days")
    assert lead_times == [(1, 10), (2, 15), (3, 20)]
    revenues = [
        revenue
        for _, revenue in collect_sorted(cleaned["orders"], "order_id", "revenue")
    ]
    assert revenues == [19, Decimal("599.97"), 26, 41, 10, None]
    assert collect_sorted(cleaned["inventory"], "stock_level") == [
        (0,),
        (30,),
        (40,),
        (70,),
        (100,),
    ]


def test_on_time_flag_uses_customer_region(cleaned):
    columns = ("shipment_id", "ship_date", "delivery_days", "region", "on_time_flag")
    assert collect_sorted(cleaned["shipments"], *columns) == [
        (1, date(2023, 1, 2), 7, "North America", 1),
        (2, date(2023, 1, 2), 8, "North America", 0),
        (3, date(2023, 2, 28), 12, "APAC", 1),
        (4, date(2023, 2, 28), 13, "APAC", 0),
        (5, date(2024, 2, 29), 5, "North America", 1),
        (6, date(2025, 1, 2), 3, "APAC", 1),
        (7, date(2024, 6, 2), 3, None, 0),
        (8, None, None, None, 0),
    ]


def test_quality_report_lists_the_five_tables_in_order(cleaned):
    assert cleaned["report"].collect() == [
        ("Customers", 4, 1, 0),
        ("Suppliers", 3, 0, 0),
        ("Orders", 6, 2, 0),
        ("Shipments", 8, 6, 0),
        ("Inventory", 5, 0, 0),
    ]


@pytest.mark.parametrize("name", ["suppliers", "orders", "shipments", "inventory"])
def test_cleaning_is_idempotent(spark, folders, name):
    raw = read_raw_tables(spark, folders["awkward"])
    cleaned_df = tables.clean_tables(raw)[name]
    recleaned_df = tables.clean_tables(
        {**raw, name: cleaned_df.select(*RAW_SCHEMAS[name].names)}
    )[name]
    assert collect_sorted(recleaned_df) == collect_sorted(cleaned_df)


@pytest.mark.parametrize(
    "given, expected",
    [([10.0, 15.0, None], [10, 15, 13]), ([None, float("nan")], [None, None])],
)
def test_imputes_lead_times_with_median_when_available(spark, given, expected):
    suppliers = [(supplier_id, 1, "", days) for supplier_id, days in enumerate(given)]
    imputed_df = tables.clean_suppliers(
        create_df(spark, RAW_SCHEMAS["suppliers"], suppliers)
    )
    assert collect_sorted(imputed_df, "supplier_id", "lead_time_days") == [
        *enumerate(expected)
    ]


@pytest.mark.parametrize(
    "rules, shipped, delivered",
    [(DEFAULT_RULES, 3, 6), (replace(DEFAULT_RULES, days_to_ship=1), 2, 2)],
)
def test_imputed_ship_date_can_delay_delivery_date(spark, rules, shipped, delivered):
    schema = "order_date date, ship_date date, delivery_date date"
    shipment_df = create_df(spark, schema, [(date(2024, 1, 1), None, date(2024, 1, 2))])
    repaired = collect_sorted(
        tables.repair_dates(shipment_df, rules), "ship_date", "delivery_date"
    )
    assert repaired == [(date(2024, 1, shipped), date(2024, 1, delivered))]


def test_quarantines_malformed_lines_verbatim_without_affecting_valid_rows(
    spark, tmp_path
):
    texts = [
        "id,a,b,c",
        '1,"open,x,y',
        '2,"a, ""b""",,NA',
        "",
        "id,a,b,c",
        ",a,b,c",
        "3,,,",
    ]
    lines = [
        (7, line_no, "customers", text) for line_no, text in enumerate(texts, start=1)
    ]
    result = uploads.ingest(
        create_df(spark, RAW_FEED_SCHEMAS["csv_lines"], lines),
        uploads.CUSTOMER_FEED,
        str(tmp_path / "feed"),
    )
    assert collect_sorted(result.rows) == [
        (7, 3, 2, 'a, "b"', None, "NA"),
        (7, 7, 3, None, None, None),
    ]
    assert collect_sorted(result.quarantine) == [
        (7, 2, "bad_shape", '1,"open,x,y'),
        (7, 4, "bad_shape", ""),
        (7, 5, "bad_value", "id,a,b,c"),
        (7, 6, "bad_value", ",a,b,c"),
    ]


def test_canonicalizes_rare_variants_without_merging_distinct_labels(spark):
    long_label = "Grandduchy" * 15
    cases = [
        (long_label, 500, long_label, "canonical"),
        (long_label[:-1], 1, long_label, "typo"),
        (f"x{long_label}", 1, long_label, "typo"),
        (f"{long_label[:75]}ud{long_label[77:]}", 1, long_label, "typo"),
        (
            f"{long_label[:100]}xx{long_label[102:]}",
            1,
            f"{long_label[:100]}xx{long_label[102:]}",
            "canonical",
        ),
        (long_label[:64], 500, long_label[:64], "canonical"),
        (long_label[:63], 1, long_label[:64], "typo"),
        (long_label[:65], 1, long_label[:64], "typo"),
        ("Japan", 900, "Japan", "canonical"),
        ("Japn", 2, "Japan", "typo"),
        ("Australia", 5000, "Australia", "canonical"),
        (" AUSTRÁLIA.", 40, "Australia", "formatting"),
        ("Australia (Perth)", 3, "Australia", "remark"),
        ("Austrlia", 60, "Australia", "typo"),
        ("Austrlya", 2, "Australia", "typo"),
        ("Ausstralia", 2, "Australia", "typo"),
        ("Autsralia", 2, "Australia", "typo"),
        ("Australie", 2, "Australia", "typo"),
        ("Austria", 100, "Austria", "canonical"),
        ("Ireland", 100, "Ireland", "canonical"),
        ("Iceland", 30, "Iceland", "canonical"),
        ("Iran", 900, "Iran", "canonical"),
        ("Iraq", 1, "Iraq", "canonical"),
        ("Sector 1", 900, "Sector 1", "canonical"),
        ("Sector 2", 1, "Sector 2", "canonical"),
        ("", 1, "", "canonical"),
        ("?", 900, "?", "canonical"),
    ]
    expected = [
        ("country", label, canonical, rule, count)
        for label, count, canonical, rule in cases
    ]
    expected.append(("carrier", "Austrlia", "Austrlia", "canonical", 1))
    counts = [(kind, label, count) for kind, label, *_, count in expected]
    resolved_df = labels.add_canonical_labels(
        create_df(spark, "label_kind string, label string, row_count bigint", counts)
    )
    assert collect_sorted(resolved_df) == sorted(expected)
