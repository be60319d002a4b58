"""Test shuffle, storage and task size optimizations, and that they preserve results."""

import gzip

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, col, expr, lit, to_date

from freightstar.cleaning.tables import clean_tables_with_provenance
from freightstar.operators import constraints, dedupe, layout
from freightstar.operators.screening import Screening
from freightstar.plans.clean_layer import write_clean_layer
from freightstar.quality.profile import summarize_table
from freightstar.reports import scorecard
from freightstar.reports.sales import queries as sales
from freightstar.schemas import CLEAN_SCHEMAS
from freightstar.sources import sizing
from freightstar.sources.raw import read_raw_tables
from freightstar.sources.scratch import materialize
from freightstar.streaming.shipments import ShipmentFlagStream
from freightstar.warehouse.admission import validate_staged_shipments
from tests.support import get_physical_plan, collect_sorted

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def sized_writes(monkeypatch):
    """Treat every input as large and record whether each Parquet write ran in bounded tasks."""
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    original_parquet = DataFrameWriter.parquet
    bounded_flags = []

    def spy_parquet(writer, *args, **kwargs):
        bounded_flags.append(
            writer._spark.conf.get(INITIAL_PARTITIONS_KEY, None) is not None
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return bounded_flags


@pytest.mark.parametrize(
    "extra",
    [None, (63, 0, 1), (-1, 0, 1), (None, 0, 1), (5, 1, 1), (5, -2, 1), (5, 0, None)],
)
def test_bitmap_key_validation_matches_violation_counts(spark, extra):
    valid_rows = [
        (0, 0, 1),
        (63, 63, 1),
        (64, None, 1),
        (-1, -1, 1),
        (-(2**63), 0, 1),
        (None, 0, 1),
    ]
    df = spark.createDataFrame(
        [*valid_rows, extra] if extra else valid_rows, "key long, ref long, n int"
    )
    rules = (
        ["n"],
        ["key"],
        {"ref": spark.createDataFrame([(0,), (63,), (-1,), (65,)], "id int")},
    )
    has_violations = any(
        row.violations for row in constraints.violations(df, *rules).collect()
    )
    assert has_violations == bool(extra)
    assert constraints.count_if_valid(df, *rules) == (
        None if extra else len(valid_rows)
    )


def test_screened_rows_are_stored_compactly(spark):
    df = spark.range(0, 600_000, 3, 1)
    accepted_df, _ = Screening(df, {"negative": col("id") >= 0}).split("id")
    assert accepted_df.count() == 200_000
    assert sizing.get_input_file_bytes(accepted_df) * 4 < sizing.get_input_file_bytes(
        materialize(df)
    )


def test_bounded_tasks_scales_partitions_with_input_and_restores_config(cluster):
    cluster.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    cluster.conf.set(ADVISORY_SIZE_KEY, "1MB")
    for gigabytes in (1, 6):
        with sizing.bounded_tasks(cluster, gigabytes << 30):
            settings = [
                cluster.conf.get(key)
                for key in (
                    INITIAL_PARTITIONS_KEY,
                    MAX_PARTITION_BYTES_KEY,
                    ADVISORY_SIZE_KEY,
                )
            ]
            assert settings == [str(128 * gigabytes), str(16 << 20), "1MB"]
    settings = [
        cluster.conf.get(key, None)
        for key in (INITIAL_PARTITIONS_KEY, MAX_PARTITION_BYTES_KEY, ADVISORY_SIZE_KEY)
    ]
    assert settings == [None, "1g", "1MB"]


@pytest.mark.parametrize("words", [1, 1 << 19])
@pytest.mark.parametrize("key", ["id", None])
def test_deduplication_is_exact_even_with_saturated_filter(
    cluster, monkeypatch, key, words
):
    monkeypatch.setattr(dedupe, "_FILTER_WORDS", words)
    nulls_df = cluster.createDataFrame(
        [(None, 1), (None, 1), (None, 2), (7, None)], "id long, n long"
    )
    unique_df = cluster.range(5000).withColumn("n", col("id") % 3)
    df = unique_df.union(unique_df.filter("id % 10 = 0")).union(nulls_df)
    assert collect_sorted(dedupe.deduplicate_rows(df, key)) == collect_sorted(
        df.distinct()
    )
    candidate_count = (
        dedupe.flag_possible_duplicates(df, key)
        .filter(dedupe.MAYBE_DUPLICATE_COLUMN)
        .count()
    )
    assert candidate_count > 5000 if words == 1 else candidate_count < 1020


def test_clustering_sorts_by_z_order_without_shuffling_derived_columns(spark):
    grid_df = spark.range(256).select(
        (col("id") % 16).alias("x"), expr("id div 16").alias("y")
    )
    ranges = {"x": (0, 15), "y": (0, 15)}
    derived_cols = {"folder": expr("x div 16")}
    clustered_df = layout.cluster_by_z_order(
        materialize(grid_df), "folder", ranges, "x", 1, derived_cols
    )
    assert (
        "_curve"
        not in get_physical_plan(clustered_df)
        .partition("Exchange")[2]
        .partition("Scan")[0]
    )

    def z_order_key(cell):
        return [(cell[0] >> bit & 1, cell[1] >> bit & 1) for bit in reversed(range(4))]

    cells = [(row.x, row.y) for row in clustered_df.collect()]
    assert cells == sorted(
        ((x, y) for x in range(16) for y in range(16)), key=z_order_key
    )


def test_table_summary_is_exact_and_compares_only_duplicate_candidates(cluster):
    nan = float("nan")
    rows = [
        (1, 0.0),
        (1, -0.0),
        (2, nan),
        (2, nan),
        (None, None),
        (None, None),
        (3, None),
    ]
    summary_df = summarize_table(
        cluster.createDataFrame([*rows, (4, 1.0)], "id long, n double")
    )
    assert collect_sorted(summary_df) == [(8, 5, 5)]
    assert "hashpartitioning(id" not in get_physical_plan(summary_df)


def test_shipments_join_orders_before_warehouses(cluster):
    date_cols = dict.fromkeys(
        ["ship_date", "delivery_date"], to_date(lit("2024-01-02"))
    )
    shipments_df = cluster.range(9).selectExpr(
        "id AS order_id", "id AS warehouse_id", "'A' AS carrier_name"
    )
    orders_df = cluster.range(9).selectExpr("id AS order_id", "true AS order_loaded")
    warehouses_df = broadcast(cluster.range(9).selectExpr("id AS warehouse_id"))
    plan = get_physical_plan(
        validate_staged_shipments(
            shipments_df.withColumns(date_cols), orders_df, warehouses_df
        ).judged()
    )
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")


def test_clean_tables_are_gzipped_csv_with_headers(spark, folders, tmp_path):
    report_df = write_clean_layer(spark, folders["example"], str(tmp_path))
    parts = (tmp_path / "clean_orders.csv").glob("part-*")
    files = [gzip.decompress(part.read_bytes()).decode().splitlines() for part in parts]
    assert {lines[0] for lines in files} == {",".join(CLEAN_SCHEMAS["orders"].names)}
    row_count = report_df.filter("table_name = 'Orders'").first().row_count
    assert sum(len(lines) - 1 for lines in files) == row_count > 0


SIZED_QUERIES = [
    sales.revenue_cube,
    sales.top_customers,
    sales.rolling_revenue,
    sales.products_ordered_together,
]


@pytest.mark.parametrize("query", SIZED_QUERIES)
def test_large_input_uses_bounded_tasks_and_returns_same_rows(
    request, cluster, folders, query
):
    expected = collect_sorted(query(cluster, folders["awkward"]))
    bounded_flags = request.getfixturevalue("sized_writes")
    assert collect_sorted(query(cluster, folders["awkward"])) == expected
    assert set(bounded_flags) == {True}
    assert cluster.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_shipment_micro_batch_uses_bounded_tasks(
    spark, folders, tmp_path, sized_writes
):
    raw = read_raw_tables(spark, folders["awkward"])
    customers_df = clean_tables_with_provenance(raw)["customers"]
    job = ShipmentFlagStream(
        raw["shipments"], raw["orders"], customers_df, str(tmp_path)
    )
    job.apply(job.changes(), 0)
    assert set(sized_writes) == {True}
    assert not job.read().isEmpty()
