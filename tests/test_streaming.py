"""Streaming results must match batch results regardless of arrival order or failures."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from freightstar.plain_sql import load_statement
from freightstar.schemas import RAW_SCHEMAS, RAW_FEED_SCHEMAS
from freightstar.sources.raw import stream_raw
from freightstar.streaming.orders import DailyRevenueStream, OrderFactStream
from freightstar.streaming.shipments import OpenShipmentStream, ShipmentFlagStream
from freightstar.streaming.stock import StockPositionStream
from freightstar.warehouse.supply_chain import SupplyChain
from tests.support import QueryOutcome, get_file_mtimes, create_df, collect_sorted


@pytest.fixture
def replay(spark, folders, tmp_path):
    """Return a runner that streams each table in three micro-batches.

    The job fails after applying the second batch but before committing it, and is then restarted.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    chain = SupplyChain.open(session, folders["awkward"])

    def run_with_restart(job_class, streaming_tables, static_tables=()):
        for name in streaming_tables:
            (tmp_path / name).mkdir()
            table = pq.read_table(Path(folders["awkward"]) / f"raw_{name}.parquet")
            for batch_no in range(3):
                pq.write_table(
                    table[batch_no::3], tmp_path / name / f"{batch_no}.parquet"
                )

        class FailingJob(job_class):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                if batch_id == 1:
                    raise InterruptedError

        def create_job(cls):
            streams = (
                stream_raw(session, str(tmp_path / name), name, 1)
                for name in streaming_tables
            )
            dimensions = (getattr(chain, name) for name in static_tables)
            return cls(*streams, *dimensions, str(tmp_path / "job"))

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            create_job(FailingJob).catch_up()
        job = create_job(job_class)
        job.catch_up()
        return job

    return run_with_restart


@pytest.fixture
def assert_equals(folders):
    def assert_matches_sql(df, sql):
        QueryOutcome(
            "stream", "awkward", folders["awkward"], df.toArrow()
        ).assert_equals(sql)

    return assert_matches_sql


def test_each_order_is_loaded_or_rejected_exactly_once(replay, assert_equals):
    job = replay(OrderFactStream, ["orders"], ["customers", "products"])
    assert_equals(job.read(), load_statement("fact_orders"))
    assert_equals(
        job.rejected().select("order_id", "reason"),
        f"""SELECT record_id AS order_id, reason FROM ({load_statement("quarantine_fact_rows")})
            WHERE table_name = 'fact_orders'""",
    )


def test_daily_revenue_includes_late_orders_and_excludes_duplicates(
    replay, assert_equals
):
    job = replay(DailyRevenueStream, ["orders"], ["customers", "products"])
    assert_equals(job.read(), load_statement("daily_revenue"))
    assert not Path(job.folder, "progress/state").exists()


def test_shipments_join_orders_regardless_of_arrival_order(replay, assert_equals):
    job = replay(ShipmentFlagStream, ["shipments", "orders"], ["customers"])
    assert_equals(job.read(), load_statement("flagged_shipments"))
    assert_equals(
        job.waiting().select("shipment_id"),
        """SELECT DISTINCT shipment_id FROM raw_shipments ANTI JOIN raw_orders USING (order_id)
           WHERE order_id IS NOT NULL""",
    )
    assert not Path(job.folder, "progress/state").exists()


def test_positions_use_latest_stock_count_and_single_update_writes_one_row(
    replay, assert_equals, tmp_path
):
    job = replay(StockPositionStream, ["inventory"], ["products", "warehouses"])
    assert_equals(job.read(), load_statement("current_positions"))

    mtimes_before = get_file_mtimes(f"{job.folder}/positions")
    update_df = create_df(
        job.spark, RAW_SCHEMAS["inventory"], [(1, 0, 0, 5, datetime(2025, 12, 31))]
    )
    pq.write_table(update_df.toArrow(), tmp_path / "inventory/3.parquet")
    job.catch_up()
    [new_file] = get_file_mtimes(f"{job.folder}/positions").keys() - mtimes_before
    assert pq.read_metadata(f"{job.folder}/positions/{new_file}").num_rows == 1
    assert (1, 0, datetime(2025, 12, 31), 0, 5, "stockout") in collect_sorted(
        job.read()
    )


def test_open_shipment_counts_use_only_latest_update_per_shipment(
    replay, assert_equals, tmp_path
):
    job = replay(OpenShipmentStream, ["shipment_updates"])
    assert_equals(job.read(), load_statement("open_shipments"))

    mtimes_before = get_file_mtimes(f"{job.folder}/shipments")
    total_before = sum(row.shipment_count for row in job.read().collect())
    existing_row = pq.read_table(tmp_path / "shipment_updates/0.parquet").to_pylist()[0]
    changed_fields = {
        "carrier": "Barge",
        "ship_date": date(2025, 1, 2),
        "delivery_date": None,
    }
    update = {**existing_row, **changed_fields, "updated_at": datetime(2099, 1, 1)}
    schema = RAW_FEED_SCHEMAS["shipment_updates"]
    update_df = create_df(
        job.spark, schema, [tuple(update[name] for name in schema.names)]
    )
    pq.write_table(update_df.toArrow(), tmp_path / "shipment_updates/3.parquet")
    job.catch_up()
    [new_file] = get_file_mtimes(f"{job.folder}/shipments").keys() - mtimes_before
    assert pq.read_metadata(f"{job.folder}/shipments/{new_file}").num_rows == 1
    groups = collect_sorted(job.read())
    assert ("Barge", existing_row["warehouse_id"], 1, 1, date(2025, 1, 2)) in groups
    assert sum(group[2] for group in groups) == total_before
