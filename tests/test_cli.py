"""End-to-end CLI tests, from generated CSV files to reports on the stored star schema."""

import pyarrow.parquet as pq
import pytest

from freightstar.catalog import discover_queries
from freightstar.cli import main
from freightstar.sources.raw import write_raw
from tests.generator import Generator
from tests.worked_example import write_example


def test_pipeline_runs_end_to_end_on_generated_files(spark, tmp_path):
    raw_dir, clean_dir, report_dir = (
        str(tmp_path / name) for name in ("raw", "clean", "report")
    )
    db_args = ["walkthrough", "--root", str(tmp_path)]
    for name, df in Generator().scaled(0.1).tables(spark).items():
        write_raw(df, raw_dir, name, "csv")
    for command in (
        ["clean", raw_dir, clean_dir],
        ["stage", clean_dir, *db_args],
        ["load-dimensions", *db_args],
        ["load-facts", *db_args],
        [
            "query",
            "on_time_delivery",
            str(tmp_path / "walkthrough.builds"),
            "--output",
            report_dir,
        ],
    ):
        assert main(command) == 0

    totals = pq.read_table(report_dir).to_pandas().groupby("region").sum()
    assert totals.shipment_count.sum() == 2000
    # Generated shipments take at most ten days, which always meets the APAC target.
    assert totals.on_time_count["APAC"] == totals.shipment_count["APAC"]
    assert (
        totals.on_time_count["North America"] < totals.shipment_count["North America"]
    )
    assert spark.table("walkthrough.fact_inventory").count() == 4 * 8
    with pytest.raises(Exception, match="staged from clean files"):
        main(["query", "on_time_repair_bias", str(tmp_path / "walkthrough.builds")])


def test_order_in_extended_calendar_is_loaded_reported_and_restated(
    spark, tmp_path, capsys
):
    raw_dir = write_example(tmp_path)
    db_args = ["future", "--root", str(tmp_path)]
    future_lines = {
        "orders": "7,2027-03-01,1,1,150,1.00",
        "inventory": "1,1,120,5,2027-02-01 00:00:00",
    }
    for name, line in future_lines.items():
        with open(tmp_path / f"raw_{name}.csv", "a") as file:
            print(line, file=file)

    def run_report(name, *options):
        star_dir = str(tmp_path / "future.builds")
        output_dir = str(tmp_path / name)
        assert main(["query", name, star_dir, "--output", output_dir, *options]) == 0
        return pq.read_table(output_dir).to_pandas()

    assert main(["refresh", raw_dir, *db_args, "--calendar-end", "2027-12-31"]) == 0
    backlog = run_report("backlog_allocation", "--report-date", "2027-06-30")
    assert backlog[["order_id", "allocated_units"]].values.tolist() == [[7, 150]]

    relaxed_target_args = ["--target", "North America=8", "--target", "APAC=13"]
    assert main(["scorecard", *db_args, *relaxed_target_args]) == 1
    assert "other delivery_targets" in capsys.readouterr().err
    assert main(["restate", *db_args, *relaxed_target_args]) == 0
    assert set(run_report("on_time_delivery", *relaxed_target_args).on_time_pct) == {
        100
    }
    assert (
        spark.table("future.fact_orders").where("year_month = '2027-03'").count() == 1
    )


def test_missing_input_is_reported_in_one_line(spark, tmp_path, capsys):
    assert main(["query", "clean_orders", str(tmp_path)]) == 1
    assert "raw_orders.parquet" in capsys.readouterr().err


def test_every_query_is_listed(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_queries()
    ]
