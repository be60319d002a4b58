"""Cleaning job: read seven raw tables and write seven clean CSV tables and a quality report."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from freightstar.cleaning.tables import clean_tables
from freightstar.quality.profile import REPORTED_TABLES, build_quality_report
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import CLEAN_SCHEMAS, QUALITY_REPORT
from freightstar.session import run_concurrently
from freightstar.sources.csv_files import read_csv, write_csv
from freightstar.sources.folders import Location
from freightstar.sources.literal import create_literal_df
from freightstar.sources.raw import read_raw
from freightstar.sources.scratch import materialize
from freightstar.sources.sizing import bounded_tasks, get_folder_bytes
from freightstar.sources.tables import LazyTables, Tables

# Large tables that cleaning scans several times. Materialize them to avoid repeated parsing.
_REUSED_TABLES = ("orders", "shipments")


def write_clean_layer(
    spark: SparkSession, raw_dir: str, clean_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean the tables in ``raw_dir``, write them to ``clean_dir`` and return the quality report.

    The outputs are ``clean_<table>.csv`` and ``data_quality_report.csv``; each run overwrites
    them. Each table is a directory of gzip-compressed CSV files with headers. The report is
    computed from the written files, so it reflects what downstream readers will see.
    """
    with bounded_tasks(spark, get_folder_bytes(spark, raw_dir)):
        return _write_layer(spark, raw_dir, clean_dir, rules)


def _write_layer(
    spark: SparkSession, raw_dir: str, clean_dir: str, rules: Rules
) -> DataFrame:
    def read_raw_table(name: str) -> tuple[str, DataFrame]:
        df = read_raw(spark, raw_dir, name)
        return name, materialize(df, compact=True) if name in _REUSED_TABLES else df

    # Open all inputs first, so that a missing input leaves the existing outputs intact.
    raw = dict(
        run_concurrently(
            spark, [partial(read_raw_table, name) for name in CLEAN_SCHEMAS]
        )
    )
    clean = clean_tables(raw, rules)
    written_tables = read_clean_layer(spark, clean_dir)
    Location(spark, clean_dir).make_folder()

    def write_and_profile(name: str) -> tuple[str, Row | None]:
        """Write a table and compute its quality report row without waiting for other tables."""
        write_csv(
            clean[name], _clean_path(clean_dir, name), mode="overwrite", gzip=True
        )
        return name, (
            build_quality_report(written_tables, [name]).first()
            if name in REPORTED_TABLES
            else None
        )

    report_rows = dict(
        run_concurrently(spark, [partial(write_and_profile, name) for name in clean])
    )
    report_df = create_literal_df(
        spark, map(report_rows.get, REPORTED_TABLES), QUALITY_REPORT.schema
    )
    report_path = f"{clean_dir}/{QUALITY_REPORT.name}.csv"
    write_csv(report_df.coalesce(1), report_path, mode="overwrite")
    return read_csv(spark, report_path, QUALITY_REPORT.schema)


def read_clean_layer(spark: SparkSession, clean_dir: str) -> Tables:
    """Read the clean CSV tables, matching columns by position. A type mismatch fails the job."""

    def read_table(name: str) -> DataFrame:
        return read_csv(spark, _clean_path(clean_dir, name), CLEAN_SCHEMAS[name])

    return LazyTables(CLEAN_SCHEMAS, read_table)


def _clean_path(clean_dir: str, name: str) -> str:
    return f"{clean_dir}/clean_{name}.csv"
