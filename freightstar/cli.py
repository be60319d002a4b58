"""Clean supply-chain data, load it into a star schema and report on it."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from freightstar import settings
from freightstar.catalog import discover_queries
from freightstar.cleaning.tables import clean_tables_with_provenance
from freightstar.plans import control_totals
from freightstar.plans.clean_layer import read_clean_layer, write_clean_layer
from freightstar.plans.incremental import (
    append_orders,
    apply_changes,
    merge_customer_updates,
)
from freightstar.plans.star_load import StarLoad, refresh, replace_star, restate
from freightstar.plans.upload_load import load_uploads
from freightstar.reports.scorecard import publish_scorecard
from freightstar.rules import DEFAULT_RULES
from freightstar.schemas import FACT_ORDERS
from freightstar.session import build_session, session_defaults
from freightstar.sources.raw import read_raw_tables, read_raw
from freightstar.sources.tables import get_optional_table
from freightstar.warehouse.database import Warehouse
from freightstar.warehouse.integrity import IntegrityError
from freightstar.warehouse.supply_chain import save_views

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        queries = discover_queries().items()
        print(
            "".join(
                f"{name:30} {_get_docstring_summary(query)}\n"
                for name, query in queries
            ),
            end="",
        )
        return 0
    spark = build_session(args.master)
    try:
        with session_defaults(spark, _build_session_settings(spark, args)):
            result = args.run(spark, args)
    except (AnalysisException, FileNotFoundError, IntegrityError, ValueError) as error:
        print(f"freightstar: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0


def _build_session_settings(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, str]:
    """Convert CLI options to session settings, rejecting any already set in the Spark config."""
    calendar = {name: vars(args)[name] for name in ("calendar_start", "calendar_end")}
    overrides = {**calendar, "delivery_targets": dict(args.target)}
    rules = args.rules | {name: value for name, value in overrides.items() if value}
    conf = {
        settings.RULES_KEY: json.dumps(rules, default=str) if rules else None,
        settings.REPORT_DATE_KEY: args.report_date,
        settings.MISSING_TOKENS_KEY: args.missing_tokens,
    }
    conf = {key: str(value) for key, value in conf.items() if value is not None}
    if conflicts := [key for key in conf if spark.conf.get(key, None) is not None]:
        raise ValueError(
            f"{conflicts[0]} is given both by an option and in the Spark configuration"
        )
    return conf


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the clean CSV outputs and the data quality report."""
    return write_clean_layer(
        spark, args.data_dir, args.clean_dir, settings.get_session_rules(spark)
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the clean CSV outputs into the staging tables."""
    warehouse = Warehouse.open(spark, args.database, args.root)
    StarLoad(warehouse).load_staging(read_clean_layer(spark, args.clean_dir))
    return control_totals.staging_totals(warehouse)


def _load_dimensions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the six dimension tables from the staging tables."""
    loader = StarLoad(Warehouse.open(spark, args.database, args.root))
    loader.load_dimensions()
    return control_totals.dimension_totals(loader.warehouse, loader.staging)


def _load_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the three fact tables from the staging tables, using the existing dimensions."""
    warehouse = Warehouse.open(spark, args.database, args.root)
    StarLoad(warehouse).load_facts()
    return control_totals.fact_totals(warehouse)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the database and rebuild it from the raw tables in one run."""
    warehouse = refresh(
        spark,
        args.data_dir,
        args.database,
        args.root,
        resume=args.resume,
        strict=args.strict,
    )
    return control_totals.fact_totals(warehouse)


def _replace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a new star schema from the raw tables and swap it in once it is complete."""
    rules = settings.get_session_rules(spark)
    cleaned_tables = clean_tables_with_provenance(
        read_raw_tables(spark, args.data_dir), rules
    )
    warehouse = Warehouse.open(spark, args.database, args.root)
    return control_totals.fact_totals(
        replace_star(warehouse, cleaned_tables, rules, args.enforce_lengths)
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restate the star schema with the given targets and calendar, and compare monthly totals."""
    before = Warehouse.open(spark, args.database, args.root)
    after = restate(
        before,
        settings.get_session_rules(spark, before.stored_rules() or DEFAULT_RULES),
    )
    return control_totals.restatement(before, after).orderBy("table_name", "year_month")


def _apply_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally apply a directory's new orders and change events to the star schema."""
    raw_tables = read_raw_tables(spark, args.data_dir)
    table_names = "orders", "customer_updates", "shipment_updates"
    batch = [get_optional_table(raw_tables, name) for name in table_names]
    if all(df is None for df in batch):
        raise FileNotFoundError(f"found no orders and no messages in {args.data_dir}")
    warehouse = Warehouse.open(spark, args.database, args.root)
    apply_changes(warehouse, args.load_no, *batch)
    return control_totals.fact_totals(warehouse)


def _load_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a directory's order and inventory uploads and reconcile their line counts."""
    warehouse = Warehouse.open(spark, args.database, args.root)
    lines = read_raw(spark, args.data_dir, "csv_lines")
    return load_uploads(warehouse, lines, args.load_no, settings.missing_tokens(spark))


def _scorecard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish per-product metrics as of the report date, using only the stored star schema."""
    warehouse = Warehouse.open(spark, args.database, args.root)
    return publish_scorecard(warehouse, settings.report_date(spark))


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the stored rows that violate each key or NOT NULL constraint."""
    return control_totals.constraint_report(
        Warehouse.open(spark, args.database, args.root)
    )


def _append_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a directory's new orders to the orders fact table."""
    warehouse = Warehouse.open(spark, args.database, args.root)
    append_orders(warehouse, read_raw(spark, args.data_dir, "orders"), args.load_no)
    return warehouse.read(FACT_ORDERS).groupBy("load_no").count().orderBy("load_no")


def _merge_customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a directory's customer change events into the customer dimension."""
    warehouse = Warehouse.open(spark, args.database, args.root)
    merged = merge_customer_updates(
        warehouse, read_raw(spark, args.data_dir, "customer_updates")
    )
    return merged.groupBy("outcome").count()


def _save_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Materialize the joined views so that reports do not have to recompute them."""
    raw_tables = read_raw_tables(spark, args.data_dir)
    save_views(spark, raw_tables, args.views_dir, settings.get_session_rules(spark))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one of the built-in queries."""
    result = discover_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


_ARGUMENT_HELP = {
    "data_dir": "folder of raw tables, as raw_<table>.parquet or raw_<table>.csv",
    "clean_dir": "folder of clean CSV outputs",
    "views_dir": "folder for the views; give it to reports in place of the raw folder",
    "database": "name of the warehouse database",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freightstar", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        if "database" in arguments:
            subparser.add_argument(
                "--root", help="folder of its files (spark.sql.warehouse.dir)"
            )
        _add_settings_options(subparser)
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help=_ARGUMENT_HELP["data_dir"])
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )

    add_command("clean", _clean, "data_dir", "clean_dir")
    add_command("stage", _stage, "clean_dir", "database")
    add_command("load-dimensions", _load_dimensions, "database")
    add_command("load-facts", _load_facts, "database")

    refresh_parser = add_command("refresh", _refresh, "data_dir", "database")
    refresh_parser.add_argument(
        "--resume", action="store_true", help="finish a refresh that stopped"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="refuse nulls and overlong text"
    )
    replace_parser = add_command("replace", _replace, "data_dir", "database")
    replace_parser.add_argument(
        "--enforce-lengths", action="store_true", help="refuse overlong text"
    )
    add_command("restate", _restate, "database")

    add_command("verify", _verify, "database")
    add_command("scorecard", _scorecard, "database")
    for load_parser in (
        add_command("append-orders", _append_orders, "data_dir", "database"),
        add_command("apply-changes", _apply_changes, "data_dir", "database"),
        add_command("load-uploads", _load_uploads, "data_dir", "database"),
    ):
        load_parser.add_argument(
            "--load-no", type=int, required=True, help="number to record on orders"
        )
    add_command("merge-customers", _merge_customers, "data_dir", "database")
    add_command("save-views", _save_views, "data_dir", "views_dir")
    return parser


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    def target(text: str) -> tuple[str, int]:
        region, days = text.rsplit("=", 1)
        return region, int(days)

    add_option = parser.add_argument_group("settings").add_argument
    date_kwargs = {"type": date.fromisoformat, "metavar": "DAY"}
    add_option(
        "--calendar-start", **date_kwargs, help="first day on which facts are admitted"
    )
    add_option(
        "--calendar-end", **date_kwargs, help="last day on which facts are admitted"
    )
    add_option(
        "--report-date",
        **date_kwargs,
        help="day on which reports take stock and backlog",
    )
    add_option(
        "--target",
        type=target,
        action="append",
        default=[],
        metavar="REGION=DAYS",
        help="days in transit that are on time; give it for each region that is to have one",
    )
    add_option(
        "--rules",
        type=json.loads,
        default={},
        metavar="JSON",
        help="any other fields of Rules",
    )
    add_option(
        "--missing-tokens",
        metavar="A,B",
        help="CSV texts that mean a missing number or date",
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
