"""Dry runs of the load jobs.

Each runs a job on the raw tables in a data directory, writes to a scratch database and returns
metrics read back from the stored tables. This previews a load without modifying real tables.
"""

import uuid
from collections import ChainMap
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightstar.cleaning.tables import clean_tables_from_folder
from freightstar.operators.time_series import get_min_max
from freightstar.plans.upload_load import load_uploads
from freightstar.reports.scorecard import publish_scorecard
from freightstar.rules import APAC, NORTH_AMERICA
from freightstar.schemas import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_ORDERS,
    FACT_SHIPMENTS,
    Table,
)
from freightstar.session import run_concurrently
from freightstar.settings import missing_tokens
from freightstar.sources.raw import read_raw_tables, read_raw
from freightstar.sources.scratch import materialize, create_scratch_folder
from freightstar.sources.sizing import sized_to_input
from freightstar.warehouse.database import MONTH_COLUMN, Warehouse

# Target settings for the restatement dry run, and the as-of date for the scorecard dry run.
TRIAL_SETTINGS = {
    "delivery_targets": {NORTH_AMERICA: 5, APAC: 14},
    "calendar_start": date(2023, 7, 1),
    "calendar_end": date(2027, 12, 31),
}
SCORECARD_DATE = date(2024, 9, 30)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[tuple[str, str]]:
    """An unused database name and a root for it.

    The name leaves the catalog with the block. The files stay until the application ends, so
    results that read them remain valid.
    """
    name = f"trial_{uuid.uuid4().hex}"
    try:
        yield name, create_scratch_folder(spark, "warehouse")
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse backed by a scratch database."""
    with scratch_database(spark) as (name, root_dir):
        yield Warehouse.open(spark, name, root_dir)


def _rewrite_latest_partition(warehouse: Warehouse, fact_table: Table) -> None:
    _, latest_month = get_min_max(warehouse.read(fact_table), MONTH_COLUMN)
    if latest_month:
        warehouse.rewrite_month(fact_table, latest_month)
