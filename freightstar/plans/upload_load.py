"""Ingest uploaded order and inventory files into the fact tables and reconcile line counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, struct, when

from freightstar.cleaning.uploads import (
    INVENTORY_FEED,
    OK,
    ORDER_FEED,
    Feed,
    parse_lines,
)
from freightstar.functions.numbers import clip_lower, money_sum
from freightstar.operators.combine import union_and_sum, union_tables, union_with_source
from freightstar.operators.joins import lookup
from freightstar.operators.ordering import add_surrogate_keys
from freightstar.operators.time_series import get_min_max
from freightstar.plans.incremental import append_orders, loaded_order_ids
from freightstar.plans.star_load import StarLoad, countable
from freightstar.schemas import (
    APPENDED_COUNTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    FACT_INVENTORY,
    FACT_STOCK,
    TIMESTAMP_NTZ,
    REJECTED_LINES,
    UPLOAD_LEDGER,
    Table,
)
from freightstar.session import run_concurrently
from freightstar.sources.scratch import materialize
from freightstar.warehouse import facts
from freightstar.warehouse.admission import validate_orders
from freightstar.warehouse.database import MONTH_COLUMN, Warehouse

_FILE_KEY = ["file_id", "feed"]


def load_uploads(
    warehouse: Warehouse,
    lines: DataFrame,
    load_no: int,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Load new order and inventory files into the warehouse and return the upload ledger.

    Each line after the header is counted in the first matching category: *malformed*, *rejected*
    by fact validation, *repeated* (a duplicate of a stored order or one on an earlier line), or
    *loaded*. Malformed and rejected lines go to ``quarantine_lines`` with a reason. The ledger is
    written last and all earlier steps are idempotent, so an interrupted run can be retried.
    """
    load = StarLoad(warehouse)
    loaders = {
        ORDER_FEED: partial(_load_orders, load_no=load_no),
        INVENTORY_FEED: _load_counts,
    }
    feed_lines = lines.filter(col("feed").isin(*(feed.name for feed in loaders)))
    new_lines = _filter_unloaded_files(warehouse, UPLOAD_LEDGER, feed_lines, _FILE_KEY)

    def load_feed(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, loaders[feed](
            load, materialize(parse_lines(new_lines, feed, null_tokens))
        )

    feed_results = run_concurrently(
        warehouse.spark, [partial(load_feed, feed) for feed in loaders]
    )
    validated_df = union_with_source(dict(feed_results), "feed")
    is_malformed = col("status") != OK
    is_loaded = col("is_loaded")
    reason = when(is_malformed, col("status")).otherwise(col("reason"))
    quarantine_df = validated_df.withColumn("reason", reason).filter(
        "reason IS NOT NULL"
    )
    warehouse.append(
        REJECTED_LINES,
        _filter_unloaded_files(warehouse, REJECTED_LINES, quarantine_df, _FILE_KEY),
    )

    file_metrics = validated_df.groupBy(_FILE_KEY).agg(
        count("*").alias("line_count"),
        count_if(is_malformed).alias("malformed_lines"),
        count_if(~is_malformed & reason.isNotNull()).alias("rejected_lines"),
        count_if(reason.isNull() & ~is_loaded).alias("repeated_lines"),
        count_if(is_loaded).alias("loaded_lines"),
        F.sum("token_count").alias("token_count"),
        money_sum(when(is_loaded, col("amount"))).alias("control_total"),
    )
    warehouse.append(
        UPLOAD_LEDGER,
        union_and_sum(_FILE_KEY, new_lines.select(_FILE_KEY).distinct(), file_metrics),
    )
    return warehouse.read(UPLOAD_LEDGER)


def _load_orders(load: StarLoad, parsed: DataFrame, load_no: int) -> DataFrame:
    warehouse = load.warehouse
    dimensions = warehouse.read(DIM_CUSTOMER), warehouse.read(DIM_PRODUCT)
    validation = validate_orders(parsed, *dimensions, load.rules)
    validated_df = materialize(
        validation.also(no_order_id=col("order_id").isNotNull()).judged()
    )
    line_key = struct("file_id", "line_no")
    first_lines = (
        validated_df.filter("reason IS NULL")
        .groupBy("order_id")
        .agg(F.min(line_key).alias("first"))
    )
    first_lines = first_lines.join(
        loaded_order_ids(warehouse, validated_df), "order_id", "left_anti"
    )
    is_loaded = line_key.eqNullSafe(col("first"))
    flagged_df = lookup(validated_df, first_lines, "order_id", "left").withColumn(
        "is_loaded", is_loaded
    )
    validated_df = materialize(flagged_df)

    original_price = when(~col("price_filled"), col("unit_price"))
    new_orders = validated_df.filter("is_loaded").withColumn(
        "unit_price", original_price
    )
    append_orders(warehouse, new_orders, load_no)
    return validated_df.withColumn("amount", col("revenue"))


def _load_counts(load: StarLoad, parsed: DataFrame) -> DataFrame:
    warehouse = load.warehouse
    staging_cols = {
        "stock_quantity": clip_lower("stock_quantity"),
        "given_level": col("stock_quantity"),
        "counted_at": col("inventory_date").cast(TIMESTAMP_NTZ),
    }
    validated_df = materialize(
        load.screen_counts(parsed.withColumns(staging_cols)).judged()
    )
    well_formed_df = validated_df.filter(col("status") == OK)
    warehouse.append(
        APPENDED_COUNTS,
        _filter_unloaded_files(warehouse, APPENDED_COUNTS, well_formed_df, ["file_id"]),
    )

    accepted_df = _filter_unloaded_files(
        warehouse, FACT_INVENTORY, validated_df.filter("reason IS NULL"), ["file_id"]
    )
    inventory_facts = facts.build_inventory_facts(
        accepted_df, warehouse.read(DIM_SUPPLIER)
    )
    max_key = (
        get_min_max(warehouse.read_or_empty(FACT_INVENTORY), "inventory_key")[1] or 0
    )
    inventory_facts = inventory_facts.select(*FACT_INVENTORY.attributes, "file_id")
    warehouse.append(
        FACT_INVENTORY,
        add_surrogate_keys(inventory_facts, "inventory_key", max_key + 1),
    )

    stock_counts = countable(validated_df)
    months = (
        stock_counts.select(date_format("inventory_date", "yyyy-MM"))
        .distinct()
        .collect()
    )
    existing_df = warehouse.read_or_empty(FACT_STOCK, traced=True)
    affected_df = existing_df.filter(
        col(MONTH_COLUMN).isin(*(month for (month,) in months))
    )
    warehouse.replace_months(
        FACT_STOCK, facts.build_stock_facts(union_tables([affected_df, stock_counts]))
    )

    amount = col("stock_quantity") * col("suppliers")
    return validated_df.withColumns(
        {"is_loaded": col("reason").isNull(), "amount": amount}
    )


def _filter_unloaded_files(
    warehouse: Warehouse, table: Table, df: DataFrame, file_key: list[str]
) -> DataFrame:
    """Return the rows whose source file has no rows in ``table`` yet."""
    loaded_files = (
        warehouse.read_or_empty(table, traced=True).select(file_key).distinct()
    )
    return df.join(loaded_files, file_key, "left_anti")
