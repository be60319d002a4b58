"""Cleaned and validated views, keyed by natural keys, that all reports and models read."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from freightstar.cleaning.tables import (
    clean_customers,
    date_source,
    fill_lead_times,
    repair_dates,
)
from freightstar.operators.joins import lookup
from freightstar.rules import DEFAULT_RULES, REPORT_DATE, Rules
from freightstar.schemas import RAW_SCHEMAS, Table
from freightstar.settings import resolve_rules, get_session_rules
from freightstar.sources.raw import read_raw_tables
from freightstar.sources.tables import LazyTables, Tables, get_optional_table
from freightstar.sources.versioned import VersionStore
from freightstar.warehouse.admission import (
    validate_orders,
    validate_raw_shipments,
    validate_stock_positions,
    validate_suppliers,
)
from freightstar.warehouse.database import (
    BUILDS_SUFFIX,
    Warehouse,
    read_rules,
    write_rules,
)
from freightstar.warehouse.star_views import read_star_views
from freightstar.warehouse.stock import (
    POSITION_KEY,
    get_valid_counts,
    positions,
    snapshots,
    usable_counts,
)


@dataclass(frozen=True)
class SupplyChain:
    """Denormalized views of the star schema, with parent attributes and no surrogate keys.

    Each view is a lazy plan, and Spark prunes the columns that a report does not use.
    """

    views: Tables
    rules: Rules = DEFAULT_RULES
    reads_raw: bool = False

    @classmethod
    def from_raw(cls, raw_tables: Tables, rules: Rules = DEFAULT_RULES) -> Self:
        """Create views that clean and join the raw tables on read."""
        return cls(
            _build_raw_views(raw_tables, rules, keep=lambda name, view: view),
            rules,
            reads_raw=True,
        )

    @classmethod
    def from_star(
        cls,
        warehouse: Warehouse,
        rules: Rules | None = None,
        without: Sequence[Table] = (),
    ) -> Self:
        """Create views over a stored star schema. The rules must match those used to load it.

        Dimensions listed in ``without`` are not joined, so the facts omit their columns.
        """
        rules = resolve_rules(warehouse.spark, rules, warehouse.stored_rules())
        return cls(read_star_views(warehouse, without), rules)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, rules: Rules | None = None) -> Self:
        """Open a folder of raw tables, materialized views or warehouse builds.

        Rules default to the session's. Stored data uses the rules it was written with, and
        requesting different ones raises ``RulesConflictError``.
        """
        path = PurePosixPath(folder)
        if path.suffix == BUILDS_SUFFIX and (
            build_path := VersionStore(spark, folder).latest()
        ):
            return cls.from_star(Warehouse(spark, path.stem, build_path), rules)
        if views_path := _get_view_store(spark, folder).latest():
            views = LazyTables(
                RAW_SCHEMAS, lambda name: spark.read.parquet(f"{views_path}/{name}")
            )
            return cls(
                views, resolve_rules(spark, rules, read_rules(spark, views_path))
            )
        return cls.from_raw(
            read_raw_tables(spark, folder), rules or get_session_rules(spark)
        )

    @property
    def customers(self) -> DataFrame:
        """One row per customer, with its segment, country and region."""
        return self.views["customers"]

    @property
    def products(self) -> DataFrame:
        """One row per product, with its category and base price."""
        return self.views["products"]

    @property
    def warehouses(self) -> DataFrame:
        """One row per warehouse, with its name and unnormalized region."""
        return self.views["warehouses"]

    @property
    def suppliers(self) -> DataFrame:
        """One row per supplier of a product, with its lead time and a missing-value flag."""
        return self.views["suppliers"]

    @property
    def orders(self) -> DataFrame:
        """One row per valid order, with customer and product columns."""
        return self.views["orders"]

    @property
    def shipments(self) -> DataFrame:
        """One row per valid shipment, with order and warehouse columns."""
        return self.views["shipments"]

    @property
    def counts(self) -> DataFrame:
        """Valid stock counts, with product and warehouse columns.

        A stored star schema provides only daily closing counts, which all stock measures are based on.
        """
        return self.views["inventory"]

    @property
    def dispatches(self) -> DataFrame:
        """Warehouse, product and ``ship_date`` of every valid or rejected shipment with a known order."""
        return self.views["dispatches"]

    @property
    def customer_updates(self) -> DataFrame:
        """Customer update messages."""
        return self.views["customer_updates"]

    def snapshots(self, attributes: Sequence[str] = ()) -> DataFrame:
        """Return daily closing counts per warehouse and product, with the given dimension attributes."""
        return self.reduce_counts(snapshots, attributes)

    def positions(
        self, as_of: date = REPORT_DATE, attributes: Sequence[str] = ()
    ) -> DataFrame:
        """Return the last known stock positions at the end of ``as_of``, with the given attributes."""
        return self.reduce_counts(
            lambda counts, columns: positions(counts, as_of, columns), attributes
        )

    def reduce_counts(
        self,
        aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
        attributes: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate valid counts per warehouse and product using ``aggregate(counts, attributes)``.

        Raw counts are aggregated before joining products and warehouses. This shrinks the join
        input and removes duplicates, which avoids the pass that detects skewed product keys.
        """
        if not self.reads_raw:
            return aggregate(self.counts, attributes)
        aggregated_df = aggregate(self.views["usable_counts"], ())
        valid_df = validate_stock_positions(
            aggregated_df, self.products, self.warehouses
        ).accepted()
        return valid_df.select(*dict.fromkeys([*aggregated_df.columns, *attributes]))


def save_views(
    spark: SparkSession, raw_tables: Tables, folder: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Materialize the views so deduplication and joins run once rather than once per report."""
    version_store = _get_view_store(spark, folder)
    draft_path = version_store.draft()

    def materialize(name: str, view: DataFrame) -> DataFrame:
        view.write.parquet(f"{draft_path}/{name}")
        return spark.read.schema(view.schema).parquet(f"{draft_path}/{name}")

    # Accessing a view materializes it, and downstream views then read the stored rows.
    views = _build_raw_views(raw_tables, rules, keep=materialize)
    for name in (*RAW_SCHEMAS, "dispatches"):
        views.get(name)
    get_optional_table(views, "customer_updates")
    write_rules(spark, draft_path, rules)
    version_store.publish(draft_path)


def admitted_shipments(
    shipments: DataFrame,
    orders: DataFrame,
    warehouses: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate and validate the raw shipments of valid orders, and add ``date_source``."""
    loaded_orders = orders.withColumn("order_loaded", lit(True))
    valid_df = validate_raw_shipments(
        shipments.distinct(), loaded_orders, warehouses, rules
    ).accepted()
    return valid_df.withColumn("date_source", date_source()).drop(
        "order_loaded", "delivery_date_filled", "dates_reordered", "ship_date_filled"
    )


def _build_raw_views(
    raw_tables: Tables, rules: Rules, keep: Callable[[str, DataFrame], DataFrame]
) -> Tables:
    def build_suppliers() -> DataFrame:
        return (
            validate_suppliers(fill_lead_times(raw_tables["suppliers"]))
            .accepted()
            .distinct()
        )

    def build_orders() -> DataFrame:
        # A join on order_id would infer this filter for only one branch of the plan. Applying it
        # to all branches lets a plan that reads orders twice reuse a single shuffle.
        deduplicated = (
            raw_tables["orders"].filter(col("order_id").isNotNull()).distinct()
        )
        return validate_orders(
            deduplicated, views["customers"], views["products"], rules
        ).accepted()

    def build_shipments() -> DataFrame:
        return admitted_shipments(
            raw_tables["shipments"], views["orders"], views["warehouses"], rules
        )

    def build_inventory() -> DataFrame:
        return get_valid_counts(
            raw_tables["inventory"], views["products"], views["warehouses"], rules
        )

    def build_dispatches() -> DataFrame:
        order_lookup = (
            raw_tables["orders"]
            .select("order_id", "order_date", "product_id")
            .distinct()
        )
        shipments = lookup(raw_tables["shipments"].distinct(), order_lookup, "order_id")
        return repair_dates(shipments, rules).select(*POSITION_KEY, "ship_date")

    builders = {
        "customers": lambda: clean_customers(raw_tables["customers"], rules),
        "products": lambda: raw_tables["products"].dropDuplicates(["product_id"]),
        "suppliers": build_suppliers,
        "warehouses": lambda: raw_tables["warehouses"].dropDuplicates(["warehouse_id"]),
        "orders": build_orders,
        "shipments": build_shipments,
        "inventory": build_inventory,
        "usable_counts": lambda: usable_counts(raw_tables["inventory"], rules),
        "dispatches": build_dispatches,
        "customer_updates": lambda: raw_tables["customer_updates"],
    }
    views = LazyTables(builders, lambda name: keep(name, builders[name]()))
    return views


def _get_view_store(spark: SparkSession, folder: str) -> VersionStore:
    return VersionStore(spark, f"{folder}/supply_chain")
