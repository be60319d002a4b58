"""Warehouse storage: Parquet tables managed with the write-audit-publish pattern."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from freightstar.functions.dates import month_label_of_key
from freightstar.operators.combine import union_tables
from freightstar.operators.layout import cluster_by_z_order
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import (
    ALL_TABLES,
    DIMENSIONS,
    INPUT_TABLES,
    STRING,
    Table,
    build_schema,
)
from freightstar.session import is_local
from freightstar.settings import resolve_rules
from freightstar.sources.folders import Location
from freightstar.sources.literal import create_literal_df
from freightstar.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize
from freightstar.sources.versioned import VersionStore
from freightstar.warehouse.integrity import IntegrityError, enforce_constraints

MONTH_COLUMN = "year_month"
BUILDS_SUFFIX = ".builds"

# A version with none of these markers is a full snapshot of the table.
_ADDS = "_ADDS"
_REPLACES_MONTHS = "_REPLACES_MONTHS"
_WITHDRAWN = "_WITHDRAWN"


class _ActiveVersion(NamedTuple):
    """A version holding current rows, and the month partitions overwritten by later versions."""

    folder: str
    replaced: tuple[str, ...]


class Warehouse:
    """A database in Spark's catalog, and the folders that hold its tables.

    Every rebuild gets its own folder, ``<root>/<database>.builds/<build>/<table>/<version>``, so
    surrogate keys from different builds never mix. Commits are recorded in those folders as well
    as in the catalog, so a new application can resume where another stopped. Published data is
    immutable: appends and partition overwrites create new versions, and a table that spans several
    versions is registered as a view. Dropping a table or the database deletes no data.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str) -> None:
        self.spark = spark
        self.database = database
        self.folder = folder
        self._in_catalog = False
        self._row_counts: dict[Table, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, database: str, root: str | None = None) -> Self:
        """Open the latest build, or start the first. ``root`` defaults to Spark's warehouse dir."""
        build_store = _get_build_store(spark, database, root)
        warehouse = cls(spark, database, build_store.latest() or build_store.start())
        warehouse._attach()
        return warehouse

    @classmethod
    def recreate(
        cls, spark: SparkSession, database: str, root: str | None = None
    ) -> Self:
        """Drop the database if it exists and start an empty build."""
        build_store = _get_build_store(spark, database, root)
        _drop_database(spark, database)
        build_store.start()
        return cls.open(spark, database, root)

    @contextmanager
    def successor(self) -> Iterator[Self]:
        """Yield an empty, unpublished build that replaces this one if the block succeeds."""
        build_store = VersionStore(self.spark, self.folder.rpartition("/")[0])
        next_build = type(self)(self.spark, self.database, build_store.draft())
        yield next_build
        _drop_database(self.spark, self.database)
        build_store.publish(next_build.folder)
        next_build._attach()

    def stored_rules(self) -> Rules | None:
        """Return the rules this build was loaded with, or ``None`` if loading has not started."""
        return read_rules(self.spark, self.folder)

    def adopt_rules(self, rules: Rules | None = None) -> Rules:
        """Resolve the build's rules, persisting them on first use and rejecting later changes."""
        existing_rules = self.stored_rules()
        rules = resolve_rules(self.spark, rules, existing_rules)
        if existing_rules is None:
            write_rules(self.spark, self.folder, rules)
        return rules

    def has(self, table: Table) -> bool:
        """Return whether the table has an active published version."""
        return bool(self._parts(table))

    def input_bytes(self) -> int:
        """Return the total size of this build's input tables in bytes."""
        versions = (version for table in INPUT_TABLES for version in self._parts(table))
        return sum(Location(self.spark, version.folder).size() for version in versions)

    def read(self, table: Table, traced: bool = False) -> DataFrame:
        """Read a table, including its provenance columns if ``traced``.

        Fact tables also have ``year_month``; filter on it for partition pruning.
        """
        if versions := self._parts(table):
            return union_tables(
                self._scan(table, *version, traced=traced) for version in versions
            )
        raise FileNotFoundError(f"{self.database}.{table.name} has not been loaded")

    def read_or_empty(self, table: Table, traced: bool = False) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has not been loaded."""
        if self.has(table):
            return self.read(table, traced)
        return create_literal_df(self.spark, [], _get_storage_schema(table, traced))

    def store(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table, or raise ``IntegrityError`` and leave it unchanged."""
        self._publish(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Validate and atomically append rows with new keys, leaving existing files unchanged."""
        self._publish(table, df, _ADDS)

    def replace_months(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``df``."""
        self._publish(table, df, _REPLACES_MONTHS)

    def rewrite_month(
        self, table: Table, month: str, df: DataFrame | None = None
    ) -> None:
        """Overwrite one month partition (``yyyy-MM``) of a fact table with surrogate keys.

        Without ``df``, the partition's existing rows are rewritten, which compacts the small files
        left by repeated appends. Corrected rows must keep their keys.
        """
        existing_df = self.read(table, traced=True).filter(col(MONTH_COLUMN) == month)
        df = materialize((existing_df if df is None else df).to(table.traced_schema))
        old_keys_df = existing_df.select(table.primary_key, MONTH_COLUMN)
        new_keys_df = df.select(table.primary_key, month_label_of_key(table.split_by))
        if (
            not old_keys_df.exceptAll(new_keys_df)
            .union(new_keys_df.exceptAll(old_keys_df))
            .isEmpty()
        ):
            raise IntegrityError(
                f"the rows of {table.name} must keep their keys and month {month}"
            )
        self.replace_months(table, df)

    def write_draft(self, table: Table, df: DataFrame) -> str:
        """Write ``df`` as an unpublished version and return its path."""
        draft_path = self._versions(table).draft()
        # Spark picks broadcast joins by file size, so dimension files must not understate the data.
        options = {} if table in DIMENSIONS else COMPACT_PARQUET_OPTIONS
        self._writer(table, df).options(**options).parquet(draft_path)
        return draft_path

    def withdraw(self, table: Table) -> None:
        """Invalidate a table because rows it references are about to be removed."""
        if versions := self._parts(table):
            Location(self.spark, f"{versions[0].folder}/{_WITHDRAWN}").mark()
            self._register(table)

    def _publish(self, table: Table, df: DataFrame, *markers: str) -> None:
        draft_path = self.write_draft(table, df)
        row_count = enforce_constraints(table, self._scan(table, draft_path), self.read)
        self._versions(table).publish(draft_path, *markers)
        self._row_counts[table] = 0 if markers else row_count
        self._register(table)

    def _parts(self, table: Table) -> list[_ActiveVersion]:
        """Return the active versions that make up a table, newest first."""
        versions, replaced_months = [], ()
        for folder, markers in reversed(self._versions(table).marks().items()):
            if _WITHDRAWN in markers:
                break
            versions.append(_ActiveVersion(folder, replaced_months))
            if _REPLACES_MONTHS in markers:
                replaced_months += self._months(folder)
            elif _ADDS not in markers:
                break
        return versions

    def _months(self, folder: str) -> tuple[str, ...]:
        partition_paths = Location(self.spark, folder).glob(f"{MONTH_COLUMN}=*")
        return tuple(path.rpartition("=")[2] for path in partition_paths)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        df = df.to(table.traced_schema)
        if not table.split_by:
            return df.write
        date_cols = {
            MONTH_COLUMN: month_label_of_key(table.split_by),
            "_day": col(table.split_by) % 100,
        }
        # Surrogate keys start at 1, so parent row counts give their ranges without scanning df.
        ranges = {"_day": (1, 31)}
        for foreign_key in table.foreign_keys:
            if foreign_key.column in table.cluster_by:
                parent_count = (
                    self._row_counts.get(foreign_key.parent)
                    or self.read(foreign_key.parent).count()
                )
                ranges[foreign_key.column] = (1, max(parent_count, 1))
        tiebreaker = table.primary_key or xxhash64(*df.columns)
        clustered_df = cluster_by_z_order(
            df, MONTH_COLUMN, ranges, tiebreaker, derived=date_cols
        )
        return clustered_df.drop("_day").write.partitionBy(MONTH_COLUMN)

    def _attach(self) -> None:
        """Register the database and this build's published tables in the catalog."""
        db_location = _quote_sql_string(f"{self.folder}/_database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {db_location}"
        )
        self._in_catalog = True
        existing_paths = Location(self.spark, self.folder).glob("*")
        for table in ALL_TABLES:
            if f"{self.folder}/{table.name}" in existing_paths:
                self._register(table)

    def _register(self, table: Table) -> None:
        if not self._in_catalog:
            return
        name = f"`{self.database}`.`{table.name}`"
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            object_type = (
                "VIEW" if catalog.getTable(name).tableType == "VIEW" else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {name}")
        schema, versions = _get_storage_schema(table), self._parts(table)
        if table.split_by and len(versions) > 1:
            live_versions = [
                version
                for version in versions
                if {*self._months(version.folder)} - {*version.replaced}
            ]
            versions = live_versions or versions[:1]
        if len(versions) > 1:
            selects = (_build_select_sql(schema, version) for version in versions)
            self.spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(selects)}")
        elif versions:
            partition_clause = (
                f"PARTITIONED BY ({MONTH_COLUMN})" if table.split_by else ""
            )
            location_clause = f"LOCATION {_quote_sql_string(versions[0].folder)}"
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} {location_clause}"
            )
            if table.split_by:
                catalog.recoverPartitions(name)

    def _scan(
        self,
        table: Table,
        folder: str,
        replaced_months: tuple[str, ...] = (),
        traced: bool = False,
    ) -> DataFrame:
        df = self.spark.read.schema(_get_storage_schema(table, traced)).parquet(folder)
        return (
            df.filter(~col(MONTH_COLUMN).isin(*replaced_months))
            if replaced_months
            else df
        )

    def _versions(self, table: Table) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/{table.name}")


def write_rules(spark: SparkSession, folder: str, rules: Rules) -> None:
    """Persist the rules used to produce the data in a folder."""
    version_store = VersionStore(spark, f"{folder}/_rules")
    draft_path = version_store.draft()
    Location(spark, f"{draft_path}/rules.json").write_text(rules.to_json())
    version_store.publish(draft_path)


def read_rules(spark: SparkSession, folder: str) -> Rules | None:
    """Read the rules persisted for a folder, if any."""
    latest_path = VersionStore(spark, f"{folder}/_rules").latest()
    return latest_path and DEFAULT_RULES.updated(
        Location(spark, f"{latest_path}/rules.json").read_text()
    )


def _get_build_store(
    spark: SparkSession, database: str, root: str | None
) -> VersionStore:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a valid database name: {database!r}")
    if root is None:
        root = Location(spark, spark.conf.get("spark.sql.warehouse.dir")).path
        if root.startswith("file:") and not is_local(spark):
            raise ValueError(
                f"{root} may not be shared by the executors; name a root that is"
            )
    return VersionStore(spark, f"{root}/{database.lower()}{BUILDS_SUFFIX}")


def _drop_database(spark: SparkSession, database: str) -> None:
    if spark.catalog.databaseExists(database):
        tables = spark.catalog.listTables(database)
        if managed_tables := [
            table.name for table in tables if table.tableType == "MANAGED"
        ]:
            raise ValueError(
                f"dropping {database} would delete the data of {managed_tables}"
            )
        spark.sql(f"DROP DATABASE `{database}` CASCADE")


def _get_storage_schema(table: Table, traced: bool = False) -> StructType:
    schema = table.traced_schema if traced else table.schema
    return build_schema(*schema, **{MONTH_COLUMN: STRING}) if table.split_by else schema


def _build_select_sql(schema: StructType, version: _ActiveVersion) -> str:
    replaced_months = ", ".join(map(_quote_sql_string, version.replaced))
    where_clause = (
        f" WHERE {MONTH_COLUMN} NOT IN ({replaced_months})" if replaced_months else ""
    )
    return f"SELECT {', '.join(schema.names)} FROM parquet.`{version.folder}`{where_clause}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
