"""Versioned Parquet tables that remain readable during writes.

Each write goes to a new numbered folder and becomes visible only after an empty marker file is
created there. A job that fails mid-write leaves the table unchanged, and the next job uses the
next version number. Nothing is overwritten or deleted; expiring old versions is left to the
storage lifecycle rules. Each table supports one writer at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from freightstar.functions.numbers import zero_if_null, quotient
from freightstar.sources.folders import Location
from freightstar.sources.literal import create_literal_df

_PUBLISH_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v[0-9]*"


class VersionStore:
    """Manages the numbered version folders under a base path."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def published(self) -> list[str]:
        """List the paths of published versions, oldest first."""
        return _list_published(self._folder, _VERSION_GLOB)

    def latest(self) -> str | None:
        """Return the path of the latest published version, if any."""
        return max(self.published(), default=None)

    def contents(self, pattern: str) -> list[str]:
        """List the paths in published versions that match a glob pattern, oldest first."""
        published = set(self.published())
        entries = self._folder.glob(f"{_VERSION_GLOB}/{pattern}")
        return [entry for entry in entries if entry.rpartition("/")[0] in published]

    def draft(self) -> str:
        """Return the next version path, numbered after all published and abandoned versions."""
        version_numbers = (
            int(path.rpartition("/v")[2]) for path in self._folder.glob(_VERSION_GLOB)
        )
        return f"{self._folder.path}/v{max(version_numbers, default=0) + 1:09d}"

    def publish(self, draft_path: str, *markers: str) -> None:
        """Publish a written draft, with optional markers such as ``_ADDS`` for the write mode."""
        for marker in (*markers, _PUBLISH_MARKER):
            Location(self._spark, f"{draft_path}/{marker}").mark()

    def marks(self) -> dict[str, set[str]]:
        """Map each published version to its marker names, oldest first."""
        markers_by_version = defaultdict(set)
        for path in self._folder.glob(f"{_VERSION_GLOB}/_[A-Z]*"):
            version, _, marker = path.rpartition("/")
            markers_by_version[version].add(marker)
        return {
            version: markers
            for version, markers in markers_by_version.items()
            if _PUBLISH_MARKER in markers
        }

    def start(self) -> str:
        """Publish an empty version and return its path, for data that tracks its own commits."""
        folder = self.draft()
        self.publish(folder)
        return folder

    def write(self, writer: DataFrameWriter) -> None:
        """Write the next version and publish it."""
        draft_path = self.draft()
        writer.parquet(draft_path)
        self.publish(draft_path)


class SnapshotTable:
    """A table where each write is a full snapshot."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        self._versions = VersionStore(spark, folder)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return scan_folders(self._spark, self._schema, self._versions.published()[-1:])

    def replace(self, rows: DataFrame) -> None:
        """Publish ``rows`` as the new snapshot."""
        self._versions.write(rows.to(self._schema).write)


class BatchLog:
    """An append-only table of streaming micro-batches, with writes idempotent by batch ID."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def read(self) -> DataFrame:
        """Read all published batches."""
        batch_paths = list_published_batches(Location(self._spark, self._folder))
        return scan_folders(self._spark, self._schema, batch_paths)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it has not been published."""
        return self._batch(batch_id).read()

    def read_last(self) -> DataFrame:
        """Read the latest published batch."""
        batch_paths = list_published_batches(Location(self._spark, self._folder))
        return scan_folders(self._spark, self._schema, batch_paths[-1:])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping the write if ``batch_id`` is already published."""
        batch_table = self._batch(batch_id)
        if not batch_table.exists():
            batch_table.replace(rows)

    def _batch(self, batch_id: int) -> SnapshotTable:
        return SnapshotTable(
            self._spark, f"{self._folder}/batch-{batch_id:012d}", self._schema
        )


class KeyedTable:
    """A bucketed table that upserts by key, rewriting only the affected buckets.

    Each version holds only the buckets it rewrote, and reads use each bucket's latest version.
    ``bucket`` maps a row's key to a bounded set of integers and must never change for a folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, bucket: Column
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._versions = VersionStore(spark, folder)
        self._bucket = bucket

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets, or of all buckets by default."""
        bucket_paths = self._versions.contents("bucket=*")
        latest_paths = {int(path.rpartition("=")[2]): path for path in bucket_paths}
        selected_buckets = (
            latest_paths.keys()
            if buckets is None
            else latest_paths.keys() & set(buckets)
        )
        return scan_folders(
            self._spark,
            self._schema,
            [latest_paths[bucket] for bucket in selected_buckets],
        )

    def create(self, rows: DataFrame) -> None:
        """Write the initial version, or raise ``FileExistsError`` if one is already published."""
        if self._versions.published():
            raise FileExistsError("the table already has a published version")
        self._write_buckets(rows)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> set[int]:
        """Rewrite the buckets affected by the changes and return their IDs.

        ``merge_fn(existing_df, changes_df)`` returns the new contents of those buckets. It may
        insert and update rows but not delete them. ``changes_df`` is read twice, so materialize
        or cache it first.
        """
        affected_buckets = {
            row[0] for row in changes_df.select(self._bucket).distinct().collect()
        }
        if affected_buckets:
            self._write_buckets(merge_fn(self.read(affected_buckets), changes_df))
        return affected_buckets

    def _write_buckets(self, rows: DataFrame) -> None:
        bucketed_df = rows.to(self._schema).withColumn("bucket", self._bucket)
        self._versions.write(
            bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket")
        )


def id_bucket(column: str, run_length: int = 2**20, num_buckets: int = 1024) -> Column:
    """Build a bucketing expression for sequential IDs.

    Ranges of consecutive IDs share a bucket, so changes to recent records affect few buckets.
    """
    return pmod(quotient(zero_if_null(column), run_length), lit(num_buckets)).cast(
        "int"
    )


def list_published_batches(folder: Location) -> list[str]:
    """List the published version path of each batch under a folder, oldest first."""
    return _list_published(folder, f"batch-*/{_VERSION_GLOB}")


def scan_folders(
    spark: SparkSession, schema: StructType, folders: Collection[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def _list_published(folder: Location, pattern: str) -> list[str]:
    return [
        marker.removesuffix(f"/{_PUBLISH_MARKER}")
        for marker in folder.glob(f"{pattern}/{_PUBLISH_MARKER}")
    ]
