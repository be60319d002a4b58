"""A bucket-partitioned table for streaming appends whose cost scales with the batch size."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightstar.sources.folders import Location
from freightstar.sources.versioned import (
    VersionStore,
    list_published_batches,
    scan_folders,
)

_MANIFEST_FILE = "_folders.json"


class BucketLog:
    """A log in which each batch writes its rows by bucket, plus a manifest of active folders.

    Each batch starts from the previous batch's manifest, so it never lists the table's history, and
    a replay sees the same state as the first attempt. Once a bucket has ``most_folders`` folders,
    the next batch that appends to it compacts them into one, applying ``reducer`` if provided.
    ``bucket`` maps a row to a bounded set of integers and must never change for an existing log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        bucket: Column,
        reducer: Callable[[DataFrame], DataFrame] | None = None,
        most_folders: int = 32,
    ) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)
        self._schema = schema
        self._bucket = bucket
        self._reduce = reducer or (lambda df: df)
        self._most_folders = most_folders

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of the given rows."""
        return {bucket for (bucket,) in rows.select(self._bucket).distinct().collect()}

    def read(self) -> DataFrame:
        """Read the table as of the latest published batch."""
        manifest = self._listing(
            max(list_published_batches(self._folder), default=None)
        )
        return self._scan(manifest, manifest.keys())

    def read_before(self, batch_id: int, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets as of the start of a batch."""
        return self._scan(self._listing(self._versions(batch_id - 1).latest()), buckets)

    def append(self, rows: DataFrame, batch_id: int, buckets: Collection[int]) -> None:
        """Append a batch whose rows fall in ``buckets``, unless it is already published."""
        manifest = self._listing(self._versions(batch_id - 1).latest())
        buckets_to_compact = [
            bucket
            for bucket in buckets
            if len(manifest.get(bucket, ())) >= self._most_folders
        ]
        self.replace(
            rows.to(self._schema).unionByName(self._scan(manifest, buckets_to_compact)),
            batch_id,
            buckets_to_compact,
        )

    def replace(self, rows: DataFrame, batch_id: int, buckets: Collection[int]) -> None:
        """Write a batch like ``append``, but overwrite the given buckets."""
        versions = self._versions(batch_id)
        if versions.latest():
            return
        draft = Location(self._spark, versions.draft())
        bucketed_df = rows.to(self._schema).withColumn("bucket", self._bucket)
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            draft.path
        )

        previous_manifest = self._listing(self._versions(batch_id - 1).latest())
        manifest = {
            bucket: previous_manifest[bucket]
            for bucket in previous_manifest.keys() - buckets
        }
        for path in draft.glob("bucket=*"):
            folders = manifest.setdefault(int(path.rpartition("=")[2]), [])
            folders.append(path.removeprefix(self._folder.path))
        (draft / _MANIFEST_FILE).write_text(json.dumps(manifest))
        versions.publish(draft.path)

    def _versions(self, batch_id: int) -> VersionStore:
        return VersionStore(self._spark, f"{self._folder.path}/batch-{batch_id:012d}")

    def _listing(self, version: str | None) -> dict[int, list[str]]:
        text = (
            Location(self._spark, f"{version}/{_MANIFEST_FILE}").read_text()
            if version
            else "{}"
        )
        return {int(bucket): folders for bucket, folders in json.loads(text).items()}

    def _scan(
        self, manifest: dict[int, list[str]], buckets: Collection[int]
    ) -> DataFrame:
        relative_paths = (
            path for bucket in buckets for path in manifest.get(bucket, ())
        )
        folders = [self._folder.path + path for path in relative_paths]
        return self._reduce(scan_folders(self._spark, self._schema, folders))
