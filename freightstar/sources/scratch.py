"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from freightstar.session import is_local
from freightstar.sources.folders import TemporaryFolder

# For large tables of IDs and dates. Parquet v2 uses delta encoding for integers.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark), prefix).path


def materialize(
    rows: DataFrame, *partition_by: str, compact: bool = False
) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch table and read it back.

    This truncates the lineage. The table is columnar and its actual size is known, so Spark can
    prune columns and decide whether to broadcast it. ``compact`` suits large numeric tables, but
    would cause Spark to underestimate the size of a lookup table.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    writer = rows.write.options(**COMPACT_PARQUET_OPTIONS) if compact else rows.write
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back through ``spark`` and delete it on context exit."""
    with TemporaryFolder(spark, _get_checkpoint_root(spark), "rows") as folder:
        rows.write.parquet(f"{folder.path}/table")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/table")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightstar-"))
    return sc.getCheckpointDir()
