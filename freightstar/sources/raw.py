"""Batch and streaming access to the raw input tables in a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from freightstar.operators.ordering import add_running_totals
from freightstar.schemas import CUSTOMER_SCHEMA, RAW_SCHEMAS, RAW_FEED_SCHEMAS
from freightstar.settings import missing_tokens
from freightstar.sources.csv_files import (
    to_string_schema,
    read_csv,
    read_header,
    write_csv,
)
from freightstar.sources.folders import Location
from freightstar.sources.tables import LazyTables, Tables

_SCHEMAS = {**RAW_SCHEMAS, **RAW_FEED_SCHEMAS}


def read_raw_tables(spark: SparkSession, folder: str) -> Tables:
    """Return a folder's seven raw tables. Change and upload feeds are also accessible by name."""
    return LazyTables(RAW_SCHEMAS, partial(read_raw, spark, folder))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``raw_<name>.parquet``, falling back to ``raw_<name>.csv``, with its declared schema.

    For CSV, the session's missing-value tokens are read as null in all non-string columns. If a
    customer file has no ``line_no`` column, it is derived from the file order.
    """
    path, schema = _resolve_raw_table(spark, folder, name)
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    read = partial(
        read_csv, spark, path, schema, missing_tokens(spark), tokens_in_text=False
    )
    if schema is not CUSTOMER_SCHEMA:
        return read()
    numbered_df = add_running_totals(
        read(position="position"), ["position"], line_no=lit(1)
    )
    return numbered_df.select(RAW_SCHEMAS[name].names)


def read_untyped(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table without casting: CSV as strings, and Parquet with its stored types."""
    path, schema = _resolve_raw_table(spark, folder, name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(schema.names)
    return read_csv(spark, path, to_string_schema(schema))


def write_raw(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> None:
    """Write a new raw table to the path ``read_raw`` expects, as ``parquet`` or gzipped ``csv``."""
    df = df.to(_SCHEMAS[name])
    path = f"{folder}/raw_{name}.{file_format}"
    if file_format == "csv":
        write_csv(df, path, gzip=True)
    elif file_format == "parquet":
        df.write.parquet(path)
    else:
        raise ValueError(f"unknown file format: {file_format}")


def stream_raw(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table from Parquet files as they arrive under ``input_dir``."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(input_dir)


def _resolve_raw_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[str, StructType]:
    """Return a raw table's path and the schema to read it with."""
    parquet_path, csv_path = (
        f"{folder}/raw_{name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if Location(spark, parquet_path).exists():
        return parquet_path, _SCHEMAS[name]
    if not Location(spark, csv_path).exists():
        raise FileNotFoundError(f"found neither {parquet_path} nor {csv_path}")
    missing_line_no = name == "customers" and len(read_header(spark, csv_path)) == len(
        CUSTOMER_SCHEMA
    )
    return csv_path, CUSTOMER_SCHEMA if missing_line_no else _SCHEMAS[name]
