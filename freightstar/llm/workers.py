"""Utilities for running code in Spark's Python workers."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightstar.llm.files import Folder
from freightstar.sources.scratch import create_scratch_folder

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text, so tasks limit their batch size.
MAX_BATCH_BYTES = 1 << 20

_ROW_BYTES = 256
_ship_lock = Lock()
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the application's Python workers."""
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id not in _shipped:
            _add_library_archive(spark)
            _shipped.add(app_id)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, split to about ``MAX_BATCH_BYTES``."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(_split_batches(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order, streaming in batches to bound memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def estimate_row_bytes(row: tuple) -> int:
        return _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )

    def process_partition(batches: Batches) -> Batches:
        output_rows = func(row for batch in batches for row in batch.to_pylist())
        for chunk in batch_by_weight(output_rows, MAX_BATCH_BYTES, estimate_row_bytes):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def make_batched_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF that applies ``func`` to size-limited batches of values."""
    ship_library(spark)

    def run(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays([func(chunk) for chunk in split_batch(values)])
        _release_memory()
        return result

    return arrow_udf(run, return_type)


def batch_by_weight(
    items: Iterable[Item], target_weight: int, get_weight: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as it reaches ``target_weight``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += get_weight(item)
        if weight >= target_weight:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_batch(batch: pa.RecordBatch | pa.Array) -> Iterator:
    """Recursively halve a batch until each slice fits in ``MAX_BATCH_BYTES`` or is a single row."""
    if len(batch) > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def _split_batches(batches: Batches) -> Batches:
    return (chunk for batch in batches for chunk in split_batch(batch))


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory to the operating system.

    Spark reuses workers across tasks, so an idle worker would otherwise retain its peak memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _add_library_archive(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    name = f"{package.name}-workers.zip"
    with Folder(folder).publish(name) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
