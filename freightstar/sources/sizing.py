"""Scale the partition count with the input size to keep task sizes bounded.

Spark sizes tasks in compressed bytes. Narrow numeric rows take ten times that space in a sort or
hash table, so with default settings one task gets millions of rows, and a skewed key is split only
once it exceeds ten million rows.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, partial, wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from freightstar.session import session_defaults
from freightstar.sources.folders import Location
from freightstar.sources.scratch import materialize

Query = Callable[[SparkSession, str], DataFrame]

# Inputs up to this size do not produce oversized tasks, regardless of configuration.
SMALL_INPUT_BYTES = 32 << 20

_INPUT_BYTES_PER_PARTITION = 8 << 20
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to the input size and cap task sizes.

    Session settings that specify smaller tasks or more partitions are preserved.
    """
    with ExitStack() as stack:
        if input_bytes > SMALL_INPUT_BYTES:
            min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            num_partitions = max(
                min_partitions, input_bytes // _INPUT_BYTES_PER_PARTITION
            )
            partition_conf = {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    num_partitions
                )
            }
            stack.enter_context(session_defaults(spark, partition_conf))
            for key, max_bytes in _TASK_BYTES.items():
                current_value = spark.conf.get(key, None)
                if current_value is None:
                    stack.enter_context(session_defaults(spark, {key: str(max_bytes)}))
                elif _bytes(current_value) > max_bytes:
                    stack.callback(spark.conf.set, key, current_value)
                    spark.conf.set(key, str(max_bytes))
        yield


def sized_to_input(query: Query) -> Query:
    """Wrap a query to run in ``bounded_tasks`` and materialize its result if the input is large."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        size = get_folder_bytes(spark, data_dir)
        if size <= SMALL_INPUT_BYTES:
            return query(spark, data_dir)
        with bounded_tasks(spark, size):
            return materialize(query(spark, data_dir), compact=True)

    return wrapper


def get_folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of a folder's raw tables, or of all its contents if it has none."""
    location = Location(spark, folder)
    return location.size("raw_*") or location.size("*")


def get_input_file_bytes(*dfs: DataFrame) -> int:
    """Return the total size in bytes of the DataFrames' distinct input files."""
    get_location = cache(partial(Location, dfs[0].sparkSession))
    files = {unquote(file).rpartition("/") for df in dfs for file in df.inputFiles()}
    return sum((get_location(folder) / name).size() for folder, _, name in files)


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
