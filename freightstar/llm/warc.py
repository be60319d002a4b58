"""Write web pages as sharded WARC archives whose bytes depend only on the rows and the settings.

Records are range-partitioned by ``page_id`` into sorted shards of similar payload size. Each
shard's task rolls over to a new file at a compressed size limit, and publishes a file under its
final name only once it is complete. The manifest is written last and is the source of truth for
readers. Writes are idempotent: a retried task writes the same bytes under the same names.
"""

import gzip
import hashlib
import json
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    first,
    floor,
    from_json,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)

from freightstar.llm.files import MANIFEST, Folder, prepare_output_folder
from freightstar.llm.frames import (
    null_safe_skew_join,
    get_shuffle_partitions,
    add_exclusive_prefix_sums,
)
from freightstar.llm.text import sanitize_text
from freightstar.llm.warc_records import (
    PageKey,
    build_info_record,
    build_page_record,
    read_page_records,
)
from freightstar.llm.workers import map_rows
from freightstar.sources.folders import Location
from freightstar.sources.scratch import temporary_table

_MANIFEST_SCHEMA = (
    "file string, n_records long, n_bytes long, sha256 string,"
    " first_page_id long, last_page_id long"
)
_RECORD_SCHEMA = (
    "file string, page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    shards: int | None = None,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id (then URL) becomes the response record and the rest, including duplicate rows, become
    revisit records. ``shards`` defaults to the number of shuffle partitions. A file exceeds
    ``max_file_bytes`` only if it contains a single oversized page.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. A null id sorts
    first and is omitted from the header. Other columns are ignored. Empty input writes no archive.
    """
    spark = pages.sparkSession
    folder = prepare_output_folder(spark, folder)
    payload = sanitize_text("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    sizes = records.withColumn("size", length("payload").cast("long")).drop("payload")
    with temporary_table(spark, sizes) as index:
        boundaries = _compute_shard_boundaries(
            index, shards or get_shuffle_partitions(spark)
        )
        duplicates = _find_duplicate_payloads(
            index.filter(col("size") >= min_revisit_bytes)
        )
        write_shards = partial(_write_shards, folder, max_file_bytes, date)
        files = map_rows(
            _sort_into_shards(records, duplicates, boundaries),
            write_shards,
            _MANIFEST_SCHEMA,
        )
        with temporary_table(spark, files) as manifest:
            manifest.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archive's name, page record count, size, SHA-256 and page id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read page records from the manifest's archives. A corrupt or truncated file fails the job."""
    files = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return map_rows(
        files, partial(_read_files, Location(spark, folder).path), _RECORD_SCHEMA
    )


def _compute_shard_boundaries(index: DataFrame, shards: int) -> list[int]:
    """Return the starting id of each shard after the first, using exact totals for determinism."""
    weight = col("size") + _HEADER_BYTES
    page_weights = index.filter(col("page_id").isNotNull()).select(
        "page_id", weight.alias("weight")
    )
    total = page_weights.agg(F.sum("weight")).first()[0] or 1
    offsets = add_exclusive_prefix_sums(
        page_weights, ["page_id", "weight"], before=col("weight")
    )
    shard_starts = offsets.groupBy(floor(col("before") / total * shards)).agg(
        F.min("page_id")
    )
    return sorted({start_id for _, start_id in shard_starts.collect()})[1:]


def _find_duplicate_payloads(index: DataFrame) -> DataFrame:
    """Map each page with a duplicated payload to the ``original`` record that will store it."""
    originals = (
        index.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return null_safe_skew_join(index, originals, "content").select(
        "page_id", "content", "original"
    )


def _sort_into_shards(
    records: DataFrame, duplicates: DataFrame, boundaries: list[int]
) -> DataFrame:
    """Sort records into one partition per shard, adding their ``original`` and ``copy`` number.

    The rows of ``duplicates`` are unioned in and sorted just ahead of their pages rather than
    joined, so payloads are shuffled only once and never partitioned by content hash.
    """
    page_key = ["shard", "page_id", "content"]
    sort_order = [col("url").desc_nulls_first()]
    running_window = (
        Window.partitionBy(*page_key)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        records.unionByName(duplicates, allowMissingColumns=True)
        .withColumn("shard", _bisect_boundaries(col("page_id"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumns(
            {
                "original": first("original").over(running_window),
                "copy": F.count("url").over(running_window) - 1,
            }
        )
        .filter(col("url").isNotNull())
        .sortWithinPartitions(*page_key, *sort_order)
    )


def _bisect_boundaries(key: Column, boundaries: list[int]) -> Column:
    """Count the sorted boundaries less than or equal to ``key``, using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<long>")
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(pos: Column, step: Column) -> Column:
        return when(
            try_element_at(boundary_array, pos + step) <= key, pos + step
        ).otherwise(pos)

    return aggregate(steps, lit(0), advance)


def _write_shards(
    folder: str, max_file_bytes: int, date: str, rows: Iterator[dict]
) -> Iterator[tuple]:
    for shard, pages in groupby(rows, itemgetter("shard")):
        records = ((row["page_id"], _serialize_row(row, date)) for row in pages)
        page_id, record = next(records)
        for part in count():
            file_name = f"pages-{shard:06d}-{part:05d}.warc.gz"
            with Folder(folder).publish(file_name) as stream:
                info_record = build_info_record(file_name, date)
                size, checksum = stream.write(info_record), hashlib.sha256(info_record)
                n_records, first_id = 0, page_id
                while record and (
                    not n_records or size + len(record) <= max_file_bytes
                ):
                    size += stream.write(record)
                    checksum.update(record)
                    n_records, last_id = n_records + 1, page_id
                    page_id, record = next(records, (None, None))
            yield file_name, n_records, size, checksum.hexdigest(), first_id, last_id
            if not record:
                break


def _serialize_row(row: dict, date: str) -> bytes:
    page = PageKey(row["page_id"], row["url"], row["content"], row["copy"])
    original = row["original"] and PageKey(**row["original"], content=row["content"])
    return build_page_record(
        page, row["payload"], date, None if original == page else original
    )


def _read_files(folder: str, files: Iterator[dict]) -> Iterator[tuple]:
    for name, expected_count in map(itemgetter("file", "n_records"), files):
        actual_count = 0
        with Folder(folder).open(name) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            for actual_count, record in enumerate(read_page_records(stream), 1):
                yield name, *record
        if actual_count != expected_count:
            raise ValueError(
                f"{name} holds {actual_count} page records instead of {expected_count}."
            )
