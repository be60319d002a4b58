"""Storage for a tokenized corpus, with random access to any token without decoding others.

Documents are range-partitioned by ``doc_id`` into one file per shard. Files are split into segments
so that a task holds at most one segment's ids in memory. A segment contains a header (``FSTK``,
then the document count and encoded size as 8 bytes each), one row per document, and the ids as
directly addressable codes. The manifest lists the segments and their corpus offsets. It is written
last and only listed segments are read, so files from failed or retried tasks are harmless.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from freightstar.llm import addressable_codes
from freightstar.llm.addressable_codes import CodeReader
from freightstar.llm.files import MANIFEST, Folder, prepare_output_folder
from freightstar.llm.frames import get_shuffle_partitions, add_exclusive_prefix_sums
from freightstar.llm.text import sanitize_text
from freightstar.llm.tokenizer import TOKEN_DTYPE, TextEncoder
from freightstar.llm.workers import (
    Batches,
    unflatten_bytes,
    map_batches,
    map_rows,
    batch_by_weight,
)
from freightstar.operators.joins import lookup
from freightstar.sources.folders import Location
from freightstar.sources.scratch import temporary_table

_MAGIC = b"FSTK"
_HEADER = struct.Struct("<4sQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_SEGMENT_SCHEMA = "file string, offset long, n_documents long, n_tokens long"

# Positions are matched to segments with an equi-join on buckets of 2**22 tokens.
_SPAN_BITS = 22


class TokenStore:
    """Committed token files in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder).path
        self.segments = spark.read.parquet(f"{self._folder}/{MANIFEST}")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        encoder: TextEncoder,
        *,
        shards: int | None = None,
        segment_tokens: int = 1 << 21,
    ) -> "TokenStore":
        """Tokenize each text in full and write the ids in ascending ``doc_id`` order.

        ``shards`` defaults to the number of shuffle partitions. Null or empty text encodes to just
        the end id. Long texts are never split, so a segment may exceed ``segment_tokens``. Null ids
        sort first, ties are ordered by text, and duplicate rows are preserved. Other columns are
        ignored, and empty input produces an empty store.
        """
        spark = documents.sparkSession
        folder = prepare_output_folder(spark, folder)
        sorted_documents = (
            documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
            .repartitionByRange(shards or get_shuffle_partitions(spark), "doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        write_shard = partial(_write_shard, folder, encoder, segment_tokens)
        with temporary_table(
            spark, map_batches(sorted_documents, write_shard, _SEGMENT_SCHEMA)
        ) as segments:
            manifest = add_exclusive_prefix_sums(
                segments, ["file", "offset"], start=col("n_tokens")
            )
            manifest.write.parquet(f"{folder}/{MANIFEST}")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``."""
        repartitioned = self.segments.repartition(get_shuffle_partitions(self._spark))
        schema = "doc_id long, start long, n_tokens long, token_ids binary"
        return map_batches(
            repartitioned, partial(_read_documents, self._folder), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, or null if it is out of range."""
        position = col("position")
        start = col("start")
        last = start + col("n_tokens") - 1
        buckets = sequence(*(shiftright(bound, _SPAN_BITS) for bound in (start, last)))
        bucketed_segments = self.segments.withColumn("stretch", explode(buckets))
        requested = positions.select(position.cast("long")).distinct()
        requested = requested.withColumn("stretch", shiftright(position, _SPAN_BITS))
        joined = lookup(
            requested,
            bucketed_segments,
            "stretch",
            "left",
            position.between(start, last),
        )
        sorted_positions = joined.select(
            position, "file", "offset", start
        ).sortWithinPartitions(position)
        return map_rows(
            sorted_positions,
            partial(_read_tokens, self._folder),
            "position long, token_id long",
        )


def _write_shard(
    folder: str, encoder: TextEncoder, segment_tokens: int, batches: Batches
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return

    def encode_documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            yield from zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    filename = f"tokens-{TaskContext.get().partitionId():08d}.dac"
    segments = []
    with Folder(folder).publish(filename) as stream:
        for documents in batch_by_weight(
            encode_documents(), segment_tokens, lambda document: len(document[1])
        ):
            table = np.array(
                [(doc_id or 0, doc_id is None, len(ids)) for doc_id, ids in documents],
                _DOCUMENT_DTYPE,
            )
            tokens = np.concatenate([ids for _, ids in documents])
            counts = {"n_documents": len(table), "n_tokens": len(tokens)}
            segments.append({"file": filename, "offset": stream.tell(), **counts})
            codes = addressable_codes.encode(tokens)
            header = _HEADER.pack(_MAGIC, len(table), len(codes))
            stream.writelines([header, table.tobytes(), codes])
    yield pa.RecordBatch.from_pylist(segments)


def _read_segment_offsets(file: pa.NativeFile, offset: int) -> tuple[int, int]:
    """Validate a segment's header and return the byte offsets of its document table and codes."""
    magic, n_documents, code_bytes = _HEADER.unpack(file.read_at(_HEADER.size, offset))
    codes_offset = offset + _HEADER.size + n_documents * _DOCUMENT_DTYPE.itemsize
    if magic != _MAGIC or codes_offset + code_bytes > file.size():
        raise ValueError(f"No whole token segment starts at offset {offset}.")
    return offset + _HEADER.size, codes_offset


def _read_documents(folder: str, batches: Batches) -> Batches:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with Folder(folder).open(segment["file"]) as file:
            table_offset, codes_offset = _read_segment_offsets(file, segment["offset"])
            table = np.frombuffer(
                file.read_at(codes_offset - table_offset, table_offset), _DOCUMENT_DTYPE
            )
            tokens = CodeReader(file.read_at, codes_offset).decode()
        offsets = np.concatenate([[0], np.cumsum(table["n_tokens"], dtype=np.int64)])
        yield pa.record_batch(
            {
                "doc_id": pa.array(table["doc_id"].copy(), mask=table["no_id"].copy()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": unflatten_bytes(
                    tokens, offsets * TOKEN_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _read_tokens(folder: str, rows: Iterator[dict]) -> Iterator[tuple]:
    for (filename, offset, start), segment_rows in groupby(
        rows, itemgetter("file", "offset", "start")
    ):
        positions = map(itemgetter("position"), segment_rows)
        if filename is None:
            yield from ((position, None) for position in positions)
            continue
        with Folder(folder).open(filename) as file:
            reader = CodeReader(file.read_at, _read_segment_offsets(file, offset)[1])
            yield from ((position, reader[position - start]) for position in positions)
