"""Pack documents into fixed-length training sequences while minimising padding."""

from collections import defaultdict
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructType

from freightstar.llm.bin_completion import pack_bins
from freightstar.llm.text import sanitize_text
from freightstar.llm.tokenizer import TOKEN_DTYPE, TextEncoder
from freightstar.llm.workers import Batches, unflatten_bytes, map_batches, ship_library
from freightstar.operators.ordering import add_surrogate_keys

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenize_and_split(
    documents_df: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize each text in full, then split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` within the document, ``length`` and ``token_ids``. A
    null or empty text produces one piece containing the end token. Rows are split independently,
    even with null or duplicate ids. Other columns are ignored.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_batches(
        texts_df, partial(_tokenize_and_split_batches, encoder, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    *,
    pool_size: int = 32_768,
    search_steps: int = 2_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Pieces are distributed round-robin into pools of at most ``pool_size``, which bounds the work
    per task regardless of ids and lengths. Each pool is packed by bin completion, with a search
    budget of one candidate per sequence in the best-fit solution plus ``search_steps``. The budget
    limits the improvement over best fit but never affects which pieces are packed.

    Every row, including duplicates, is packed once and keeps its other columns. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a ``length`` is
    null or not between 1 and ``capacity``. Empty input produces an empty result.
    """
    ship_library(pieces_df.sparkSession)
    pieces_df = pieces_df.drop("sequence_id", "offset")
    numbered_df = add_surrogate_keys(
        pieces_df.select(struct("*").alias("row"), "length"), "number", 0
    )
    has_valid_length = col("length").between(1, capacity)
    num_pieces, num_valid = numbered_df.agg(
        count("*"), count_if(has_valid_length)
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}."
        )
    num_pools = max(-(-num_pieces // pool_size), 1)

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        sequence_indices, offsets = _pack_pool(
            pool["length"].to_pylist(), capacity, search_steps
        )
        sequence_ids = sequence_indices * num_pools + key[0].as_py()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = StructType([numbered_df.schema["row"]])
    output_schema = output_schema.add("sequence_id", LongType()).add(
        "offset", LongType()
    )
    return (
        numbered_df.withColumn("pool", col("number") % num_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``doc_ids``, ``offsets`` and ``token_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _tokenize_and_split_batches(
    encoder: TextEncoder, capacity: int, batches: Batches
) -> Batches:
    for batch in batches:
        token_ids, doc_offsets = encoder.encode(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "token_ids": unflatten_bytes(
                    token_ids, piece_offsets * TOKEN_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _pack_pool(
    lengths: list[int], capacity: int, search_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset for each piece in a pool."""
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_index, bin_lengths in enumerate(
        pack_bins(lengths, capacity, search_steps)
    ):
        for length, offset in zip(bin_lengths, accumulate(bin_lengths, initial=0)):
            row_index = rows_by_length[length].pop()
            sequence_indices[row_index], offsets[row_index] = sequence_index, offset
    return sequence_indices, offsets
