"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

Duplicates are found with suffix indexes built column by column (see ``column_bwt``). This takes
one pass per column, so it requires short strings and collections of bounded size. Texts are
therefore split into overlapping pieces such that equal windows always fall in pieces with the same
anchor (see ``anchors``), and pieces that share an anchor are indexed together:

1. A piece with a unique anchor cannot contain a duplicate and is never shuffled.
2. Byte-identical pieces are counted rather than indexed individually; they are full duplicates.
3. Pieces of a skewed anchor, common at the edges of boilerplate, are split again with longer
   anchors. At the last level the anchor is the whole window, so no collection grows with the corpus.
4. Bytes beyond the longest match around the anchor cannot be in a duplicate and are not indexed.

Hashes are only used to partition pieces. Windows are always compared by their bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from freightstar.functions import let
from freightstar.llm.anchors import split_into_pieces
from freightstar.llm.column_bwt import (
    MAX_STRING_LENGTH,
    build_indexes,
    find_shared_prefix_runs,
)
from freightstar.llm.files import Folder
from freightstar.llm.frames import ROW_KEY, get_shuffle_partitions, row_key_columns
from freightstar.llm.text import sanitize_text
from freightstar.llm.workers import (
    Batches,
    flatten_bytes,
    map_batches,
    map_rows,
    batch_by_weight,
)
from freightstar.operators.combine import union_tables
from freightstar.operators.joins import lookup
from freightstar.session import session_defaults
from freightstar.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_table,
)

# A text is a document, or a piece of one starting at byte offset ``origin``. Windows are stored as
# ranges of start offsets, ``[start, stop)``, always relative to the beginning of the document.
_TEXT_KEY_COLUMNS = [*ROW_KEY, "origin"]
_WINDOW_COLUMNS = [*ROW_KEY, "start", "stop"]

_PIECES_PER_COLLECTION = 512
_PIECES_PER_FILE = 10_000

# Bytes from this value up never occur in UTF-8, so ten of them can encode the digits of a tag.
_FIRST_NON_TEXT_BYTE = 0xF5

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _IndexEntry(NamedTuple):
    """A string to index, its effective window length, and its source piece.

    The string omits the first ``skipped`` bytes of the piece.
    """

    string: bytes
    window: int
    piece: dict
    skipped: int = 0


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, *, crowd_pieces: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position.

    Texts are compared as UTF-8 bytes. Occurrences may overlap within a document, but never span
    documents. All occurrences are removed, including the first. Anchors with more than
    ``crowd_pieces`` pieces are split further to limit skew, which does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as an array
    of ``start`` and ``stop``, and the ``kept`` bytes, which may begin or end mid-character. Null text
    is treated as empty. Rows with null or duplicate ids are separate documents, so duplicate rows
    match each other. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < 3 * min_bytes <= MAX_STRING_LENGTH:
        raise ValueError(f"min_bytes must be from 1 to {MAX_STRING_LENGTH // 3}.")
    keyed = documents.select(
        col("doc_id").cast("long"),
        *row_key_columns(),
        sanitize_text().cast("binary").alias("data"),
    )
    initial_columns = {"origin": lit(0).cast("long"), "copies": lit(1).cast("long")}
    choices = sorted(
        {max(min_bytes * 3 // 8, 1), max(min_bytes // 25, 1), 1}, reverse=True
    )
    with session_defaults(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        windows = _find_duplicate_windows(
            keyed.withColumns(initial_columns), min_bytes, choices, crowd_pieces
        )

    ranges = sort_array(collect_list(array("start", "stop"))).alias("windows")
    with_windows = keyed.join(windows.groupBy(ROW_KEY).agg(ranges), ROW_KEY, "left")
    return map_rows(
        with_windows.select("doc_id", "data", "windows"),
        partial(_remove_windows, min_bytes),
        "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary",
    )


def _find_duplicate_windows(
    texts: DataFrame, window: int, choices: Sequence[int], crowd_pieces: int
) -> DataFrame:
    """Find windows that occur more than once, counting each text ``copies`` times."""
    spark = texts.sparkSession
    anchored = map_batches(
        texts.select(*_TEXT_KEY_COLUMNS, "copies", "data"),
        partial(_compute_anchors, window, choices[0]),
        "row_id long, row_hash long, origin long, start long, stop long,"
        " anchor long, hits long, place long",
    )
    with temporary_table(spark, anchored) as anchors:
        candidates = materialize(
            _find_candidate_pieces(anchors, crowd_pieces if choices[1:] else None)
        )

    with temporary_table(
        spark, _deduplicate_pieces(texts, candidates, window)
    ) as pieces:
        singletons = pieces.filter("copies = 1").select(
            *ROW_KEY, col("origin").alias("start")
        )
        candidate_windows = candidates.select(*ROW_KEY, inline("pieces")).select(
            _WINDOW_COLUMNS
        )
        exact_duplicates = candidate_windows.join(
            singletons, [*ROW_KEY, "start"], "left_anti"
        )
        index_matches = _index_pieces(pieces.filter("NOT crowded"), window, choices[0])
        results = [materialize(exact_duplicates.unionByName(index_matches))]
        if not pieces.filter("crowded AND copies = 1").isEmpty():
            skewed_pieces = pieces.filter("crowded")
            results.append(
                _find_duplicate_windows(
                    skewed_pieces, window, choices[1:], crowd_pieces
                )
            )
    return union_tables(results)


def _find_candidate_pieces(anchors: DataFrame, crowd_pieces: int | None) -> DataFrame:
    """Collect each text's ``pieces`` whose anchor occurs more than once across all texts."""
    is_skewed = count("*") > crowd_pieces if crowd_pieces else lit(False)
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("hits").alias("all_hits"), is_skewed.alias("crowded"))
        .filter("all_hits > 1")
    )
    pieces = collect_set(struct("start", "stop", "anchor", "place", "crowded")).alias(
        "pieces"
    )
    return (
        lookup(anchors, shared_anchors, "anchor").groupBy(_TEXT_KEY_COLUMNS).agg(pieces)
    )


def _deduplicate_pieces(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract distinct candidate pieces as texts, each with a ``copies`` count and one location."""

    def with_bytes(data: Column, piece: Column) -> Column:
        position = piece.start - col("origin") + 1
        length = piece.stop - piece.start + window - 1
        return piece.withField("data", substring(data, position, length))

    extracted = let(
        col("data"),
        lambda data: transform("pieces", lambda piece: with_bytes(data, piece)),
    )
    return (
        texts.select(*_TEXT_KEY_COLUMNS, "copies", "data")
        .join(candidates, _TEXT_KEY_COLUMNS)
        .select(*ROW_KEY, "copies", inline(extracted))
        .withColumnRenamed("start", "origin")
        .groupBy("anchor", "place", "crowded", "data")
        .agg(
            F.sum("copies").alias("copies"),
            *(first(name).alias(name) for name in _TEXT_KEY_COLUMNS),
        )
    )


def _index_pieces(pieces: DataFrame, window: int, choices: int) -> DataFrame:
    spark = pieces.sparkSession
    return map_rows(
        pieces.repartition(
            get_shuffle_partitions(spark), "anchor"
        ).sortWithinPartitions("anchor"),
        partial(
            _find_shared_windows,
            create_scratch_folder(spark, "suffixes"),
            window,
            choices,
        ),
        "row_id long, row_hash long, start long, stop long",
    )


def _compute_anchors(window: int, choices: int, batches: Batches) -> Batches:
    for batch in batches:
        pieces = split_into_pieces(*flatten_bytes(batch["data"]), window, choices)
        texts = {
            name: batch[name].to_numpy()[pieces.text]
            for name in (*_TEXT_KEY_COLUMNS, "copies")
        }
        hits = pieces.hits * texts.pop("copies")
        origin = texts["origin"]
        windows = {"start": origin + pieces.start, "stop": origin + pieces.stop}
        anchors = {"anchor": pieces.anchor, "hits": hits, "place": pieces.place}
        yield pa.record_batch(texts | windows | anchors)


def _find_shared_windows(
    folder: str, window: int, choices: int, pieces: Iterator[dict]
) -> Iterator[tuple]:
    """Index anchor groups with single-copy pieces and yield those pieces' duplicate windows."""
    groups = (list(group) for _, group in groupby(pieces, itemgetter("anchor")))
    unresolved = (
        group for group in groups if any(piece["copies"] == 1 for piece in group)
    )
    for batch in batch_by_weight(unresolved, _PIECES_PER_FILE, len):
        entries = [
            _build_index_entries(group, i, window, choices)
            for i, group in enumerate(batch)
        ]
        entries = [
            group
            for group in entries
            if any(entry.piece["copies"] == 1 for entry in group)
        ]
        if not entries:
            continue
        entries.sort(key=lambda group: max(len(entry.string) for entry in group))
        collections = [
            list(chain(*chunk))
            for chunk in batch_by_weight(entries, _PIECES_PER_COLLECTION, len)
        ]
        strings = [[entry.string for entry in collection] for collection in collections]
        for index, collection in zip(
            build_indexes(strings, Folder(folder)), collections
        ):
            lengths, prefix_lengths = np.transpose(
                [(len(entry.string), entry.window) for entry in collection]
            )
            for i, start, stop in np.transpose(
                find_shared_prefix_runs(index, lengths, prefix_lengths)
            ).tolist():
                if (piece := collection[i].piece)["copies"] == 1:
                    row_id, row_hash, origin = itemgetter(*_TEXT_KEY_COLUMNS)(piece)
                    origin += collection[i].skipped
                    yield row_id, row_hash, origin + start, origin + stop


def _build_index_entries(
    group: list[dict], group_id: int, window: int, choices: int
) -> list[_IndexEntry]:
    """Build index entries for an anchor's pieces, replacing their common substring with a short tag.

    Indexing cost is quadratic in string length, and the anchor substring makes up most of a piece.
    If it is identical in all pieces, it is replaced with a group tag. Tag bytes never occur in text,
    so window equality is preserved. Equal windows then have the tag at the same offset, so each
    side is truncated to its longest match with another piece.
    """
    anchor_size = window - choices + 1
    anchored = list(map(itemgetter("data", "place"), group))
    if len({data[pos : pos + anchor_size] for data, pos in anchored}) > 1 or any(
        pos < 0 for _, pos in anchored
    ):
        return [_IndexEntry(piece["data"], window, piece) for piece in group]
    tag = bytes(_FIRST_NON_TEXT_BYTE + int(digit) for digit in f"{group_id:04d}")
    left_contexts = _truncate_to_shared_prefixes(
        [data[:pos][::-1] for data, pos in anchored]
    )
    right_contexts = _truncate_to_shared_prefixes(
        [data[pos + anchor_size :] for data, pos in anchored]
    )
    return [
        _IndexEntry(
            left[::-1] + tag + right,
            window - anchor_size + len(tag),
            piece,
            pos - len(left),
        )
        for (_, pos), left, right, piece in zip(
            anchored, left_contexts, right_contexts, group
        )
        if len(left) + anchor_size + len(right) >= window
    ]


def _truncate_to_shared_prefixes(texts: list[bytes]) -> list[bytes]:
    """Truncate each text to its longest common prefix with any other text."""
    lengths = [0] * len(texts)
    for prev, curr in pairwise(sorted(range(len(texts)), key=texts.__getitem__)):
        size = min(len(texts[prev]), len(texts[curr]))
        diff_bits = int.from_bytes(texts[prev][:size]) ^ int.from_bytes(
            texts[curr][:size]
        )
        lengths[curr] = size - (diff_bits.bit_length() + 7) // 8
        lengths[prev] = max(lengths[prev], lengths[curr])
    return [text[:length] for text, length in zip(texts, lengths)]


def _remove_windows(window: int, documents: Iterator[dict]) -> Iterator[tuple]:
    for doc_id, data, windows in map(
        itemgetter("doc_id", "data", "windows"), documents
    ):
        boundaries: list[int] = []
        for start, stop in windows or ():
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], stop + window - 1)
            else:
                boundaries += start, stop + window - 1
        kept_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], len(data)])
        kept_bytes = b"".join(data[start:stop] for start, stop in kept_ranges)
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes
