"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from freightstar.llm.frames import ROW_KEY, fetch_rows, row_key_columns
from freightstar.llm.hamming_join import find_pairs_within_distance
from freightstar.llm.text import sanitize_text
from freightstar.llm.workers import make_batched_udf
from freightstar.operators.components import connected_components
from freightstar.operators.joins import lookup
from freightstar.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text shorter than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are connected if they differ in at most ``distance`` bits. They are deduplicated
    before the search, so exact duplicates do not add to its cost.

    Null and blank texts have fingerprint 0 and are matched normally. Texts are never truncated.
    Duplicate rows and rows with duplicate ids each produce an output row. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns an empty result.
    """
    fingerprints, representatives = _find_representatives(
        documents, shingle_words, distance
    )
    component_id = col("leader.doc_id").alias("component_id")
    return lookup(fingerprints, representatives, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicates`` component, choosing the smallest id."""
    _, representatives = _find_representatives(documents, shingle_words, distance)
    row_keys = representatives.select("leader.*").select(ROW_KEY).distinct()
    return fetch_rows(documents, row_keys).select("row.*")


def _find_representatives(
    documents: DataFrame, shingle_words: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each distinct fingerprint's representative row (``leader``)."""
    hash_texts = partial(_hash_texts, shingle_words)
    simhash_udf = make_batched_udf(documents.sparkSession, hash_texts, "long")
    fingerprint = simhash_udf(sanitize_text().cast("binary")).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", *row_key_columns(), fingerprint)
    )

    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_pairs_within_distance(distinct, distance)
    ).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return fingerprints, lookup(labelled, representatives, "component").select(
        "fingerprint", "leader"
    )


def _hash_texts(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )
