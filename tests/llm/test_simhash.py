"""Tests for the Hamming distance join and SimHash near-duplicate detection."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64

from freightstar.llm import queries
from freightstar.llm.hamming_join import find_pairs_within_distance
from freightstar.llm.simhash import drop_near_duplicates, near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted

BASE_WORDS = generate_text(7, 900).split()
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, " ".join(BASE_WORDS[: 900 - 2 * doc_id])) for doc_id in range(25)),
    (30, "ÉCOLE Of  THE\nplain"),
    (31, "École of the plain"),
    (32, "école of the plain"),
]


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    for (doc_id, _), fingerprint, members in zip(rows, fingerprints, clusters):
        yield doc_id, fingerprint, min(
            {rows[i][0] for i in members} - {None}, default=None
        )


def test_simhash_of_single_shingle_matches_spark_xxhash64(spark):
    [(expected_hash,)] = spark.range(1).select(xxhash64(lit("naïve b c"))).collect()
    assert simhash(" Naïve\tB\nc".encode(), 3) == expected_hash


@pytest.mark.parametrize("distance, crowd", [(2, 1024), (2, 6), (1, 1024), (5, 60)])
def test_hamming_join_matches_brute_force(cluster, distance, crowd):
    rng = random.Random(distance)
    centres = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 5, 20, 21, 31, 32, 40, 42, 43, 62, 63]
    bit_flips = (rng.sample(flippable_bits, rng.randint(0, 6)) for _ in range(600))
    unsigned = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    fingerprints_df = create_df(cluster, "fingerprint long", zip(fingerprints))
    assert set(
        collect_sorted(
            find_pairs_within_distance(fingerprints_df, distance, crowd=crowd)
        )
    ) == {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_clusters_match_brute_force(spark):
    clusters_df = near_duplicates(
        create_documents_df(spark, ROWS, "fingerprint", "component", "row_id")
    )
    unsigned_rows = (
        (doc_id, value % 2**64, cluster_id)
        for doc_id, value, cluster_id in clusters_df.collect()
    )
    expected = sort_rows(brute_force_clusters(ROWS))
    assert sort_rows(unsigned_rows) == expected
    assert (
        len({cluster_id for *_, cluster_id in expected})
        < len({value for _, value, _ in expected}) - 5
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rows = [row for row in ROWS if row[0] != 1006]
    representative_ids = {cluster_id for *_, cluster_id in brute_force_clusters(rows)}
    expected = {
        (*row, "extra")
        for row in rows
        if row[0] in representative_ids and row != (None, None)
    }
    assert collect_sorted(
        drop_near_duplicates(create_documents_df(spark, rows, "row"))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark):
    expected = brute_force_clusters(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    assert collect_sorted(
        queries.simhash_groups(spark, get_sample_folder("sf0.001"))
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )
