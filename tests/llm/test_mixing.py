"""Tests for capped source targets, Sainte-Laguë apportionment and source mixing."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import length, lit

from freightstar.llm import queries
from freightstar.llm.apportionment import allocate_sainte_lague
from freightstar.llm.mixing import SourceMix
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text
from tests.support import create_df, collect_sorted

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 9 + ["Books", "books", None, "é", "news", "news"]
ROWS = [
    *(
        (doc_id, generate_text(doc_id, 20 + doc_id % 90), source)
        for doc_id, source in zip(range(300), cycle(SOURCES))
    ),
    *((doc_id, text, "web") for doc_id, text in EDGE_CASE_ROWS),
    (2000, None, "blank"),
]


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights, total, max_repeats):
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (total * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = [
            source
            for source in remaining
            if remaining[source] * scale > max_repeats * sizes[source]
        ]
        for source in capped or list(remaining):
            targets[source] = min(
                remaining.pop(source) * scale, max_repeats * sizes[source]
            )
    return targets


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


@pytest.fixture(scope="module")
def mix(spark):
    conflicting_columns = {
        name: lit("extra") for name in ("size", "lap", "row", "number")
    }
    documents_df = create_df(spark, DOCUMENT_SCHEMA, ROWS).withColumn(
        "n_chars", length("text")
    )
    return queries.weighted_mix(documents_df.withColumns(conflicting_columns))


def test_sainte_lague_allocates_each_seat_to_highest_quotient(spark):
    shares = {0: 53.0, 1: 24.0, 2: 24.0, 3: 0.001, 4: 0.0, 5: 8.0}
    seat_counts, expected = Counter(), []
    for turn in range(10_000):
        party = max(
            shares,
            key=lambda party: (shares[party] / (2 * seat_counts[party] + 1), -party),
        )
        expected.append((turn, party, seat_counts[party]))
        seat_counts[party] += 1
    seats_df = allocate_sainte_lague(
        create_df(spark, "party long, share double", shares.items()), 10_000
    )
    assert collect_sorted(seats_df, "turn", "party", "seat") == expected


def test_sampled_words_per_source_are_within_one_block_of_target(mix):
    sizes = sum_by_key((source, count_words(text)) for _, text, source in ROWS)
    weights = zip([*sorted(sizes.keys() - {None}), None], cycle([3, 1, 2]))
    targets = reference_targets(sizes, dict(weights), 1.5, 2)
    rows = mix.summary().collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (doc_id, count_words(text)) for doc_id, text, _ in ROWS
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_words = sum_by_key((row.source, row.taken) for row in rows)
    assert sampled_words == pytest.approx(targets, abs=mix.block_words)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)


def test_mixed_documents_contain_exactly_the_sampled_words(mix):
    mixed_rows = mix.documents().collect()
    sampled_words = sum_by_key(collect_sorted(mix.summary(), "doc_id", "taken"))
    assert (
        sum_by_key((row.doc_id, count_words(row.text)) for row in mixed_rows)
        == +sampled_words
    )
    assert all(
        row.n_chars == len(row.text) and row[4:] == ("extra",) * 4 for row in mixed_rows
    )
    partial_documents = [row for row in mixed_rows if row[:3] not in ROWS]
    assert max(Counter(row.source for row in partial_documents).values()) <= 2
    assert all(
        any(row.text in text for doc_id, text, _ in ROWS if text)
        for row in partial_documents
    )


def test_shards_have_full_blocks_and_are_deterministic_given_rows_and_seed(spark):
    weight_rows = [
        ("web", 3.0),
        ("news", 1.0),
        (None, 1.0),
        ("books", 0.0),
        ("é", None),
        ("gone", 9.0),
    ]
    weights_df = create_df(spark, "source string, weight double", weight_rows)

    def build_mix(rows, seed):
        documents_df = create_df(spark, DOCUMENT_SCHEMA, rows)
        return SourceMix(
            documents_df,
            weights_df,
            total=0.25,
            block_words=50,
            shard_blocks=10,
            seed=seed,
        )

    baseline_mix = build_mix(ROWS[:300], seed=1)
    spans = collect_sorted(baseline_mix.spans)
    assert set(
        sum_by_key((block, words) for _, block, *_, words in spans).values()
    ) == {50}
    quotas = collect_sorted(baseline_mix.quotas)
    full_shard_quotas = {
        (source, blocks) for shard, source, blocks in quotas if shard < quotas[-1][0]
    }
    assert full_shard_quotas == {("web", 6), ("news", 2), (None, 2)}
    assert collect_sorted(build_mix(ROWS[299::-1], seed=1).spans) == spans
    assert collect_sorted(build_mix(ROWS[:300], seed=2).spans) != spans


def test_empty_input_returns_empty_mix(spark):
    empty_mix = queries.weighted_mix(create_df(spark, DOCUMENT_SCHEMA, []))
    assert empty_mix.summary().collect() == empty_mix.documents().collect() == []
