"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from freightstar.llm import queries
from freightstar.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_reference_tokenizer,
    generate_text,
    get_sample_folder,
)

# Synthetic test data: one toxic text, and two texts that differ only in case and whitespace.
TOXIC_ROW = (
    5000,
    "You stupid idiot, you worthless moron, you pathetic loser and clown.",
)
NEAR_DUPLICATES = [
    (5001, generate_text(5, 200)),
    (5002, generate_text(5, 200).replace(" k", "\nK")),
]


@pytest.fixture(scope="module")
def stages(spark):
    edge_cases_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, TOXIC_ROW, *NEAR_DUPLICATES]
    )
    documents_df = queries.read_table(spark, get_sample_folder("sf0.001"), "documents")
    documents_df = documents_df.unionByName(edge_cases_df, allowMissingColumns=True)
    documents_df = materialize(
        documents_df.withColumns({name: lit(1) for name in ("row", "size", "length")})
    )
    results = {"input": documents_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, get_sample_folder()))
        results[name] = documents_df.collect()
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_filter_stages_return_unmodified_subset_of_input(stages):
    results = list(stages.values())
    for before, after in zip(results, results[1:4]):
        assert Counter(after) < Counter(before)
        assert len(after) > 0.8 * len(before)
    assert {tuple(rows[0].asDict()) for rows in results[:5]} == {
        tuple(results[0][0].asDict())
    }


def test_filter_stages_remove_toxic_duplicate_and_near_duplicate_rows(stages):
    assert ids(stages["toxicity"]) & {5000, 5001, 5002} == {5001, 5002}
    texts = sorted(row.text or "" for row in stages["exact_dedup"])
    assert texts == sorted({row.text or "" for row in stages["toxicity"]})
    assert ids(stages["simhash_near_dedup"]) & {5001, 5002} == {5001}


def test_source_mixing_increases_word_count_by_50_percent(stages):
    before, after = (
        sum(len((row.text or "").encode().split()) for row in stages[name])
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert after == pytest.approx(1.5 * before, rel=0.005)


def test_packing_preserves_token_counts(stages):
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected_counts = Counter()
    packed_counts = Counter()
    for row in stages["source_mixing"]:
        expected_counts[row.doc_id] += (
            len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
    for row in stages["best_fit_packing"]:
        packed_counts[row.doc_id] += row.length
    assert packed_counts == expected_counts


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, get_sample_folder(), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
