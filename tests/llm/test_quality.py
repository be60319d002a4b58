"""Tests for heuristic quality metrics and likelihood-ratio scoring."""

import math
import re
from collections import Counter

import pytest

from freightstar.llm import queries
from freightstar.llm.quality import LikelihoodRatio, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    get_sample_folder,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_base_counts_match_reference_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a"),
        (2, "x <b>\n\n \nx <b>\n\n \nx <b>\r\n#*$%&| 🙂"),
        (3, " ".join(map(str, [*range(15), *range(45)]))),
        (4, " ".join(map(str, [*range(15), *range(44)]))),
        (5, "la " * 20_000),
    ]
    documents_df = create_documents_df(spark, rows, "score", "n_words", "kept", "note")
    scored_df = score_quality(
        documents_df, LikelihoodRatio.fit(documents_df, documents_df.limit(0))
    )
    assert collect_sorted(scored_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (doc_id, *expected_base_counts(text or "")) for doc_id, text in rows
    )
    assert set(collect_sorted(scored_df, "score", "base_failed", "kept", "note")) == {
        (0, False, True, "extra"),
        (0, True, False, "extra"),
    }


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    n_buckets = 5003
    good_row = (1, "fine day")
    bad_row = (2, "buy buy")
    trusted_df = create_documents_df(spark, [good_row] * 300)
    raw_df = trusted_df.union(create_documents_df(spark, [bad_row] * 100))

    def log_ratio(raw_count, trusted_count):
        return math.log((trusted_count + 10) / (raw_count * 900 / 1200 + 10))

    model = LikelihoodRatio.fit(raw_df, trusted_df, n_buckets)
    scored_df = score_quality(
        create_documents_df(spark, [good_row, bad_row]), model, threshold=0, min_words=1
    )
    assert collect_sorted(scored_df, "doc_id", "score", "kept") == [
        (1, pytest.approx(log_ratio(300, 300), abs=1e-6), True),
        (
            2,
            pytest.approx((2 * log_ratio(200, 0) + log_ratio(100, 0)) / 3, abs=1e-6),
            False,
        ),
    ]


def test_separates_high_and_low_quality_held_out_documents(spark):
    documents_df, labels_df = (
        queries.read_table(spark, get_sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labelled_df = documents_df.join(labels_df, "doc_id")
    model = LikelihoodRatio.fit(
        documents_df, labelled_df.filter("quality = 1 AND doc_id % 4 > 0")
    )
    held_out_df = labelled_df.filter("doc_id % 4 = 0")
    scored_df = score_quality(held_out_df, model, min_words=20, max_repeat_percent=100)
    confusion_matrix = Counter(
        collect_sorted(scored_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        score_quality(empty_df, LikelihoodRatio.fit(empty_df, empty_df)).collect() == []
    )


def test_query_computes_base_counts_without_shuffle_or_python_udfs(spark):
    result_df = queries.quality_verdicts(spark, get_sample_folder())
    assert collect_sorted(result_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (doc_id, *expected_base_counts(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
    plan = get_physical_plan(result_df.filter("kept"))
    assert plan.count("regexp_extract_all(coalesce") <= 2
    assert not re.search("Exchange|Python", plan)
