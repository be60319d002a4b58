"""Tests for the column-wise suffix index, anchor selection and substring deduplication."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightstar.llm import queries
from freightstar.llm.anchors import split_into_pieces
from freightstar.llm.column_bwt import build_indexes, find_shared_prefix_runs
from freightstar.llm.files import Folder
from freightstar.llm.repeats import _build_index_entries, remove_duplicate_substrings
from freightstar.llm.workers import flatten_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
)
from tests.support import collect_sorted

STRINGS = st.lists(
    st.text("ab\0é", max_size=14).map(str.encode), min_size=1, max_size=7
)


def sliding_windows(text, size):
    return [text[i : i + size] for i in range(len(text) - size + 1)]


def reference_substring_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, window_size)
    )
    for doc_id, text in texts:
        keep_mask = [True] * len(text)
        for i, window in enumerate(sliding_windows(text, window_size)):
            if counts[window] > 1:
                keep_mask[i : i + window_size] = [False] * window_size
        runs = (
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("suffixes")


@given(collections=st.lists(STRINGS, min_size=1, max_size=3), prefix=st.integers(1, 4))
@settings(deadline=None, database=None)
def test_index_matches_naive_suffix_sort(work, collections, prefix):
    indexes = list(build_indexes(collections, Folder(work.as_uri())))
    assert not list(work.iterdir())
    for strings, index in zip(collections, indexes, strict=True):
        positions = [
            (text_id, offset)
            for text_id, text in enumerate(strings)
            for offset in range(len(text) + 1)
        ]
        suffixes = sorted(
            (strings[text_id][offset:], text_id, offset)
            for text_id, offset in positions
        )
        texts = [suffix for suffix, _, _ in suffixes]
        assert index.bwt.tolist() == [
            offset and strings[text_id][offset - 1] + 1
            for _, text_id, offset in suffixes
        ]
        adjacent_pairs = zip([b"", *texts], texts)
        assert index.lcp.tolist() == [
            len(os.path.commonprefix(pair)) for pair in adjacent_pairs
        ]

        counts = Counter(text[:prefix] for text in texts if len(text) >= prefix)
        runs = zip(
            *find_shared_prefix_runs(index, np.array(list(map(len, strings))), prefix)
        )
        assert {
            (text_id, offset)
            for text_id, start, stop in runs
            for offset in range(start, stop)
        } == {
            (text_id, offset)
            for text, text_id, offset in suffixes
            if counts[text[:prefix]] > 1
        }


@pytest.mark.parametrize("choices", [1, 7, 20])
def test_pieces_cover_each_window_once_and_identical_windows_share_anchor(choices):
    texts = [
        t.encode()
        for t in (
            generate_text(1, 6000),
            "",
            "ab" * 300,
            "short",
            "x" + generate_text(1, 6000),
        )
    ]
    anchors_by_window, covered = defaultdict(set), []
    pieces = split_into_pieces(*flatten_bytes(pa.array(texts)), 20, choices)
    for text_id, start, stop, anchor, *_ in zip(*pieces):
        assert stop - start < 2 * choices
        for offset in range(start, stop):
            anchors_by_window[texts[text_id][offset : offset + 20]].add(anchor)
            covered.append((text_id, offset))
    assert covered == [
        (text_id, offset)
        for text_id, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]
    assert {len(anchors) for anchors in anchors_by_window.values()} == {1}


@pytest.mark.parametrize("crowd_pieces", [4096, 3])
def test_substring_dedup_matches_reference(spark, crowd_pieces):
    passage = generate_text(1, 40)
    other_passage = generate_text(2, 40)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, f"{generate_text(i, 15)} {passage} {generate_text(-i - 99, 15)}")
            for i in range(10, 40)
        ),
        (1, f"{other_passage} {generate_text(3, 20)} {other_passage}"),
        (2, "a" * 700),
        (3, "é" * 25),
        (4, "b" * 51),
        (5, f"<{generate_text(4, 30)[:20]}"),
        (6, f"{generate_text(4, 30)[20:]}>"),
        (7, generate_text(4, 30)),
    ]
    documents_df = create_documents_df(spark, rows, "data", "start", "copies", "row_id")
    result_df = remove_duplicate_substrings(documents_df, 50, crowd_pieces=crowd_pieces)
    assert collect_sorted(result_df) == sort_rows(reference_substring_dedup(rows, 50))


def test_indexes_only_bytes_shared_with_another_piece():
    texts = [b"xxabc-ANCHOR-defyy", b"zabc-ANCHOR-defz", b"qqqqc-ANCHOR-dqqqq"]
    group = [{"data": text, "place": text.index(b"-")} for text in texts]
    entries = _build_index_entries(group, 0, window=13, choices=6)
    tagged = b"abc" + b"\xf5" * 4 + b"def"
    assert [(entry.string, entry.skipped) for entry in entries] == [
        (tagged, 2),
        (tagged, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    assert collect_sorted(
        queries.repeated_passages(spark, get_sample_folder("sf0.001"))
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(rows, 400)
    )
