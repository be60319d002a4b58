"""Tests for the bin completion algorithm and its use in sequence packing."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from freightstar.llm import queries
from freightstar.llm.bin_completion import best_fit_decreasing, pack_bins, lower_bound
from freightstar.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from freightstar.llm.tokenizer import TOKEN_DTYPE, TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    get_sample_folder,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted

WORD_BPE = "word_bpe_49k.json"
PIECE_COLUMNS = "doc_id", "piece", "start", "length"


def brute_force_min_bins(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*bins[:i], load + length, *bins[i + 1 :])))
            for bins in packings
            for i, load in enumerate((*bins, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def expected_pieces(rows, capacity):
    tokenizer = load_reference_tokenizer(WORD_BPE)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets
        assert total <= capacity
    return sequences


@given(
    st.lists(st.integers(1, 24) | st.integers(5, 11), max_size=11), st.integers(24, 27)
)
@settings(deadline=None, database=None, max_examples=400)
def test_pack_bins_minimizes_bin_count(lengths, capacity):
    bins = pack_bins(lengths, capacity, search_steps=10**6)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert (
        lower_bound(lengths, capacity)
        <= len(bins)
        == brute_force_min_bins(lengths, capacity)
    )


def test_pack_bins_improves_on_best_fit_worst_case():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit_decreasing(lengths, 100)) == 110
    assert len(pack_bins(lengths, 100, search_steps=100)) == 90


def test_packs_all_items_when_search_budget_is_exhausted():
    lengths = np.random.default_rng(3).integers(250, 500, 600).tolist()
    bins = pack_bins(lengths, 1000, search_steps=0)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert len(bins) <= len(best_fit_decreasing(lengths, 1000))


def test_splits_packs_and_assembles_edge_case_rows_across_pools(spark):
    encoder = TextEncoder.from_file(WORD_BPE, end_id=0, by_word=True)
    pieces_df = tokenize_and_split(
        create_documents_df(spark, EDGE_CASE_ROWS, "length", "piece"), encoder, 256
    )
    pieces_df = pieces_df.withColumns(
        {name: lit(7) for name in ("offset", "pool", "row", "number")}
    )
    packed_df = pack_pieces(pieces_df, 256, pool_size=100)
    assert collect_sorted(packed_df, *PIECE_COLUMNS, "token_ids") == sort_rows(
        expected_pieces(EDGE_CASE_ROWS, 256)
    )
    assert set(collect_sorted(packed_df, "pool", "row", "number")) == {(7, 7, 7)}
    assert dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "token_ids")
    ) == {
        sequence_id: b"".join(row.token_ids for row in rows)
        for sequence_id, rows in gapless_sequences(packed_df.collect(), 256).items()
    }


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length long", [(None,), (0,), (5,), (11,)]), 10)


def test_empty_input_returns_no_pieces(spark):
    assert queries.plan_sequences(create_documents_df(spark, [])).collect() == []


def test_query_packs_sample_documents_optimally(spark):
    rows = queries.packed_sequences(spark, get_sample_folder("sf0.001")).collect()
    expected = expected_pieces(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001"), 2048
    )
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected
    )
    assert len(gapless_sequences(rows, 2048)) == lower_bound(
        [row.length for row in rows], 2048
    )
