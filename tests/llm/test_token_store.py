"""Tests for tokenization, directly addressable codes (DACs) and the token store."""

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from freightstar.llm import addressable_codes, queries
from freightstar.llm.addressable_codes import CodeReader
from freightstar.llm.token_store import TokenStore
from freightstar.llm.tokenizer import TOKEN_DTYPE, TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
    get_sample_folder,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t \u0085 a'é́ΣΑ1.!,#(×語🙂", "  ", "'s", "the", "<|endoftext|>"]


@cache
def encoders(name):
    return TextEncoder.from_file(
        name, end_id=2, by_word=True
    ), load_reference_tokenizer(name)


def expected_documents(rows):
    start = 0
    for doc_id, text in sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        token_ids = [
            *encoders(BYTE_BPE)[1].encode(text.decode(), add_special_tokens=False).ids,
            2,
        ]
        yield doc_id, start, len(token_ids), np.array(token_ids, TOKEN_DTYPE).tobytes()
        start += len(token_ids)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
@settings(deadline=None, database=None)
def test_dac_round_trips_by_index_and_in_bulk(values):
    encoded = addressable_codes.encode(np.array(values, TOKEN_DTYPE))
    reader = CodeReader(pa.BufferReader(b"pad" + encoded).read_at, 3)
    assert list(reader) == reader.decode().tolist() == values


def test_dac_compresses_small_values_and_random_access_reads_few_bytes():
    values = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 50_000).astype(
        TOKEN_DTYPE
    )
    encoded = addressable_codes.encode(values)
    read_sizes = []

    def read(size, offset):
        read_sizes.append(size)
        return encoded[offset : offset + size]

    reader = CodeReader(read)
    assert len(encoded) < 1.2 * len(values)
    for index in (*range(0, len(values), 511), len(values) - 1):
        read_sizes.clear()
        assert reader[index] == values[index]
        assert sum(read_sizes) <= 80 * len(
            addressable_codes.compute_optimal_widths(values)
        )


def test_edge_case_rows_round_trip_in_order_by_document_and_position(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(60, 0, -1)),
    ]
    documents_df = create_documents_df(spark, rows, "start", "n_tokens", "file")
    encoder = TextEncoder.from_file(BYTE_BPE, end_id=2)
    store_dir = str(tmp_path / "a b")
    store = TokenStore.write(
        documents_df, store_dir, encoder, shards=3, segment_tokens=500
    )

    expected = list(expected_documents(rows))
    assert collect_sorted(store.documents()) == expected
    assert (
        store.segments.count() > store.segments.select("file").distinct().count() == 3
    )

    tokens = np.frombuffer(
        b"".join(token_bytes for *_, token_bytes in expected), TOKEN_DTYPE
    ).tolist()
    valid_positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    invalid_positions = [None, -1, len(tokens)]
    positions_df = create_df(
        spark,
        "position long",
        [(pos,) for pos in [0, *valid_positions, *invalid_positions]],
    )
    assert dict(store.tokens_at(positions_df).collect()) == {
        pos: tokens[pos] if pos in valid_positions else None
        for pos in valid_positions + invalid_positions
    }


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_args = create_documents_df(spark, []), str(tmp_path), encoders(BYTE_BPE)[0]
    assert TokenStore.write(*write_args).documents().collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


def test_rejects_truncated_file(spark, tmp_path):
    documents_df = create_documents_df(spark, [(1, generate_text(1, 50))])
    store = TokenStore.write(documents_df, str(tmp_path), encoders(BYTE_BPE)[0])
    [file] = tmp_path.glob("*.dac")
    file.write_bytes(
        file.read_bytes()[:-5]
    )  # Truncate the file to simulate corruption.
    with pytest.raises(PythonException, match="No whole token segment"):
        store.documents().collect()


def test_query_returns_checksum_for_each_sample_document(spark):
    expected = expected_documents(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    assert collect_sorted(
        queries.stored_token_ids(spark, get_sample_folder("sf0.001"))
    ) == [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected]
