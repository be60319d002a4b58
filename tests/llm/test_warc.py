"""Tests for writing pages to WARC archives and reading them back."""

import base64
import gzip
import hashlib
import io
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from freightstar.llm import queries
from freightstar.llm.files import Folder
from freightstar.llm.warc import read_archives, write_archives
from freightstar.llm.warc_records import PageKey, build_page_record, read_page_records
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted

COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"

# Synthetic test pages, including a URL and a payload that mimic WARC record headers.
PAGES = [
    *(
        (
            page_id,
            f"http://site.test/{page_id}",
            f"<p>{generate_text(page_id, 150)}</p>",
        )
        for page_id in range(40)
    ),
    *(
        (page_id, f"http://site.test/{page_id}", "<p>the same page again</p>")
        for page_id in range(40, 70)
    ),
    (70, None, None),
    (71, "http://site.test/a b\r\nWARC-Type: revisit", ""),
    (72, "http://site.test/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n語"),
    (73, "http://site.test/twice", "<p>a repeated row</p>"),
    (73, "http://site.test/twice", "<p>a repeated row</p>"),
    (73, "http://site.test/other", "<p>a shared id</p>"),
    (None, "http://site.test/no-id", "<p>the same page again</p>"),
    (2**63 - 1, "http://site.test/long", generate_text(1, 50_000)),
]


def create_pages_df(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows)


def expected_records(rows, min_revisit_bytes=0):
    responses, records = {}, []
    for page_id, _, html in reversed(sort_rows(rows)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = payload in responses and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", responses[payload]) if is_revisit else ("response", None)
        )
        responses.setdefault(payload, page_id)
        records.append((page_id, len(payload), digest, *type_and_reference))
    return sort_rows(records)


def archives_in(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    pages_df = create_pages_df(spark, PAGES).withColumns(
        {"payload": lit(1), "shard": lit("x")}
    )
    return (
        archive_dir,
        write_archives(
            pages_df, str(archive_dir), shards=40, max_file_bytes=4000
        ).collect(),
    )


def test_highest_page_id_stores_payload_and_duplicates_become_revisit_records(
    spark, archived
):
    records_df = read_archives(spark, str(archived[0]))
    assert collect_sorted(records_df, *COLUMNS) == expected_records(PAGES)
    payloads = [
        payload
        for (payload,) in collect_sorted(records_df, "payload")
        if payload is not None
    ]
    assert payloads == sorted({(html or "").encode() for *_, html in PAGES})


def test_files_are_sorted_rotated_by_size_and_listed_in_manifest(archived):
    archive_dir, manifest = archived
    files = archives_in(archive_dir)
    assert {row.file: (row.n_bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert all(row.n_bytes <= 4000 or row.n_records == 1 for row in manifest)
    assert {"pages-000000-00001.warc.gz", "pages-000001-00000.warc.gz"} <= files.keys()
    assert not list(archive_dir.glob(".draft-*"))

    content = b"".join(map(gzip.decompress, files.values()))
    page_ids = [int(match) for match in re.findall(rb"\nWARC-Page-ID: (\d+)", content)]
    assert page_ids == sorted(page_id for page_id, *_ in PAGES if page_id is not None)
    record_ids = re.findall(rb"\nWARC-Record-ID: (\S+)", content)
    response_ids = re.findall(
        rb"\nWARC-Type: response\r\nWARC-Record-ID: (\S+)", content
    )
    assert len(record_ids) == len(set(record_ids))
    assert set(re.findall(rb"\nWARC-Refers-To: (\S+)", content)) < set(response_ids)


def test_output_is_byte_identical_regardless_of_row_order_or_stale_files(
    spark, archived, tmp_path
):
    (tmp_path / "pages-000000-00000.warc.gz").write_bytes(b"left by a run that stopped")
    pages_df = create_pages_df(spark, PAGES[::-1]).repartition(5)
    write_archives(pages_df, str(tmp_path), shards=40, max_file_bytes=4000)
    assert archives_in(tmp_path) == archives_in(archived[0])


def test_small_payloads_are_not_deduplicated_and_missing_records_raise(spark, tmp_path):
    write_archives(
        create_pages_df(spark, PAGES), str(tmp_path), shards=1, min_revisit_bytes=22
    )
    assert collect_sorted(
        read_archives(spark, str(tmp_path)), *COLUMNS
    ) == expected_records(PAGES, 22)
    (tmp_path / "pages-000000-00000.warc.gz").write_bytes(b"")
    with pytest.raises(PythonException, match="holds 0 page records"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_rejects_corrupted_payload():
    record = gzip.decompress(
        build_page_record(PageKey(1, None, b""), b"hello", "2024-01-01T00:00:00Z")
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_page_records(io.BytesIO(record.replace(b"hello", b"jello"))))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(OSError, match="lost"), Folder(tmp_path.as_uri()).publish(
        "a"
    ) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.iterdir())


def test_query_returns_each_sample_page(spark):
    expected = expected_records(read_sample_rows("pages", "page_id", "url", "html"))
    assert (
        collect_sorted(queries.archived_pages(spark, get_sample_folder()), *COLUMNS)
        == expected
    )
