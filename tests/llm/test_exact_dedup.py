"""Tests for streaming exact deduplication."""

from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length, sha2

from freightstar.llm import queries
from freightstar.llm.exact_dedup import ExactDedupStream, drop_exact_duplicates
from freightstar.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    create_documents_df,
    sort_rows,
    get_sample_folder,
)
from tests.support import collect_sorted

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"
FIRST_BATCH = [
    *EDGE_CASE_ROWS,
    (1, "same"),
    (9, "same"),
    (2, "Same"),
    (3, "same "),
    (4, "é"),
    (5, "é"),
]
SECOND_BATCH = [
    (20, "same"),
    (0, "Same"),
    (6, "é"),
    (7, "news"),
    *((doc_id, "hot") for doc_id in range(50, 90)),
]


def reference_exact_dedup(rows):
    ranked = sort_rows((text or "", doc_id, i) for i, (doc_id, text) in enumerate(rows))
    for text, doc_id, i in ranked:
        group = [row for row in ranked if row[0] == text]
        yield doc_id, group[-1][1], len(group), i == group[-1][2]


@pytest.mark.parametrize(
    "digest",
    [lambda text: sha2(text, 256), lambda text: length(text).cast("string")],
    ids=["strong digest", "colliding digest"],
)
def test_dedup_state_persists_across_restarts(spark, tmp_path, digest):
    input_dir = str(tmp_path / "in box")
    job_dir = str(tmp_path / "job")
    for new_rows, all_rows in (
        (FIRST_BATCH, FIRST_BATCH),
        (SECOND_BATCH, FIRST_BATCH + SECOND_BATCH),
    ):
        create_documents_df(spark, new_rows, "digest", "_metadata").write.parquet(
            input_dir, mode="append"
        )
        stream = ExactDedupStream(spark, input_dir, job_dir, digest=digest)
        stream.catch_up()
        assert collect_sorted(stream.read(), *RESULT_COLUMNS) == sort_rows(
            reference_exact_dedup(all_rows)
        )

    state = spark.read.format("statestore").load(f"{job_dir}/progress").collect()
    assert max(len(str(row)) for row in state) < 1000
    assert list((tmp_path / "job/progress/state").rglob("*.changelog"))


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    class FailingDedupStream(ExactDedupStream):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise OSError("lost")

    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    create_documents_df(spark, SECOND_BATCH).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="lost"):
        FailingDedupStream(spark, input_dir, job_dir, files_per_batch=2).catch_up()
    stream = ExactDedupStream(spark, input_dir, job_dir)
    stream.catch_up()
    assert collect_sorted(stream.read(), *RESULT_COLUMNS) == sort_rows(
        reference_exact_dedup(SECOND_BATCH)
    )


def test_resolves_hash_collisions_when_matches_exceed_broadcast_limit(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    create_documents_df(
        cluster, FIRST_BATCH + SECOND_BATCH, "place", "file"
    ).write.parquet(input_dir)
    stream = ExactDedupStream(
        cluster, input_dir, job_dir, digest=lambda text: text.substr(1, 1)
    )
    stream.catch_up()
    assert collect_sorted(stream.read(), *RESULT_COLUMNS) == sort_rows(
        reference_exact_dedup(FIRST_BATCH + SECOND_BATCH)
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    expected_by_text = {
        text or "": (doc_id, text, "extra", "extra")
        for doc_id, text in sort_rows(FIRST_BATCH)
    }
    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, FIRST_BATCH, "row", "locator")
    )
    assert collect_sorted(deduplicated_df) == sort_rows(expected_by_text.values())


def test_single_batch_does_not_leak_state_stores(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_stores = set(local_dir.glob("StateStoreId*"))
    assert drop_exact_duplicates(create_documents_df(spark, SECOND_BATCH)).count() == 5
    assert set(local_dir.glob("StateStoreId*")) <= existing_stores


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    result_df = queries.exact_copies(spark, get_sample_folder())
    assert (result_df.columns, collect_sorted(result_df)) == run_reference_sql(
        "exact_copies", get_sample_folder()
    )
