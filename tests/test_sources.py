"""Tests for file I/O, scratch storage and versioned tables. Edge-case strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from freightstar import settings
from freightstar.schemas import BIGINT, RAW_SCHEMAS, STRING, build_schema
from freightstar.sources.bucket_log import BucketLog
from freightstar.sources.csv_files import read_csv, write_csv
from freightstar.sources.raw import read_raw_tables, read_raw, write_raw
from freightstar.sources.scratch import materialize, create_scratch_folder
from freightstar.sources.versioned import BatchLog, KeyedTable, SnapshotTable, id_bucket
from tests.datasets import EDGE_CASE_STRINGS
from tests.support import get_file_mtimes, create_df, collect_sorted

NOTES_SCHEMA = build_schema(id=BIGINT, note=STRING)


@pytest.mark.parametrize("line_breaks", [[], ["a\nb", "a\r\nb", "\r", '"\n"']])
def test_csv_round_trip_preserves_strings(spark, tmp_path, line_breaks):
    texts = [text for text in EDGE_CASE_STRINGS if text != "two\nlines"]
    texts += ['"', '""', '\\"', "\t x \t", "﻿", "#", *line_breaks]
    write_csv(create_df(spark, NOTES_SCHEMA, enumerate(texts)), str(tmp_path / "notes"))
    assert collect_sorted(read_csv(spark, str(tmp_path / "notes"), NOTES_SCHEMA)) == [
        *enumerate(texts)
    ]


@pytest.mark.parametrize("name", RAW_SCHEMAS)
def test_raw_table_csv_and_parquet_reads_match(spark, folders, tmp_path, name):
    original = read_raw(spark, folders["awkward"], name)
    write_raw(original, str(tmp_path), name, "csv")
    restored = read_raw(spark, str(tmp_path), name)
    assert sorted(map(repr, restored.collect())) == sorted(
        map(repr, original.collect())
    )


def test_csv_maps_columns_by_position_without_timezone_conversion(spark, tmp_path):
    (tmp_path / "raw_inventory.csv").write_text(
        "A,B,C,D,E\n1,2,-3,,2024-03-10 02:30:00\n,,,,\n"
    )
    assert collect_sorted(read_raw(spark, str(tmp_path), "inventory")) == [
        (None,) * 5,
        (1, 2, -3, None, datetime(2024, 3, 10, 2, 30)),
    ]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("id,day,price,region\n1,2024-01-31,2.5,NA\n,,,N/A\n")
    df = read_csv(spark, str(path), null_tokens=["N/A"])
    assert collect_sorted(df) == [(None,) * 4, (1, date(2024, 1, 31), 2.5, "NA")]


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "raw_products.csv").write_text("id,category,price\n1,Food,cheap\n")
    with pytest.raises(Exception, match=r"base_price is no decimal\(18,2\): cheap"):
        read_raw(spark, str(tmp_path), "products").collect()


def test_customer_line_numbers_preserve_file_order_across_partitions(cluster, tmp_path):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    lines = "".join(
        f'{1000 - line_no},"Shop, small",USA,NA\n' for line_no in range(1, 501)
    )
    path = tmp_path / "raw_customers.csv"
    path.write_text(f"Id,Segment,Country,Region\n{lines}")
    assert read_csv(cluster, str(path), NOTES_SCHEMA).rdd.getNumPartitions() > 3
    numbered_rows = collect_sorted(
        read_raw(cluster, str(tmp_path), "customers"), "line_no", "customer_id"
    )
    assert numbered_rows == [(line_no, 1000 - line_no) for line_no in range(1, 501)]


@pytest.mark.parametrize("later", ["plain", '"a, b"', '"NA'])
def test_unclosed_quote_raises_error_with_file_name(cluster, tmp_path, later):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    notes = {10: '"NA', 900: later}
    lines = "".join(
        f"{row_id},{notes.get(row_id, 'plain')}\n" for row_id in range(1000)
    )
    (tmp_path / "damaged.csv").write_text(f"id,note\n{lines}")
    (tmp_path / "sound.csv").write_text('id,note\n1,"two\nlines"\n')
    with pytest.raises(ValueError, match="damaged.csv"):
        read_csv(cluster, str(tmp_path), NOTES_SCHEMA)


def test_only_multiline_csv_is_read_as_single_partition(cluster, tmp_path):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    pipe_rows = [(row_id, 'Pipe 5"') for row_id in range(1000)]
    (tmp_path / "pipes.csv").write_text(
        "id,note\n" + "".join(f"{n},{note}\n" for n, note in pipe_rows)
    )
    (tmp_path / "a [b].csv").write_text('id,note\n-1,"x' + '\n""y"",' * 1000 + '"\n')
    df = read_csv(cluster, str(tmp_path), NOTES_SCHEMA)
    assert collect_sorted(df) == [(-1, "x" + '\n"y",' * 1000), *pipe_rows]
    assert df.rdd.getNumPartitions() > 5


def test_null_tokens_apply_to_numeric_but_not_string_columns(cluster, tmp_path):
    (tmp_path / "raw_products.csv").write_text("id,category,price\n1,NA,N/A\n")
    assert collect_sorted(read_raw(cluster, str(tmp_path), "products")) == [
        (1, "NA", None)
    ]
    cluster.conf.set(settings.MISSING_TOKENS_KEY, "-")
    with pytest.raises(Exception, match="N/A"):
        read_raw(cluster, str(tmp_path), "products").collect()


def test_missing_table_raises_only_on_access(spark, tmp_path):
    (tmp_path / "raw_products.csv").write_text("id,category,price\n1,Food,2.50\n")
    raw = read_raw_tables(spark, str(tmp_path))
    assert collect_sorted(raw["products"]) == [(1, "Food", Decimal("2.50"))]
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        raw["orders"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "rows")


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA)
    assert collect_sorted(table.read()) == []
    table.replace(create_df(spark, NOTES_SCHEMA, [(1, "first")]))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(5).withColumn("note", raise_error("lost").cast("string"))
        )
    create_df(spark, NOTES_SCHEMA, [(2, "unfinished")]).write.parquet(
        str(tmp_path / "v000000007")
    )
    assert collect_sorted(table.read()) == [(1, "first")]
    table.replace(create_df(spark, NOTES_SCHEMA, [(3, "third")]))
    assert collect_sorted(table.read()) == [(3, "third")]


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), NOTES_SCHEMA)
    for batch_id in (9, 10, 10):
        log.append(create_df(spark, NOTES_SCHEMA, [(batch_id, "")]), batch_id)
    assert collect_sorted(log.read(), "id") == [(9,), (10,)]
    assert collect_sorted(log.read_last(), "id") == [(10,)]


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), NOTES_SCHEMA, id_bucket("id", run_length=10)
    )
    table.create(create_df(spark, NOTES_SCHEMA, [(1, "old"), (11, "old"), (12, "old")]))
    mtimes_before = get_file_mtimes(str(tmp_path))
    updates = create_df(spark, NOTES_SCHEMA, [(12, "new"), (35, "new")])
    table.merge(
        updates,
        lambda target, source: target.join(source, "id", "left_anti").union(source),
    )
    mtimes_after = get_file_mtimes(str(tmp_path))
    assert collect_sorted(table.read()) == [
        (1, "old"),
        (11, "old"),
        (12, "new"),
        (35, "new"),
    ]
    assert mtimes_before.items() <= mtimes_after.items()
    assert {Path(name).parent.name for name in mtimes_after.keys() - mtimes_before} == {
        "bucket=1",
        "bucket=3",
    }


def test_bucket_log_compacts_full_bucket_and_retains_prior_rows_for_replay(
    spark, tmp_path
):
    log = BucketLog(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        id_bucket("id", run_length=10),
        most_folders=2,
    )
    for batch_id, keys in [(0, [1, 11]), (1, [2]), (2, [3]), (2, [3])]:
        batch = create_df(spark, NOTES_SCHEMA, [(key, "") for key in keys])
        log.append(batch, batch_id, log.buckets_of(batch))
    assert collect_sorted(log.read(), "id") == [(1,), (2,), (3,), (11,)]
    assert collect_sorted(log.read_before(2, [0]), "id") == [(1,), (2,)]
    assert len(log.read().inputFiles()) == 2
