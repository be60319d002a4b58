"""Tests for the Bloom filter cascade and its use in URL filtering."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from freightstar.llm import queries
from freightstar.llm.bloom_cascade import BloomCascade
from freightstar.llm.url_filter import apply_url_rules
from tests.llm.corpus import run_reference_sql, get_sample_folder
from tests.support import create_df, get_physical_plan, collect_sorted

PAGES = "page_id long, url string"
RULES = "action string, host string, path string"

# Synthetic test URLs.
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com/en",
    "HTTP://Blog.EXAMPLE.com/en/a?b=/#c",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/",
    "http://example.com:80/en/",
    "http://x.net?/es/",
    "http://É.net/fr/é\n",
    "see http://net/es/ or http://com/",
    f"http://{'a.' * 5000}net/es/{'b/' * 50_000}",
]


def keys(ids_df):
    return ids_df.select(col("id").cast("string").alias("key"))


def test_cascade_is_compact_and_exact_within_universe(spark):
    universe_df = spark.range(200_000)
    cascade = BloomCascade.build(keys(spark.range(0, 250_000, 50)), keys(universe_df))
    matched_df = keys(universe_df).filter(cascade.contains(col("key")))
    assert sorted(int(key) for (key,) in matched_df.collect()) == list(
        range(0, 200_000, 50)
    )
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5000


def test_rejects_cascade_exceeding_broadcast_size_limit(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(
            keys(spark.range(5000)), keys(spark.range(5000)), max_bytes=100
        )


def test_query_matches_reference_sql_on_edge_case_urls_and_sample_pages(
    spark, tmp_path
):
    pages_df = create_df(
        spark, PAGES, [*enumerate(URLS), (None, URLS[6]), (6, URLS[6])]
    )
    conflicting_columns_df = pages_df.withColumns(
        {name: lit(1) for name in ("keys", "rule", "host")}
    )
    pq.write_table(conflicting_columns_df.toArrow(), tmp_path / "pages.parquet")
    for data_dir in (str(tmp_path), get_sample_folder()):
        result_df = queries.url_verdicts(spark, data_dir)
        assert (result_df.columns, collect_sorted(result_df)) == run_reference_sql(
            "url_verdicts", data_dir
        )
        assert "Join" not in get_physical_plan(
            result_df
        ) and "Exchange" not in get_physical_plan(result_df)


def test_rule_ties_prefer_longer_host_then_block_action(spark):
    rules = [
        ("block", "test", "/ab"),
        ("allow", "A.Test", "/"),
        ("allow", "b.test", None),
        ("block", "b.test", ""),
        ("allow", "c.te", "st"),
    ]
    pages_df = create_df(
        spark, PAGES, enumerate(["x://a.test/ab", "x://b.test", "x://c.test"])
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, RULES, rules), default="block"
    )
    assert collect_sorted(result_df, "page_id", "rule", "verdict") == [
        (0, "a.test/", "allow"),
        (1, "b.test", "block"),
        (2, None, "block"),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    pages = [(1, "x://a.test/")]
    rules = [("block", "test", "/")]
    assert (
        apply_url_rules(
            create_df(spark, PAGES, []), create_df(spark, RULES, rules)
        ).collect()
        == []
    )
    assert collect_sorted(
        apply_url_rules(create_df(spark, PAGES, pages), create_df(spark, RULES, []))
    ) == [(1, "a.test", "/", None, "allow")]
