"""Test generic operators against brute-force results on multi-partition data with a hot key."""

import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    rand,
    spark_partition_id,
    when,
)

from freightstar.operators import constraints, joins, ordering, quantiles
from freightstar.operators.components import connected_components
from freightstar.operators.layout import cluster_by_z_order as cluster_rows
from freightstar.operators.screening import Screening
from freightstar.operators.versioning import build_scd2_versions
from freightstar.schemas import INT, MONEY, build_schema
from tests.support import create_df, get_physical_plan, collect_sorted

BASE_DATE = date(2024, 1, 1)


@pytest.fixture
def dice():
    return random.Random(5)


def count_rows_per_partition(df):
    return [
        count for _, count in collect_sorted(df.groupBy(spark_partition_id()).count())
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_splits_skewed_partitions_unlike_plain_join(cluster, how):
    for setting, value in {
        "forceOptimizeSkewedJoin": "false",
        "advisoryPartitionSizeInBytes": "16k",
        "skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        cluster.conf.set(f"spark.sql.adaptive.{setting}", value)
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    fact_df = (
        cluster.range(60_000, numPartitions=8)
        .select(key, rand(1))
        .toDF("key", "amount")
    )
    dim_df = (
        cluster.range(900)
        .groupBy(col("id").alias("key"))
        .agg(F.count("*").alias("weight"))
    )

    def join_and_aggregate(join_fn):
        joined_df = join_fn(
            join_fn(fact_df, dim_df, "key", how),
            dim_df.toDF("key", "bonus"),
            "key",
            how,
        )
        totals_df = joined_df.groupBy("key").agg(
            F.sum(col("amount") * col("weight") + col("bonus"))
        )
        return dict(totals_df.collect()), get_physical_plan(totals_df).count(
            "skew=true"
        )

    plain_totals, plain_splits = join_and_aggregate(lambda df, *args: df.join(*args))
    lookup_totals, lookup_splits = join_and_aggregate(joins.lookup)
    assert lookup_totals == pytest.approx(plain_totals)
    assert (plain_splits, lookup_splits) == (0, 2)


@pytest.mark.parametrize("crowded", [7, 0, None, 999])
def test_duplicate_rows_are_joined_without_partition_skew(
    cluster, monkeypatch, crowded
):
    monkeypatch.setattr(joins, "CROWD_ROWS", 500)
    key = when(col("id") % 3 == 0, crowded).otherwise(col("id") % 500)
    df = cluster.range(3000, numPartitions=8).select(key.alias("key"))
    lookup_df = cluster.range(400).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.lookup_with_copies(df, lookup_df, "key", "left")
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )
    assert max(count_rows_per_partition(joined_df)) < 500


@pytest.mark.parametrize("partitions, is_crowded", [(8, False), (2000, True)])
def test_more_partitions_lower_the_hot_key_threshold(
    cluster, monkeypatch, partitions, is_crowded
):
    monkeypatch.setattr(joins, "CROWD_ROWS", 100)
    cluster.conf.set("spark.sql.shuffle.partitions", partitions)
    df = cluster.range(40_000).select(greatest("id", lit(200)).alias("id"))
    joined_df = joins.lookup_with_copies(df, cluster.range(500), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_crowded


def test_as_of_lookup_finds_latest_state_on_or_before_event(cluster, dice):
    def random_date():
        return BASE_DATE + timedelta(dice.randrange(60))

    states = {(dice.randrange(4), random_date()) for _ in range(25)}
    events = [
        (event_id, dice.choice([0, 0, 1, 2, 3, 9, None]), random_date())
        for event_id in range(200)
    ]
    joined_df = joins.lookup_as_of(
        create_df(cluster, "number int, key int, day date", events),
        create_df(cluster, "key int, since date", [*states, (0, date(2030, 1, 1))]),
        ["key"],
        day="day",
        since="since",
        last_day=BASE_DATE + timedelta(59),
        span_days=7,
    )
    assert collect_sorted(joined_df, "number", "since") == [
        (
            event_id,
            max(
                (
                    since
                    for state_key, since in states
                    if state_key == key and since <= day
                ),
                default=None,
            ),
        )
        for event_id, key, day in events
    ]


@pytest.mark.parametrize(
    "crowd_rows, broadcast_limit", [(1000, 1000), (50, 1000), (50, 10)]
)
def test_fan_out_spreads_hot_key_across_tasks(
    cluster, monkeypatch, crowd_rows, broadcast_limit
):
    monkeypatch.setattr(joins, "CROWD_ROWS", crowd_rows)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    left_rows = [(0, i) for i in range(100)] + [(1, 0), (1, 0), (2, 0), (None, 0)]
    right_rows = [(0, i) for i in range(200)] + [(1, 5), (3, 5), (None, 5)]
    joined_df = joins.fan_out(
        create_df(cluster, "key int, own int", left_rows),
        create_df(cluster, "key int, other int", right_rows),
        "key",
    )
    expected = [
        (key, left, right)
        for key, left in left_rows
        for right_key, right in right_rows[:-1]
        if key == right_key
    ]
    assert collect_sorted(joined_df) == sorted(expected)
    assert max(count_rows_per_partition(joined_df)) < len(expected) / 2


@pytest.mark.parametrize("block_size", [3, 100])
def test_blocked_cross_join_returns_each_pair_once(cluster, block_size):
    sites_df = create_df(cluster, "site int", [(site,) for site in [*range(10), 3]])
    joined_df = joins.blocked_cross_join(cluster.range(4), sites_df, "site", block_size)
    assert collect_sorted(joined_df) == [
        (i, site) for i in range(4) for site in range(10)
    ]


def test_running_totals_span_partitions_without_precision_loss(cluster, dice):
    amounts = [dice.randrange(-(10**33), 10**34) for _ in range(200)]
    df = create_df(
        cluster, "place int, amount decimal(38,0)", enumerate(map(Decimal, amounts))
    )
    totals_df = ordering.add_running_totals(
        df, [desc("place")], rank=lit(1), total=col("amount")
    )
    assert collect_sorted(totals_df, "rank", "total") == [
        *enumerate(accumulate(reversed(amounts)), start=1)
    ]


def test_surrogate_keys_are_unique_and_stable_across_file_splits(cluster):
    cluster.conf.set("spark.sql.files.maxRecordsPerFile", "700")
    cluster.conf.set("parquet.block.size", "1024")
    nondeterministic_col = when(col("id") % 3 > 0, expr("uuid()")).alias("value")
    df = cluster.range(5000, numPartitions=3).select(nondeterministic_col)
    keyed_df = ordering.add_surrogate_keys(df, "key", start=11)
    initial_rows = collect_sorted(keyed_df)
    assert [key for key, _ in initial_rows] == [*range(11, 5011)]
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert collect_sorted(keyed_df) == initial_rows


@pytest.mark.parametrize(
    "values",
    [
        [10.0, 15.0],
        [1.0] * 500 + [2.0] * 500,
        [7.0] * 400 + [i / 7 for i in range(601)],
        [(i * 7919 % 30_011) ** 1.5 for i in range(30_000)],
    ],
    ids=["two", "two crowds", "hot value", "all different"],
)
def test_median_is_exact_with_iterative_range_narrowing(spark, values):
    df = create_df(
        spark, "days double", [(value,) for value in [*values, None]]
    ).repartition(5)
    assert quantiles.exact_median(df, col("days"), gather_limit=1) == statistics.median(
        values
    )


def test_histogram_quantile_interpolates_like_numpy(spark, dice):
    histogram = [
        (group, 3 * step, dice.randint(1, 4))
        for group in range(8)
        for step in range(group + 1)
    ]
    df = create_df(
        spark, "group int, value int, uses bigint", [*histogram, (3, None, 50)]
    )
    quantiles_df = quantiles.with_quantile(df, ["group"], "value", "uses", 0.9, "p90")
    for group, p90 in collect_sorted(quantiles_df, "group", "p90"):
        values = [
            value
            for key, value, count in histogram
            if key == group
            for _ in range(count)
        ]
        assert p90 == pytest.approx(np.quantile(values, 0.9))


def test_scd2_versions_of_hot_key_are_merged_across_partitions(cluster, dice):
    histories = {
        0: ["a"] * 150 + dice.choices(["a", "a", "b", None], k=200) + [None] * 150
    }
    histories |= {key: dice.choices(["a", None], k=5) for key in range(1, 20)}
    states, expected = [], []
    for key, history in histories.items():
        entries = [(key, ts or None, state) for ts, state in enumerate(history)]
        starts = [next(run) for _, run in groupby(entries, key=lambda entry: entry[2])]
        ends = [ts for _, ts, _ in starts[1:]] + [None]
        states += entries
        expected += [
            (key, version, state, ts, end)
            for version, ((_, ts, state), end) in enumerate(zip(starts, ends), start=1)
        ]
    df = create_df(cluster, "key int, moment int, state string", states)
    assert (
        collect_sorted(build_scd2_versions(df, "key", "moment", ["state"])) == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 100)
    ]
    edges += [tuple(dice.sample(range(1000, 1200), 2)) for _ in range(100)]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (5000, 5000)])
    )
    actual = groupby(
        collect_sorted(components_df, "component", "node"), key=lambda row: row[0]
    )
    assert {frozenset(node for _, node in rows) for _, rows in actual} == set(
        components.values()
    )


def test_screening_reports_first_failed_rule_and_treats_null_as_failure(spark):
    df = create_df(spark, "value int", [(None,), (-1,), (3,), (4,)])
    screening = Screening(df, {"small": col("value") > 0}).also(
        odd=col("value") % 2 == 0
    )
    accepted_df, rejected_df = screening.split("value")
    assert collect_sorted(screening.accepted()) == collect_sorted(accepted_df) == [(4,)]
    assert collect_sorted(rejected_df) == [(None, "small"), (-1, "small"), (3, "odd")]
    assert collect_sorted(screening.rejected()) == collect_sorted(rejected_df)


def test_key_violations_are_counted_per_constraint(spark):
    rows = [(1, "a", 1), (1, "b", 9), (2, None, 9), (3, "c", None)]
    df = create_df(spark, "key bigint, name string, parent int", rows)
    keys = ["key", "name"]
    assert collect_sorted(
        constraints.violations(df, keys, keys, {"parent": spark.range(3)})
    ) == [
        ("foreign_key", "parent", 2, 4),
        ("required", "key", 0, 4),
        ("required", "name", 1, 4),
        ("unique", "key", 2, 4),
        ("unique", "name", 0, 4),
    ]


def test_lossy_casts_are_counted_as_type_mismatches(spark):
    rows = [(1.0, 1.25), (1.5, 1.255), (3e9, 1e17), (float("nan"), None), (None, None)]
    df = create_df(spark, "days double, price double", rows)
    mismatches_df = constraints.count_type_mismatches(
        df, build_schema(days=INT, price=MONEY)
    )
    assert collect_sorted(mismatches_df) == [
        ("days", "int", 4, 3),
        ("price", "decimal(18,2)", 3, 2),
    ]


def test_z_order_balances_files_and_enables_data_skipping_on_each_column(spark):
    def build_skewed_key(seed):
        return when(col("id") % 3 == 0, 1).otherwise(floor(rand(seed) * 10**6))

    df = spark.range(30_000).withColumns(
        {"folder": lit("all"), "a": build_skewed_key(1), "b": build_skewed_key(2)}
    )
    ranges = dict.fromkeys(["a", "b"], (0, 10**6))
    by_partition = cluster_rows(df, "folder", ranges, "id", files=96).groupBy(
        spark_partition_id()
    )
    range_checks = [
        (F.min(name) <= 400_000) & (F.max(name) >= 400_000) for name in ("a", "b")
    ]
    _, row_counts, matches_a, matches_b = zip(
        *by_partition.agg(F.count("*"), *range_checks).collect()
    )
    assert max(row_counts) < 2 * 30_000 / 96
    assert sum(matches_a) < 96 / 4 and sum(matches_b) < 96 / 4
