"""Tests for the skew-handling operators that spread a hot key across multiple tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    md5,
    spark_partition_id,
    unhex,
    zeroifnull,
)

from claimdock.entities import CLAIM, KEY
from claimdock.operators import components, skew
from claimdock.operators.load import with_surrogate_keys
from claimdock.operators.ordered import (
    BLOCK,
    preceding_max,
    preceding_min,
    number_rows,
    running_count,
    running_sum,
    assign_range_blocks,
    split_large_groups,
    with_running_aggregates,
)
from claimdock.reports.estimates import estimate_amount_quantiles, find_heavy_hitters
from claimdock.session import settings
from claimdock.sources.frames import create_local_df
from tests.brute_force import find_clusters
from tests.support import assert_same_rows, records, collect_sorted_tuples

ROWS = 6000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Build skewed rows: half have key 0, a sixth have a null key, and the rest span many keys."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 401 END AS key",
        "nullif(hash(id) % 9, 0) AS value",
    )


def max_rows_per_task(df) -> int:
    rows = records(df.withColumn("task", spark_partition_id()))
    return max(Counter(row["task"] for row in rows).values())


def test_range_blocks_split_hot_key(skewed):
    block_sizes = assign_range_blocks(skewed, "key", "id").groupBy(BLOCK).count()
    assert max(size for _, size in block_sizes.collect()) < ROWS / 5


def test_splits_only_groups_larger_than_average_partition(skewed):
    split_df = split_large_groups(skewed, ["key"], ["id"]).filter(col(BLOCK) >= 0)
    assert {row["key"] for row in records(split_df)} == {0, None}


@pytest.mark.parametrize("only_large", [False, True])
def test_running_aggregates_match_window_functions(skewed, only_large):
    order = [desc("id")]
    if only_large:
        blocks = split_large_groups(skewed, ["key"], order)
    else:
        blocks = assign_range_blocks(skewed, "key", *order)
    result_df = with_running_aggregates(
        blocks,
        ["key"],
        order,
        position=running_count(),
        total=running_sum("value"),
        least=preceding_min("id"),
        greatest=preceding_max("value"),
    )
    running_window = Window.partitionBy("key").orderBy(*order)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = {
        "position": count("*").over(running_window),
        "total": zeroifnull(F.sum("value").over(running_window)),
        "least": F.min("id").over(preceding_window),
        "greatest": F.max("value").over(preceding_window),
    }
    assert_same_rows(result_df.drop(BLOCK), records(skewed.withColumns(expected_cols)))


def test_rows_are_numbered_across_blocks(skewed):
    numbered_df = number_rows(
        assign_range_blocks(skewed, "id"), ["id"], "number", after=2**40
    )
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (id, 2**40 + id + 1) for id in range(ROWS)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_key_order_regardless_of_partitioning(spark, partitions):
    ids = spark.range(500, numPartitions=partitions).selectExpr(
        "string(id) AS claim_id"
    )
    keyed_df = with_surrogate_keys(
        ids.withColumn(KEY, unhex(md5("claim_id"))), CLAIM, after=10
    )
    assert [sk for _, sk in collect_sorted_tuples(keyed_df, KEY, "claim_sk")] == list(
        range(11, 511)
    )


def test_rows_with_duplicate_keys_get_distinct_surrogate_keys(spark):
    ids = spark.range(50).selectExpr(
        "string(id) AS claim_id", f"unhex(md5(string(id % 7))) {KEY}"
    )
    keyed_df = with_surrogate_keys(ids, CLAIM, after=0)
    assert [
        sk for *_, sk in collect_sorted_tuples(keyed_df, KEY, "claim_id", "claim_sk")
    ] == list(range(1, 51))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "only", ["key % 5 < 3", "key % 5 > 2"], ids=["matched", "unmatched"]
)
def test_lookup_matches_plain_join_without_skew(skewed, monkeypatch, how, only):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    key_counts = skewed.groupBy("key").count()
    joined_df = skew.SkewAwareLookup(
        key_counts, ["key"], demand="count", only=expr(only)
    ).join(skewed, how)
    expected_df = skewed.join(key_counts.filter(only), "key", how)
    assert_same_rows(joined_df, records(expected_df))
    assert max_rows_per_task(joined_df) < ROWS / 4
    if not expected_df.filter("key = 0").isEmpty():
        assert max_rows_per_task(expected_df) > ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "only", ["key % 5 < 3", "key % 5 > 2"], ids=["matched", "unmatched"]
)
def test_single_pass_lookup_matches_plain_join_without_skew(
    skewed, monkeypatch, how, only
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    key_counts = skewed.groupBy("key").count()
    lookup = skew.SkewAwareLookup(key_counts, ["key"], demand="count", only=expr(only))
    joined_df = lookup.join(skewed, how, spread_by="id")
    expected_df = skewed.join(key_counts.filter(only), "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, records(expected_df))
    assert max_rows_per_task(joined_df) < ROWS / 4


@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_connected_components_on_chain_star_and_random_graphs(spark, node_type):
    randrange = random.Random(5).randrange
    pairs = [(n, n + 1) for n in range(150)]
    pairs += [(1000, n) for n in range(1001, 1400)]
    pairs += [(2000 + randrange(600), 2000 + randrange(600)) for _ in range(250)]
    to_node_id = str if node_type == "string" else int
    edges = [
        {"left": to_node_id(a), "right": to_node_id(b)} for a, b in pairs * 2 if a != b
    ]
    edges_df = create_local_df(spark, edges, f"left {node_type}, right {node_type}")
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        labels = components.connected_components(edges_df)
    result_df = labels.groupBy("component").agg(collect_list("node"))
    expected = find_clusters(
        (node, edge_id) for edge_id, e in enumerate(edges) for node in e.values()
    )
    assert sorted(sorted(nodes) for _, nodes in result_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_sketches_remain_accurate_after_overflow_and_merge(spark):
    row_count = 300_000
    feed = spark.range(1, row_count + 1, numPartitions=8).selectExpr(
        "timestamp_ntz '2025-01-06' AS load_date",
        "string(id) AS paid_amount",
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END AS id",
    )
    for percent, amount in collect_sorted_tuples(
        estimate_amount_quantiles(feed, ["paid_amount"]), "percent", "amount"
    ):
        assert abs(amount - row_count * percent // 100) <= 0.005 * row_count
    assert collect_sorted_tuples(
        find_heavy_hitters(feed, ["id"]), "key_value", "estimated_rows"
    ) == [("hot", 3000)]
