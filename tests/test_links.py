"""Tests for product pairs, connected components and salted joins against brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_rows,
    get_shuffle_row_counts,
    table,
)
from tillhouse import schemas
from tillhouse.operators.baskets import find_frequent_product_pairs
from tillhouse.operators.identity import connected_components
from tillhouse.operators.skew import find_hot_keys, salted_left_join
from tillhouse.session import checkpointed, with_settings


def make_purchases_df(spark, baskets):
    items = [
        {"customer_id": customer_id, "product_id": product}
        for customer_id, basket in enumerate(baskets)
        for product in basket
    ]
    return table(spark, schemas.PURCHASE, items, purchased_at=at("10:00"))


@pytest.mark.parametrize(
    ("min_together", "large_checkout"), [(3, 1000), (3, 5), (2, 1), (1, 5)]
)
def test_pair_counts_are_exact_for_any_large_checkout_threshold(
    spark, min_together, large_checkout
):
    rng = random.Random(2)
    products = [str(number) for number in range(70)]
    baskets = [
        rng.sample(products, size)
        for size in [70, 60, 30, 30, 12, 12] + rng.choices(range(1, 8), k=60)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_product_pairs(
        make_purchases_df(spark, baskets), min_together, large_checkout
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_together
    )
    assert (
        collect_sorted_rows(pairs_df, "product_a", "product_b", "together") == expected
    )


def test_large_checkouts_are_not_exploded_into_pairs(spark):
    all_products = [str(number) for number in range(40_000)]
    baskets = [
        all_products,
        all_products,
        ["1", "2"],
        *([product] for product in all_products),
    ]
    pairs_df = find_frequent_product_pairs(make_purchases_df(spark, baskets))
    assert collect_sorted_rows(pairs_df, "product_a", "product_b", "together") == [
        ("1", "2", 3)
    ]


@pytest.mark.parametrize("large_checkout", [64, 3, 2])
def test_pair_metrics_ignore_duplicate_and_incomplete_rows(spark, large_checkout):
    baskets = [
        ["a", "b"],
        ["a", "a", "a", "a", "b"],
        ["a", "b", "c", None],
        ["a", "b", "A", ""],
        ["a"],
        ["c"],
        [None],
    ]
    incomplete_rows = [{"customer_id": 0}, {"purchased_at": at("10:00")}, {}]
    incomplete_df = table(
        spark,
        schemas.PURCHASE,
        [{**row, "product_id": product} for row in incomplete_rows for product in "ab"],
    )
    pairs_df = find_frequent_product_pairs(
        make_purchases_df(spark, baskets).union(incomplete_df),
        large_checkout=large_checkout,
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df), [("a", "b", 4, 5, 4, 4 / 5, 4 * 6 / (5 * 4))]
    )


def test_empty_purchases_return_no_pairs(spark):
    assert (
        collect_sorted_rows(find_frequent_product_pairs(make_purchases_df(spark, [])))
        == []
    )


def test_small_checkouts_are_shuffled_once_despite_skew(spark):
    purchases_df = spark.range(30_000, numPartitions=4).selectExpr(
        "least(id DIV 2, 5000) AS customer_id",
        "string(id % 10) AS product_id",
        "timestamp'2025-03-01' AS purchased_at",
    )
    with (
        with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch(
            "tillhouse.operators.baskets.checkpointed", wraps=checkpointed
        ) as checkpoint_spy,
    ):
        pairs_df = find_frequent_product_pairs(purchases_df)
        assert [pair.together for pair in pairs_df.collect()] == [1001] * 5
    executed_dfs = [*(call.args[0] for call in checkpoint_spy.call_args_list), pairs_df]
    assert (
        sum(
            row_count for df in executed_dfs for row_count in get_shuffle_row_counts(df)
        )
        < 12_000
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(zip(chain, chain[1:])) + [(2500, node) for node in range(2000, 3000)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, many_partitions
):
    fact_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    dimension_df = (
        spark.range(3000).selectExpr("id AS key", "-id AS value").hint("merge")
    )
    joined_df = salted_left_join(
        fact_df, dimension_df, "key", find_hot_keys(fact_df.select("key"))["key"]
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", "left")
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            joined_df.select(F.spark_partition_id(), "value")
        )
    )
    assert max(partition_sizes.values()) < 1500
