"""Test bundle groups, co-purchase ranks and frequent itemsets against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import product
from math import prod

import pytest

from saleday.operators.baskets import split_baskets_by_size
from saleday.operators.components import connected_components
from saleday.operators.cooccurrence import CooccurrenceGraph
from saleday.operators.itemsets import find_frequent_itemsets
from saleday.plans.baskets.bundles import bundle_item_groups
from saleday.plans.baskets.copurchase import copurchase_item_rank, frequent_item_sets
from saleday.sources.small import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows, run_query


@pytest.fixture(scope="module")
def members():
    """Build baskets of varying size with a hot item, duplicates and one item repeated 100 times."""
    rng = random.Random(3)
    return [(-1, 99)] * 100 + [
        (basket, rng.choice([0, rng.randrange(8), rng.randrange(40)]))
        for basket in range(150)
        for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 20]))
    ]


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_dir, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def test_long_chain_and_star_each_form_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(-1, -2), (-2, -1), (-1, -2), (5000, 5000)]
    labels_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    components = brute_force.group_members(
        labels_df.select("component", "node").collect()
    )
    assert set(map(frozenset, components)) == brute_force.components(edges[:-1])


def test_pagerank_with_hub_nodes_matches_pairwise_pagerank(spark, members):
    members_df = create_local_df(spark, members, "basket bigint, item bigint")
    graph = CooccurrenceGraph(split_baskets_by_size(members_df, small_rows=6))
    ranks_df = graph.neighbour_counts().join(graph.page_rank(3, damping=0.85), "item")
    assert_same_rows(
        ranks_df, brute_force.compute_pagerank(brute_force.group_members(members), 3)
    )


def test_pagerank_avoids_broadcast_and_unpersists_graph(
    spark, members, on_scratch_write, capsys
):
    members_df = create_local_df(spark, members, "basket bigint, item bigint")
    graph = CooccurrenceGraph(split_baskets_by_size(members_df, small_rows=6))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    on_scratch_write(lambda df: df.explain())
    graph.page_rank(2, damping=0.85)
    plans = capsys.readouterr().out
    assert "Broadcast" not in plans and "InMemoryTableScan" in plans
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("small_rows", [0, 6])
def test_itemset_support_includes_small_and_large_baskets(spark, members, small_rows):
    baskets = split_baskets_by_size(
        create_local_df(spark, members, "basket bigint, item bigint"), small_rows
    )
    expected = brute_force.frequent_sets(brute_force.group_members(members), 5, 3)
    assert baskets.total() == 151
    assert_same_rows(
        find_frequent_itemsets(baskets, 5, 3),
        [(list(s), n) for s, n in expected.items()],
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    """Exploding a basket of 50,000 frequent items would produce 2.5 billion pairs."""
    size = 50_000
    large_basket_df = spark.range(size).selectExpr("-1L AS basket", "id AS item")
    pair_baskets_df = spark.range(4 * size).selectExpr(
        "id div 2 AS basket", f"id % {size} AS item"
    )
    baskets = split_baskets_by_size(large_basket_df.union(pair_baskets_df))

    size_counts_df = (
        find_frequent_itemsets(baskets, 5, 3)
        .selectExpr("size(items) AS n")
        .groupBy("n")
        .count()
    )
    assert dict(size_counts_df.collect()) == {1: size, 2: size // 2}
    degree_counts_df = (
        CooccurrenceGraph(baskets).neighbour_counts().groupBy("neighbours").count()
    )
    assert degree_counts_df.collect() == [(size - 1, size)]


def test_large_order_is_not_duplicated_per_overlapping_order(spark, on_scratch_write):
    members = [(-1, item) for item in range(2000)]
    members += [(order, 90 * order + n) for order in range(23) for n in range(100)]
    scratch_row_counts = []
    on_scratch_write(lambda df: scratch_row_counts.append(df.count()))
    baskets = split_baskets_by_size(
        create_local_df(spark, members, "basket bigint, item bigint")
    )

    cooccurring_items = defaultdict(set)
    for items in brute_force.group_members(members):
        for item in items:
            cooccurring_items[item].update(items)
    expected = [
        (item, len(neighbours) - 1) for item, neighbours in cooccurring_items.items()
    ]
    assert_same_rows(CooccurrenceGraph(baskets).neighbour_counts(), expected)
    assert max(scratch_row_counts) <= len(members)


def test_items_are_paired_only_where_large_baskets_overlap(spark, on_scratch_write):
    """Each item (grid point) is in five baskets (lines); only item 0 and its clones share two."""
    grid_size, clone_ids = 67, [-1, -2]
    members = [
        (slope * grid_size + (y + slope * x) % grid_size, x * grid_size + y)
        for x, y, slope in product(range(grid_size), range(grid_size), range(5))
    ]
    members += [
        (basket, clone_id)
        for basket, item in members
        if item == 0
        for clone_id in clone_ids
    ]
    scratch_row_counts = []
    on_scratch_write(lambda df: scratch_row_counts.append(df.count()))
    baskets = split_baskets_by_size(
        create_local_df(spark, members, "basket bigint, item bigint")
    )

    expected = [([-2, -1], 5), ([-2, 0], 5), ([-1, 0], 5), ([-2, -1, 0], 5)]
    assert_same_rows(
        find_frequent_itemsets(baskets, 5, 3).filter("size(items) > 1"), expected
    )
    assert max(scratch_row_counts) <= len(members)


def test_bundle_groups_match_brute_force(spark, folder):
    rows = run_query(
        folder,
        """SELECT bundle_deal_id, item_id, coalesce(gmv_usd, 0)
           FROM order_item_fact WHERE bundle_deal_id IS NOT NULL""",
    )
    gmv_by_item = Counter()
    for _, item, gmv_usd in rows:
        gmv_by_item[item] += gmv_usd
    expected = [
        (item, min(group), len(group), sum(gmv_by_item[member] for member in group))
        for group in brute_force.components(
            brute_force.group_members(row[:2] for row in rows)
        )
        for item in group
    ]
    assert_same_rows(bundle_item_groups(spark, folder), expected)


def test_item_ranks_match_brute_force(spark, folder):
    baskets = brute_force.group_members(
        run_query(folder, "SELECT order_id, item_id FROM order_item_fact")
    )
    assert_same_rows(
        copurchase_item_rank(spark, folder), brute_force.compute_pagerank(baskets, 10)
    )


def test_frequent_itemsets_match_brute_force(spark, folder):
    unbundled_sql = (
        "SELECT order_id, item_id FROM order_item_fact WHERE bundle_deal_id IS NULL"
    )
    baskets = brute_force.group_members(run_query(folder, unbundled_sql))
    counts = brute_force.frequent_sets(baskets, 5, 3)
    support = {items: count / len(baskets) for items, count in counts.items()}
    expected = [
        (list(items), count, support[items] / prod(support[(item,)] for item in items))
        for items, count in counts.items()
        if len(items) > 1
    ]
    assert_same_rows(frequent_item_sets(spark, folder), expected)
