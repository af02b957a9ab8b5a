"""Tests for k-core, connected components and item neighbours against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from shelfwise.operators import graph, neighbours
from shelfwise.queries.preparation import ratings_dense_core
from shelfwise.queries.profiles import rating_graph_components
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    create_df,
    get_physical_plan,
    run_sql,
)

PAIRS_SCHEMA = "user_id string, item_id string"
LINKS_SQL = "SELECT user_id, item_id FROM ratings_raw"


def brute_core(rows):
    edges = Counter(row for row in rows if all(row))
    while True:
        user_degrees, item_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        remaining_edges = {
            edge: n
            for edge, n in edges.items()
            if user_degrees[edge[0]] > 2 and item_degrees[edge[1]] > 1
        }
        if len(remaining_edges) == len(edges):
            return [(*edge, n) for edge, n in edges.items()]
        edges = remaining_edges


def brute_components(rows):
    adjacency = defaultdict(set)
    for user, item in filter(all, rows):
        adjacency["user", user].add(("item", item))
        adjacency["item", item].add(("user", user))
    unvisited, result = set(adjacency), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        items = [node_id for node_type, node_id in component if node_type == "item"]
        result += [
            (*node, min(items), len(component) - len(items), len(items))
            for node in component
        ]
    return result


def brute_force_neighbours(rows, k):
    users_by_item = defaultdict(set)
    for user, item in rows:
        users_by_item[item].add(user)
    result = []
    for item, users in users_by_item.items():
        n_common = {
            other: len(users & other_users)
            for other, other_users in users_by_item.items()
            if other != item and users & other_users
        }
        cosine = {
            other: n / math.sqrt(len(users) * len(users_by_item[other]))
            for other, n in n_common.items()
        }
        nearest = sorted(cosine, key=lambda other: (-round(cosine[other], 9), other))[
            :k
        ]
        result += [
            (item, pos, other, n_common[other], cosine[other])
            for pos, other in enumerate(nearest, 1)
        ]
    return result


@pytest.mark.parametrize(
    ("query", "brute"),
    [(ratings_dense_core, brute_core), (rating_graph_components, brute_components)],
)
def test_queries_match_brute_force(spark, odd_dir, either_plan, query, brute):
    data_dir = get_dataset_path("sf0.001") if either_plan == "roomy" else odd_dir
    assert_rows_equal(query(spark, data_dir), brute(run_sql(data_dir, LINKS_SQL)))


def test_k_core_pruning_cascades(spark):
    """Pruning the degree-1 item at the start of the chain removes each of its users in turn. The cycle is retained."""
    biclique = [(user, item) for user in "ab" for item in "xyz"]
    cycle = [
        (f"link{n}", item)
        for n in range(5)
        for item in ("x", f"joint{n}", f"joint{(n + 1) % 5}")
    ]
    chain = [
        (f"rung{n}", item)
        for n in range(80)
        for item in ("x", f"rail{n}", "y" if n == 79 else f"rail{n + 1}")
    ]
    core_df = graph.compute_k_core(
        create_df(
            spark, biclique + cycle + chain + [("repeater", "x")] * 5, PAIRS_SCHEMA
        )
    )
    assert_rows_equal(core_df, [(*edge, 1) for edge in biclique + cycle])


def test_long_chain_is_single_component(spark):
    chain = [(f"n{n:03}", f"n{n + step:03}") for n in range(300) for step in (0, 1)]
    rows = [*chain, ("alone", "alone"), ("", "n000"), ("n000", None)]
    assert_rows_equal(
        graph.components(create_df(spark, rows, PAIRS_SCHEMA)), brute_components(rows)
    )


@pytest.mark.parametrize(
    ("n_bulk", "bulk_from", "most_bulk"),
    [(1, 30, 4096), (4, 30, 4096), (16, 30, 5), (200, 30, 4096), (4, 1000, 4096)],
)
def test_neighbours_are_exact_with_bulk_accounts(
    spark, monkeypatch, n_bulk, bulk_from, most_bulk
):
    monkeypatch.setattr(neighbours, "MAX_BULK_ACCOUNTS", most_bulk)
    monkeypatch.setattr(neighbours, "MASK_TILE_EDGE", 50)
    captured_dfs = []
    original_fn = neighbours._meetings
    monkeypatch.setattr(
        neighbours,
        "_meetings",
        lambda edges_df, *args: captured_dfs.append(edges_df)
        or original_fn(edges_df, *args),
    )
    rng = random.Random(n_bulk)
    rows = [
        (user, rng.randrange(90))
        for user in range(60)
        for _ in range(rng.randint(1, 4))
    ]
    rows += [
        (-1 - user, item)
        for user in range(n_bulk)
        for item in rng.sample(range(120), rng.randint(30, 110))
    ]
    result_df = neighbours.item_neighbours(
        create_df(spark, rows, "user_id bigint, item_id bigint"),
        3,
        bulk_from,
        tile_edge=8,
    )
    assert_rows_equal(result_df, brute_force_neighbours(rows, 3))
    assert captured_dfs[0].where("user_id < 0").isEmpty() == (
        bulk_from == 30 and n_bulk <= most_bulk
    )


@pytest.mark.parametrize("n", [1, 20])
def test_accounts_rating_all_items_do_not_cause_pair_explosion(spark, n):
    """Each account rates 100,000 items, so enumerating its item pairs would produce five billion rows."""
    edges_df = spark.range(n * 100_000).selectExpr(
        f"id % {n} AS user_id", f"id div {n} AS item_id"
    )
    result_df = (
        neighbours.item_neighbours(edges_df, k=2)
        .groupBy("neighbour_id", "n_common", "similarity")
        .count()
    )
    assert_rows_equal(
        result_df, [(0, n, 1.0, 99_999), (1, n, 1.0, 99_999), (2, n, 1.0, 2)]
    )


def test_anchor_and_label_selection_avoids_sort_aggregate(spark, monkeypatch):
    plans, original_lookup = [], graph.Lookup

    def lookup_spy(df, *args, **kwargs):
        if {"anchor", "label"} & set(df.columns):
            plans.append(get_physical_plan(df))
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(graph, "Lookup", lookup_spy)
    rows = [(f"u{n}", item) for n in range(20) for item in ("hub", f"p{n % 7}")]
    assert_rows_equal(
        graph.components(create_df(spark, rows, PAIRS_SCHEMA)), brute_components(rows)
    )
    assert plans and not any("SortAggregate" in plan for plan in plans)
