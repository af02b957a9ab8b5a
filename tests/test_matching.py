"""Tests for top-k maximum inner product search against brute-force results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions import kernels
from shelfwise.operators import matching
from tests.linear_algebra import assert_top_k_lists
from tests.support import create_df, get_physical_plan, collect_rows, stage_metrics


def table(spark, vectors):
    rows = [(key, vector.tolist()) for key, vector in vectors.items()]
    return create_df(spark, rows, "id bigint, features array<double>")


def make_random_vectors(n, seed, rank=4):
    rng = np.random.default_rng(seed)
    return dict(enumerate(rng.normal(size=(n, rank)) * rng.lognormal(size=(n, 1))))


@pytest.mark.parametrize(
    ("n_items", "block_size", "k"),
    [(60, 1000, 5), (60, 4, 5), (7, 3, 50), (5000, 10_000, 3)],
)
def test_top_k_matches_are_exact(spark, n_items, block_size, k):
    queries = make_random_vectors(25, seed=1) | {-1: np.zeros(4)}
    items = make_random_vectors(n_items, seed=2)
    items |= {-1: np.zeros(4), -2: items[0]}
    exclude_all = {(0, item) for item in items}
    exclude_most = {(1, item) for item in range(2, n_items)}
    exclusions = exclude_all | exclude_most | {(2, 0), (2, 99_999), (99_999, 0)}
    exclusions_df = create_df(spark, [*exclusions, (2, 0)], "query bigint, item bigint")
    result_df = matching.top_k_matches(
        table(spark, queries), table(spark, items), k, exclusions_df, block_size
    )
    assert_top_k_lists(collect_rows(result_df), queries, items, k, exclusions)


def test_exclusions_apply_per_query_within_tile(spark):
    queries = make_random_vectors(6000, seed=3)
    items = make_random_vectors(12, seed=4)
    exclusions = {(key, key % 12) for key in queries}
    exclusions_df = create_df(spark, exclusions, "query bigint, item bigint")
    result_df = matching.top_k_matches(
        table(spark, queries), table(spark, items), 2, exclusions_df
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert_top_k_lists(collect_rows(result_df), queries, items, 2, exclusions)


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record the number of query-item pairs scored in each search round."""
    counts = []
    original_visit_blocks = matching._visit_blocks

    def visit_blocks_spy(query_blocks_df, queries_df, item_blocks_df, k):
        counts.append(
            query_blocks_df.select("block")
            .join(item_blocks_df.select("block"), "block")
            .count()
        )
        return original_visit_blocks(query_blocks_df, queries_df, item_blocks_df, k)

    monkeypatch.setattr(matching, "_visit_blocks", visit_blocks_spy)
    return counts


def test_low_norm_items_are_pruned(spark, scored_pairs):
    items = {n: np.full(4, 0.5**n) for n in range(40)}
    result_df = matching.top_k_matches(
        table(spark, {0: np.ones(4)}), table(spark, items), 2, block_size=4
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [0, 1]
    assert sum(scored_pairs) == 4


def test_unit_vector_blocks_are_pruned_by_direction(spark, scored_pairs):
    rng = np.random.default_rng(9)
    points = np.repeat(rng.normal(size=(20, 50)), 30, axis=0) + 0.1 * rng.normal(
        size=(600, 50)
    )
    unit_vectors = dict(
        enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))
    )
    result_df = matching.top_k_matches(
        table(spark, unit_vectors), table(spark, unit_vectors), 10, block_size=20
    )
    assert_top_k_lists(collect_rows(result_df), unit_vectors, unit_vectors, 10)
    assert sum(scored_pairs) < 0.15 * len(unit_vectors) ** 2


@pytest.mark.parametrize(
    ("first_shortlist", "block_size"), [(matching.FIRST_SHORTLIST, 1000), (10, 7)]
)
def test_approximate_matches_meet_recall_target(
    spark, monkeypatch, scored_pairs, first_shortlist, block_size
):
    monkeypatch.setattr(matching, "FIRST_SHORTLIST", first_shortlist)
    monkeypatch.setattr(matching, "ITEMS_PER_BLOCK", block_size)
    monkeypatch.setattr(matching, "AUDITED_QUERIES", 300)
    queries = make_random_vectors(900, seed=5)
    items = make_random_vectors(400, seed=6)
    matches = collect_rows(
        matching.approximate_matches(
            table(spark, queries), table(spark, items), 10, rank=4
        )
    )

    assert sorted(row[:2] for row in matches) == [
        (key, pos) for key in queries for pos in range(1, 11)
    ]
    assert len({(key, item) for key, _, item, _ in matches}) == len(matches)
    scores = np.array(list(queries.values())) @ np.array(list(items.values())).T
    assert np.allclose(
        [score for *_, score in matches],
        [scores[key, item] for key, _, item, _ in matches],
    )
    kth_scores = np.sort(scores, axis=1)[:, -10]
    assert (
        np.mean([score >= kth_scores[key] - 1e-9 for key, _, _, score in matches])
        >= 0.9
    )
    assert sum(scored_pairs) < 0.2 * scores.size


def test_search_stops_early_when_high_norm_items_cover_all_directions(
    spark, scored_pairs
):
    axes = np.vstack([np.eye(4), -np.eye(4)])
    queries = make_random_vectors(30, seed=1)
    items = make_random_vectors(80, seed=2) | {
        -1 - n: 1000 * axis for n, axis in enumerate(axes)
    }
    result_df = matching.top_k_matches(
        table(spark, queries), table(spark, items), 1, block_size=8
    )
    assert_top_k_lists(collect_rows(result_df), queries, items, 1)
    assert scored_pairs == [30 * 8]


def test_large_k_does_not_shuffle_one_record_per_match(spark):
    queries = make_random_vectors(40, seed=7)
    items = make_random_vectors(400, seed=8)
    with stage_metrics(spark) as stages:
        matches = collect_rows(
            matching.top_k_matches(
                table(spark, queries), table(spark, items), 150, block_size=200
            )
        )
    assert_top_k_lists(matches, queries, items, 150)
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(matches) / 5


@pytest.mark.parametrize("k", [1, 7, 40])
def test_kernel_returns_only_matches_above_score_threshold(monkeypatch, k):
    monkeypatch.setattr(kernels, "ITEMS_PER_SLAB", 16)
    queries = make_random_vectors(50, seed=9) | {50: np.zeros(4)}
    items = make_random_vectors(300, seed=10)
    thresholds = [[-np.inf, 0.5, 1e9][key % 3] for key in queries]
    exclusions = [list(range(key, 300, 7)) for key in queries]
    query_table = pa.table(
        {
            "id": list(queries),
            "features": list(queries.values()),
            "skip": exclusions,
            "floor": thresholds,
        }
    )
    result = kernels.top_k_by_dot_product(
        query_table, pa.table({"id": list(items), "features": list(items.values())}), k
    )
    expected = {}
    for key, vector in queries.items():
        ranked = sorted(
            (-vector @ item_vector, item)
            for item, item_vector in items.items()
            if item not in exclusions[key]
        )
        if top_items := [
            item for neg_score, item in ranked[:k] if -neg_score > thresholds[key]
        ]:
            expected[key] = top_items
    assert (
        dict(zip(result["id"].to_pylist(), result["match_ids"].to_pylist())) == expected
    )


@pytest.mark.parametrize("block_size", [1000, 40, 12])
def test_matches_exceed_per_query_score_thresholds(spark, block_size):
    queries = make_random_vectors(24, seed=11)
    items = make_random_vectors(60, seed=12)
    thresholds = [-np.inf, 2.0, 1e9]
    exclusions = {(key, item) for key in queries for item in range(key % 5, 60, 5)}
    queries_df = table(spark, queries).selectExpr(
        "*", "array(NULL, 2D, 1e9D)[int(id % 3)] AS floor"
    )
    exclusions_df = create_df(spark, exclusions, "query bigint, item bigint")
    matches = collect_rows(
        matching.top_k_matches(
            queries_df, table(spark, items), 20, exclusions_df, block_size
        )
    )
    expected = []
    for key, vector in queries.items():
        ranked = sorted(
            (-vector @ item_vector, item)
            for item, item_vector in items.items()
            if (key, item) not in exclusions
        )
        top_items = [
            item for neg_score, item in ranked[:20] if -neg_score > thresholds[key % 3]
        ]
        expected += [(key, pos, item) for pos, item in enumerate(top_items, 1)]
    assert sorted(row[:3] for row in matches) == expected
