"""NumPy reference implementations for the factor models, and synthetic low-rank ratings."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from tests.odd_rows import LARGE_ID
from tests.support import collect_rows


def collect_vectors(df) -> dict[object, np.ndarray]:
    return {
        key: np.array(features)
        for key, features in collect_rows(df.select("id", "features"))
    }


def filter_finite_ratings(ratings):
    return [row for row in ratings if row[2] is not None and math.isfinite(row[2])]


def make_synthetic_ratings(n_users=60, n_items=30, seed=4):
    """Generate train and test ratings from two latent factors, with large IDs, duplicates and invalid values."""
    rng = np.random.default_rng(seed)
    true_ratings = 3 + 0.8 * rng.normal(size=(n_users, 2)) @ rng.normal(
        size=(2, n_items)
    )
    split_draws = rng.random(true_ratings.shape)
    train, test = (
        [
            (int(user) * LARGE_ID, int(item) - 5, float(true_ratings[user, item]))
            for user, item in np.argwhere(mask)
        ]
        for mask in (split_draws < 0.6, split_draws > 0.9)
    )
    train_edge_cases = [*train[:20], (1, 0, None), (0, 777, math.nan), (0, 0, math.inf)]
    test_edge_cases = [
        (1, 0, 3.0),
        (1, 1, 4.0),
        (1, 1, 4.0),
        (0, 777, 3.0),
        (0, 1, None),
    ]
    return train + train_edge_cases, test + test_edge_cases


def solve_least_squares(ratings, fixed_factors, reg_param):
    """Solve regularized least squares per ID from (id, fixed_id, rating) rows, given ``fixed_factors``."""
    observations_by_id = defaultdict(list)
    for key, fixed_id, rating in ratings:
        observations_by_id[key].append((fixed_factors[fixed_id], rating))
    factors = {}
    for key, observations in observations_by_id.items():
        x, y = map(np.array, zip(*observations))
        factors[key] = np.linalg.solve(
            x.T @ x + reg_param * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def assert_vectors_close(actual, expected):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.linalg.norm(actual[key] - vector) <= 1e-3 * np.linalg.norm(vector) + 1e-5
        )


def assert_top_k_lists(
    rows, query_vectors, item_vectors, k, excluded_pairs=frozenset()
):
    """Assert that (id, pos, item, score) rows are each query's top k items, with ties in any order."""
    actual = defaultdict(list)
    for key, *entry in sorted(rows):
        actual[key].append(entry)
    assert actual.keys() <= query_vectors.keys()
    for key, vector in query_vectors.items():
        scores = {
            item: float(vector @ other)
            for item, other in item_vectors.items()
            if (key, item) not in excluded_pairs
        }
        expected_scores = sorted(scores.values(), reverse=True)[:k]
        assert [pos for pos, _, _ in actual[key]] == list(
            range(1, len(expected_scores) + 1)
        )
        assert len({item for _, item, _ in actual[key]}) == len(expected_scores)
        assert np.allclose(
            [score for _, _, score in actual[key]], expected_scores, rtol=0, atol=1e-9
        )
        assert np.allclose(
            [scores[item] for _, item, _ in actual[key]],
            expected_scores,
            rtol=0,
            atol=1e-9,
        )


def mean_squared_error(ratings, user_factors, item_factors):
    scorable = [
        row
        for row in filter_finite_ratings(ratings)
        if row[0] in user_factors and row[1] in item_factors
    ]
    return float(
        np.mean(
            [
                (rating - user_factors[user] @ item_factors[item]) ** 2
                for user, item, rating in scorable
            ]
        )
    )
