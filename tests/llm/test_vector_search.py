"""Tests for maximum inner product search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfwise.llm import vector_search
from shelfwise.llm.tables import TABLE_SCHEMAS
from tests.support import assert_rows_equal, create_df, collect_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [math.inf]),
    (None, [1.0]),
]


def brute_force_search(vectors, query_ids, k):
    def clamp_to_long(value):
        return max(-(2**63) + 1, min(math.floor(value), 2**63 - 1))

    quantized = {
        vec_id: [clamp_to_long(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        products = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
            if vec_id != query_id
        }
        scores = sorted(
            (-clamp_to_long(product), vec_id) for vec_id, product in products.items()
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(
    ("n", "shard_size", "k"), [(900, 400, 5), (60, 3, 4), (3, 100, 500)]
)
def test_top_k_matches_brute_force(spark, monkeypatch, n, shard_size, k):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 100)
    vectors = dict(enumerate(np.random.default_rng(n).normal(size=(n, 4)).tolist()))
    vectors |= dict.fromkeys(range(1000, 1000 + n // 2), vectors[0])
    vectors |= {
        2000: [0.0] * 4,
        2005: [],
        2010: [9.0],
        2015: [4e6 + 0.25, 1.01],
        2020: [4e6 + 0.75, 1.03, 0, 0, 7.0],
    }
    vectors |= {2025: [-1e9, 0.5], 2030: [1e30]}
    rows = [*vectors.items(), *INVALID_VECTORS, (0, vectors[0]), (1, [-99.0])]
    embeddings_df = create_df(spark, rows, TABLE_SCHEMAS["embeddings"]).withColumns(
        dict.fromkeys(["vector", "score", "shard"], lit(1))
    )
    neighbors_df = vector_search.nearest(
        embeddings_df.where("vec_id % 5 = 0 OR vec_id < 0"),
        embeddings_df,
        k,
        shard_size=shard_size,
    )
    assert_rows_equal(
        neighbors_df,
        brute_force_search(
            vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], k
        ),
    )


def test_bounds_and_shared_score_thresholds_prune_most_pairs():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(16, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = np.repeat(centroids, 512, axis=0) + rng.normal(size=(8192, 8))
    candidates = pa.table(
        {"vec_id": np.arange(len(points)), "vector": list(points.astype(np.int64))}
    )

    def count_scored_pairs(min_score):
        queries = candidates.take(np.arange(0, 8192, 128)).append_column(
            "floor", pa.array([min_score] * 64, pa.int64())
        )
        return vector_search.ShardSearch(
            queries, candidates, 5, skip_own_id=True
        ).n_scored

    assert 0 == count_scored_pairs(10**7) < count_scored_pairs(None) < 0.25 * 64 * 8192


def test_handles_empty_input(spark):
    empty_df, single_row_df = (
        create_df(spark, rows, TABLE_SCHEMAS["embeddings"])
        for rows in ([], [(1, [1.0])])
    )
    assert (
        collect_rows(vector_search.nearest(single_row_df, empty_df, 3))
        == collect_rows(vector_search.nearest(empty_df, single_row_df, 3))
        == []
    )
