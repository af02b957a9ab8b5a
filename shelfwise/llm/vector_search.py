"""Exact top-k inner-product search by branch and bound on ball trees (Ram and Gray, KDD 2012).

Vectors are quantized to integers and hash-partitioned into shards of bounded size, each with its own tree.
Query blocks are searched against the shards in rounds of increasing size. Between rounds, each query's current
k-th best score is passed to the remaining shards as a lower bound, so pruning can start at the root.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from shelfwise.functions.records import is_finite
from shelfwise.plans.ordering import get_top_k_per_group
from shelfwise.plans.parallel import cogroup_by_block
from shelfwise.plans.workspace import ScratchScope, materialize_with_count, stage

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8192
LEAF_VECTORS = 128
WAVE_GROWTH = 16

LARGEST = 2**63 - 1
NO_SCORE = -LARGEST - 1

# An inner product is exact in a dtype as long as the product of the two norms is below that dtype's limit.
EXACT_TYPES = ((2.0**52, np.float64), (2.0**62, np.int64), (math.inf, object))


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float = 256,
    skip_own_id: bool = True,
    shard_size: int = SHARD_VECTORS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` vectors with the highest inner product with each query.

    Both inputs have ``vec_id, embedding``. Each component x is quantized to ``floor(scale * x)``, so scores are
    exact integers. Ties are broken by the smaller id. With ``skip_own_id``, a query never matches its own id.

    Rows are dropped if their id or vector is null, or a component is null or not finite. Components and scores
    are clamped to the range of a long. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the
    lexicographically greatest vector. Extra columns are ignored, and empty input gives an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    with ScratchScope() as scratch:
        queries, n_queries = materialize_with_count(_quantize(queries, scale), stage)
        vectors, n_vectors = materialize_with_count(_quantize(vectors, scale), stage)
        n_shards = math.ceil(max(1, n_vectors) / shard_size)
        n_blocks = math.ceil(max(1, n_queries) / BLOCK_QUERIES)
        vectors = vectors.withColumn("shard", pmod(xxhash64("vec_id"), n_shards))
        queries = queries.withColumn("block", pmod(xxhash64("vec_id"), n_blocks))

        top_k, shard_range = None, range(1)
        while shard_range:
            if top_k is None:
                bounded_queries = queries.withColumn("floor", lit(None).cast("bigint"))
            else:
                lower_bounds = (
                    top_k.where(col("rank") == k)
                    .select("query_id", "score")
                    .toDF("vec_id", "floor")
                )
                bounded_queries = queries.join(lower_bounds, "vec_id", "left")
            candidates = _search_shards(
                bounded_queries, n_blocks, vectors, shard_range, k, skip_own_id
            )
            candidates = (
                candidates
                if top_k is None
                else candidates.unionByName(top_k.drop("rank"))
            )
            top_k = stage(
                get_top_k_per_group(
                    candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
                )
            )
            scratch.sweep(queries, vectors, top_k)
            shard_range = range(
                shard_range.stop, min(n_shards, shard_range.stop * WAVE_GROWTH)
            )
        return scratch.keep(top_k).select("query_id", "rank", "vec_id", "score")


def _quantize(rows: DataFrame, scale: float) -> DataFrame:
    valid_rows = rows.select("vec_id", "embedding").where(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(
        F.max(transform("embedding", lambda x: floor(x.cast("double") * scale))).alias(
            "vector"
        )
    )


def _search_shards(
    queries: DataFrame,
    n_blocks: int,
    vectors: DataFrame,
    shard_range: range,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Return up to ``k`` matches per query and shard in ``shard_range`` that score at least the query's ``floor``."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return ShardSearch(query_table, vector_table, k, skip_own_id).results()

    tile = (
        ((col("shard") - shard_range.start) * n_blocks + col("block"))
        .cast("int")
        .alias("tile")
    )
    replicated_queries = queries.withColumn("shard", explode_range(shard_range)).select(
        tile, "vec_id", "vector", "floor"
    )
    replicated_vectors = vectors.where(
        col("shard").between(shard_range[0], shard_range[-1])
    ).withColumn("block", explode_range(range(n_blocks)))
    tiles = cogroup_by_block(
        replicated_queries,
        replicated_vectors.select(tile, "vec_id", "vector"),
        "tile",
        len(shard_range) * n_blocks,
    )
    return tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )


@dataclass(frozen=True)
class BallTreeNode:
    """A node whose ``members`` all lie within ``radius`` of its ``centre``. A leaf has no ``children``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple[BallTreeNode, ...]

    @property
    def reach(self) -> float:
        """Upper bound on the norm of any member."""
        return np.linalg.norm(self.centre) + self.radius

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray) -> BallTreeNode:
        """Build a tree by recursively splitting ``members`` in half along the axis between two distant points."""
        member_points = points[members]
        centre = member_points.mean(axis=0)
        distances = np.linalg.norm(member_points - centre, axis=1)
        if len(members) <= LEAF_VECTORS:
            return cls(centre, distances.max(), members, ())
        left_pivot = member_points[distances.argmax()]
        right_pivot = member_points[
            np.linalg.norm(member_points - left_pivot, axis=1).argmax()
        ]
        halves = np.array_split(
            members[
                np.argsort(member_points @ (right_pivot - left_pivot), kind="stable")
            ],
            2,
        )
        return cls(
            centre,
            distances.max(),
            members,
            tuple(cls.around(points, half) for half in halves),
        )


class ShardSearch:
    """Top-k search of one query block against one shard. ``n_scored`` counts the pairs that were not pruned."""

    def __init__(self, queries: pa.Table, vectors: pa.Table, k: int, skip_own_id: bool):
        n_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (queries, vectors)
        )
        self._queries = _to_matrix(queries["vector"], n_dims)
        self._points = _to_matrix(vectors["vector"], n_dims)
        self._query_ids = queries["vec_id"].to_numpy()
        self._point_ids = vectors["vec_id"].to_numpy()
        self._lengths = np.linalg.norm(self._queries, axis=1)
        self._floors = queries["floor"].fill_null(NO_SCORE).to_numpy().copy()
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._ids = np.full((len(queries), k), LARGEST)
        self._skip_own_id = skip_own_id
        self.n_scored = 0
        if len(queries) and len(vectors):
            root = BallTreeNode.around(
                self._points.astype(float), np.arange(len(vectors))
            )
            query_indices = np.arange(len(queries))
            self._descend(root, query_indices, self._bounds(root, query_indices))

    def results(self) -> pa.Table:
        rows, ranks = np.nonzero(self._scores > NO_SCORE)
        matches = {"vec_id": self._ids[rows, ranks], "score": self._scores[rows, ranks]}
        return pa.table({"query_id": self._query_ids[rows], **matches})

    def _bounds(self, node: BallTreeNode, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any member of ``node``, with a small margin for rounding error."""
        bounds = self._queries[query_indices] @ node.centre + self._lengths[
            query_indices
        ] * (node.radius + 1e-9 * node.reach)
        return np.maximum(bounds, NO_SCORE)

    def _descend(
        self, node: BallTreeNode, query_indices: np.ndarray, bounds: np.ndarray
    ) -> None:
        # Do not prune when the upper bound equals the lower bound, since a member may still win the tie-break on id.
        query_indices = query_indices[bounds >= self._floors[query_indices]]
        if not len(query_indices):
            return
        if not node.children:
            return self._score(node, query_indices)
        left, right = node.children
        left_bounds = self._bounds(left, query_indices)
        right_bounds = self._bounds(right, query_indices)
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        self._descend(left, query_indices[left_first], left_bounds[left_first])
        self._descend(right, query_indices, right_bounds)
        self._descend(left, query_indices[~left_first], left_bounds[~left_first])

    def _score(self, leaf: BallTreeNode, query_indices: np.ndarray) -> None:
        self.n_scored += len(leaf.members) * len(query_indices)
        exact_dtype = next(
            dtype
            for limit, dtype in EXACT_TYPES
            if leaf.reach * self._lengths[query_indices].max() < limit
        )
        queries = self._queries[query_indices].astype(exact_dtype)
        points = self._points[leaf.members].astype(exact_dtype)
        scores = np.clip(queries @ points.T, -LARGEST, LARGEST).astype(np.int64)
        ids = self._point_ids[leaf.members]
        is_excluded = scores < self._floors[query_indices, None]
        if self._skip_own_id:
            is_excluded |= self._query_ids[query_indices, None] == ids
        scores[is_excluded] = NO_SCORE
        has_candidates = ~is_excluded.all(axis=1)
        query_indices = query_indices[has_candidates]
        scores = np.hstack([self._scores[query_indices], scores[has_candidates]])
        ids = np.hstack(
            [
                self._ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        order = np.lexsort((ids, ~scores))[:, : self._scores.shape[1]]
        self._scores[query_indices] = np.take_along_axis(scores, order, axis=1)
        self._ids[query_indices] = np.take_along_axis(ids, order, axis=1)
        self._floors[query_indices] = np.maximum(
            self._floors[query_indices], self._scores[query_indices, -1]
        )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
