"""Double-precision arithmetic on dense vectors stored in array columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sqrt


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    )


def l2_norm(vector: str) -> Column:
    return sqrt(dot(vector, vector))


def mean_vector(vector: str, rank: int) -> Column:
    """Return an aggregate expression for the element-wise mean of vectors with ``rank`` dimensions."""
    return expr(
        "array({})".format(", ".join(f"avg({vector}[{i}])" for i in range(rank)))
    )


def random_vector(key: str, rank: int, seed: int) -> Column:
    """Return a non-negative pseudorandom vector with a norm near 1, deterministic for a given key and seed."""
    scale = (3 / rank) ** 0.5 / 2**32
    return expr(
        f"transform(sequence(1, {rank}), i -> float(pmod(xxhash64({seed}, {key}, i), {2**32}) * {scale}D))"
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id, features`` with every vector L2-normalized. Zero vectors stay zero."""
    # Scale in the aggregate's finish function so that the norm is computed once rather than per element.
    normalized = expr(
        """aggregate(features, 0D, (total, x) -> total + double(x) * x,
                     total -> transform(features, x -> if(total = 0, 0D, x / sqrt(total))))"""
    )
    return vectors.select("id", normalized.alias("features"))
