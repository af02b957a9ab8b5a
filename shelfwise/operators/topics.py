"""Topic clustering with k-means on L2-normalized TF-IDF vectors, over the full vocabulary.

MLlib's k-means keeps dense centroids in one process, which does not scale to arbitrarily large
vocabularies. Here the centroids are a table with one row per term and one column per cluster.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    expr,
    get,
    lit,
    transform,
    when,
)

from shelfwise.operators.tfidf import unit_weights
from shelfwise.plans.lookup import Lookup, IterativeJoin
from shelfwise.plans.ordering import TIE_TOLERANCE, get_top_k
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    stage,
)

log = logging.getLogger(__name__)


def cluster_documents(
    weights: DataFrame, k: int = 20, tolerance: float = 0.04
) -> DataFrame:
    """Return ``doc_id, cluster, distance``, where ``distance`` is the squared distance to the centroid.

    Converges when the fraction of documents with a nearer centroid is at most ``tolerance``. Identical
    vectors share a cluster, and all ``k`` clusters are used if there are that many distinct vectors.
    """
    postings = stage(unit_weights(weights).select("doc_id", "term", "unit_weight"))
    fingerprints = _hash_vectors(postings)

    # Fingerprints are hashes, so the lowest ones are a random sample of distinct vectors.
    seeds = get_top_k(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        ["fingerprint"],
        k,
    )
    assignments = seeds.select("doc_id", (col("pos") - 1).alias("cluster"))
    with ScratchScope() as scratch, IterativeJoin(postings) as postings_join:
        return scratch.keep(
            _run_kmeans(postings_join, fingerprints, assignments, k, tolerance, scratch)
        )


def _run_kmeans(
    postings: IterativeJoin,
    fingerprints: DataFrame,
    assignments: DataFrame,
    k: int,
    tolerance: float,
    scratch: ScratchScope,
) -> DataFrame:
    """Reassign documents to their nearest centroids and reseed empty clusters until convergence."""
    while True:
        centroids = _Centroids(postings, assignments, k)
        scored_docs, n_reassigned = _assign_clusters(centroids.distances())
        scratch.sweep(scored_docs, postings.rows)
        log.info("topics: %d documents have a nearer centre", n_reassigned)
        assignments = scored_docs.select("doc_id", col("nearest").alias("cluster"))

        empty_clusters = [
            cluster for cluster, size in enumerate(centroids.sizes) if not size
        ]
        seeds, n_seeds = (
            _reseed_empty_clusters(
                scored_docs.join(fingerprints, "doc_id"), empty_clusters
            )
            if empty_clusters
            else (None, 0)
        )
        if n_seeds:
            with_seeds = assignments.join(fingerprints, "doc_id").join(
                broadcast(seeds), "fingerprint", "left"
            )
            assignments = with_seeds.select(
                "doc_id", coalesce("founded", "cluster").alias("cluster")
            )
        elif n_reassigned <= tolerance * sum(centroids.sizes):
            return scored_docs.select("doc_id", "cluster", "distance")


class _Centroids:
    """The centroids of the clusters in ``assignments``, stored as sums and ``sizes``.

    Deferring the division to the last step lets every iteration reuse the same generated code.
    """

    def __init__(self, postings: IterativeJoin, assignments: DataFrame, k: int):
        self._columns = {
            f"sum{cluster}": f"cluster = {cluster}" for cluster in range(k)
        }
        counts = {
            name: expr(f"count_if({is_member})")
            for name, is_member in self._columns.items()
        }
        membership = Lookup(assignments, "doc_id", measures=counts)
        self.sizes = [membership.measures[name] for name in self._columns]
        self._postings = postings.attach(membership, "cluster", how="left")

        pivoted = [
            expr(f"sum(if({is_member}, total, 0D)) AS {name}")
            for name, is_member in self._columns.items()
        ]
        sums = (
            self._postings.groupBy("term", "cluster")
            .agg(F.sum("unit_weight").alias("total"), count("*").alias("n"))
            .groupBy("term")
            .agg(F.sum("n").alias("df"), *pivoted)
        )
        squared_norms = {
            name: expr(f"coalesce(sum({name} * {name}), 0D)") for name in self._columns
        }
        self._sums = Lookup(sums, "term", load="df", measures=squared_norms)

    def distances(self) -> DataFrame:
        """Return ``doc_id, cluster, distances``, with each document's squared distance to every centroid."""
        dot_products = ", ".join(f"sum(unit_weight * {name})" for name in self._columns)
        squared_distance = "greatest(0D, square - 2 * dot / sizes[c] + squares[c] / sizes[c] / sizes[c])"
        distances = f"transform(dots, (dot, c) -> if(sizes[c] > 0, {squared_distance}, double('inf')))"
        return (
            self._sums.join(self._postings, *self._columns)
            .groupBy("doc_id", "cluster")
            .agg(
                expr("sum(unit_weight * unit_weight) AS square"),
                expr(f"array({dot_products}) AS dots"),
            )
            .withColumn("sizes", lit(self.sizes))
            .withColumn(
                "squares", lit([self._sums.measures[name] for name in self._columns])
            )
            .selectExpr("doc_id", "cluster", f"{distances} AS distances")
        )


def _hash_vectors(postings: DataFrame) -> DataFrame:
    """Hash each document's vector into a ``fingerprint``."""
    entry_hash = expr("if(unit_weight = 0, 0, xxhash64(term, rint(unit_weight * 1e6)))")
    return materialize(
        postings.groupBy("doc_id").agg(bit_xor(entry_hash).alias("fingerprint"))
    )


def _assign_clusters(distances: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's current ``distance`` and ``nearest`` cluster, and the reassignment count.

    Ties go to the document's current cluster, then to the lowest cluster id.
    """
    current_distance = get("distances", col("cluster"))
    min_distance = col("least")
    first_nearest = (
        array_position(
            transform(
                "distances", lambda value: value <= min_distance + TIE_TOLERANCE / 2
            ),
            True,
        )
        - 1
    )
    nearest = when(
        current_distance <= min_distance + TIE_TOLERANCE, col("cluster")
    ).otherwise(first_nearest.cast("int"))
    scored_docs, metrics = materialize_with_metrics(
        distances.withColumn("least", array_min("distances")).select(
            "doc_id",
            "cluster",
            current_distance.alias("distance"),
            nearest.alias("nearest"),
        ),
        store=stage,
        n_moving=expr("count_if(NOT cluster <=> nearest)"),
    )
    return scored_docs, metrics["n_moving"]


def _reseed_empty_clusters(
    scored_docs: DataFrame, empty_clusters: list[int]
) -> tuple[DataFrame, int]:
    """Seed empty clusters with the vectors farthest from their centroids; return the seeds and their count."""
    candidates = (
        scored_docs.where(col("distance") > TIE_TOLERANCE)
        .groupBy("fingerprint")
        .agg(F.max("distance").alias("distance"))
    )
    farthest = get_top_k(
        candidates, [desc("distance"), "fingerprint"], len(empty_clusters)
    )
    new_cluster = element_at(lit(empty_clusters), col("pos")).alias("founded")
    return materialize_with_count(farthest.select("fingerprint", new_cluster))
