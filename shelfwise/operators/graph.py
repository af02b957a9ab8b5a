"""K-core and connected components of the bipartite user-item rating graph."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfwise.operators.dictionaries import KINDS
from shelfwise.operators.ratings import MIN_ACTIVE_RATINGS, PAIR_KEY, has_both_ids
from shelfwise.plans.frames import union_all
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize,
    materialize_with_count,
    stage,
)

log = logging.getLogger(__name__)

# Real data converges within a few passes; needing this many suggests the graph has long chains.
PASSES_PER_SHORTCUT = 8

# A node ID packs a unique item number into this many low bits, with the item's popularity tier above them.
SERIAL_BITS = 56


def _build_edges(ratings: DataFrame) -> DataFrame:
    return materialize(
        ratings.where(has_both_ids()).groupBy(*PAIR_KEY).agg(count("*").alias("n_rows"))
    )


def compute_k_core(
    ratings: DataFrame, min_items: int = MIN_ACTIVE_RATINGS, min_users: int = 2
) -> DataFrame:
    """Find the largest subgraph where every user has at least ``min_items`` and every item at least ``min_users``.

    Returns ``user_id, item_id, n_rows``. Low-degree users and items are removed alternately until none remain.
    """
    min_degree = {"user": min_items, "item": min_users}

    def find_low_degree_nodes(edges: DataFrame, kind: str) -> Lookup:
        return Lookup(
            _degree_slack(edges, kind, min_degree).where("slack < 0").drop("slack"),
            f"{kind}_id",
        )

    with ScratchScope() as scratch:
        edges = _build_edges(ratings)
        for n_passes in itertools.count(1):
            edges = materialize(find_low_degree_nodes(edges, "user").drop(edges))
            scratch.sweep(edges)
            low_degree_items = find_low_degree_nodes(edges, "item")
            log.info(
                "dense core: pass %d finds %d sparse items",
                n_passes,
                low_degree_items.n_rows,
            )
            if not low_degree_items.n_rows:
                return scratch.keep(edges).select(*PAIR_KEY, "n_rows")
            edges = low_degree_items.drop(
                edges
                if n_passes % PASSES_PER_SHORTCUT
                else _prune_chains(edges, min_degree)
            )


def _degree_slack(edges: DataFrame, kind: str, min_degree: dict[str, int]) -> DataFrame:
    """Compute how many edges each user or item can lose before dropping below its minimum degree."""
    return edges.groupBy(f"{kind}_id").agg(
        (count("*") - min_degree[kind]).alias("slack")
    )


def _prune_chains(edges: DataFrame, min_degree: dict[str, int]) -> DataFrame:
    """Remove in one step the chains that would otherwise lose only one edge per pass.

    A node with no slack is removed as soon as any neighbour is. A connected component of such nodes
    can therefore be dropped entirely if one of them is already below its minimum degree.
    """
    no_slack = {
        kind: Lookup(
            _degree_slack(edges, kind, min_degree).where("slack <= 0"), f"{kind}_id"
        )
        for kind in KINDS
    }
    node_components = materialize(
        components(no_slack["user"].keep(no_slack["item"].keep(edges)))
    )
    members = {
        kind: node_components.where(col("kind") == kind).select(
            col("external_id").alias(f"{kind}_id"), "component"
        )
        for kind in KINDS
    }
    low_degree_members = (
        members[kind].join(no_slack[kind].table.where("slack < 0"), f"{kind}_id")
        for kind in KINDS
    )
    components_to_drop = build_distinct_key_lookup(
        union_all(df.select("component") for df in low_degree_members), "component"
    )
    for kind in KINDS:
        edges = build_distinct_key_lookup(
            components_to_drop.keep(members[kind]), f"{kind}_id"
        ).drop(edges)
    return edges


def components(ratings: DataFrame) -> DataFrame:
    """Find each user's and item's connected component, identified by its minimum item ID, and its size.

    Returns ``kind, external_id, component, n_users, n_items``. Each user is replaced by edges from one
    of their items (the anchor) to the others, so the iterations run only on the much smaller item graph.
    """
    edges = _build_edges(ratings)
    node_id = (
        shiftleft(floor(log2("n")), SERIAL_BITS) + monotonically_increasing_id()
    ).alias("node")
    items = Lookup(
        edges.groupBy("item_id").agg(count("*").alias("n")).select("*", node_id),
        "item_id",
        load="n",
    )
    edges = items.join(edges, "node")
    users = Lookup(
        edges.groupBy("user_id").agg(
            F.max("node").alias("anchor"), count("*").alias("n")
        ),
        "user_id",
        load="n",
    )
    item_edges = users.join(edges, "anchor").select(
        "node", col("anchor").alias("other")
    )

    members = items.table.select(
        lit("item").alias("kind"), col("item_id").alias("external_id"), "node"
    ).union(users.table.select(lit("user"), "user_id", "anchor"))
    with ScratchScope() as scratch:
        members = scratch.keep(
            materialize(_relabel(members, _label_components(item_edges, scratch)))
        )
    is_item = col("kind") == "item"
    component_stats = members.groupBy("node").agg(
        F.min(when(is_item, col("external_id"))).alias("component"),
        count_if(~is_item).alias("n_users"),
        count_if(is_item).alias("n_items"),
        count("*").alias("n"),
    )
    return (
        Lookup(component_stats, "node", load="n")
        .join(members, "component", "n_users", "n_items")
        .drop("node")
    )


def _label_components(edges: DataFrame, scratch: ScratchScope) -> Lookup | None:
    """Assign one ``label`` per connected component of the ``node, other`` edges, by repeated graph contraction.

    Each pass draws new random priorities and relabels every node with the highest-priority node in its
    neighbourhood. This shrinks any graph, even a long chain, by a constant factor, so it takes
    O(log(nodes)) passes.
    """
    contractions = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges:
        log.info("components: %d edges left", n_edges)
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_priority, other_priority = (
            _contraction_priority(endpoint, seed=len(contractions))
            for endpoint in ("node", "other")
        )
        best_label = max_by(
            when(other_priority > node_priority, col("other")).otherwise(col("node")),
            greatest(node_priority, other_priority),
        )
        node_labels = symmetric_edges.groupBy("node").agg(
            best_label.alias("label"), count("*").alias("n")
        )
        labels = Lookup(node_labels, "node", load="n")
        contractions.append(labels)
        relabelled = labels.join(
            labels.join(edges, "label"), col("label").alias("other_label"), by="other"
        )
        edges, n_edges = _deduplicate_edges(
            relabelled.select("label", "other_label").toDF("node", "other")
        )
        scratch.sweep(edges, *(labels.table for labels in contractions))

    roots = None
    for labels in reversed(contractions):
        relabelled = _relabel(
            labels.table.select(
                col("node").alias("origin"), col("label").alias("node")
            ),
            roots,
        )
        roots = Lookup(
            relabelled.select(col("origin").alias("node"), col("node").alias("label")),
            "node",
        )
    return roots


def _contraction_priority(node_col: str, seed: int) -> Column:
    """Rank nodes by popularity tier, then by a seeded hash, so hubs absorb their neighbours in one pass."""
    tiebreaker = shiftrightunsigned(xxhash64(lit(seed), node_col), 64 - SERIAL_BITS)
    return shiftleft(shiftright(node_col, SERIAL_BITS), SERIAL_BITS) + tiebreaker


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize_with_count(
        edges.where(col("node") != col("other")).select(*endpoints).distinct(), stage
    )


def _relabel(rows: DataFrame, labels: Lookup | None) -> DataFrame:
    if labels is None:
        return rows
    return (
        labels.join(rows, "label", how="left")
        .withColumn("node", coalesce("label", "node"))
        .drop("label")
    )
