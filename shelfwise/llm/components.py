"""Connected components of an edge list, by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from shelfwise.plans.lookup import Lookup
from shelfwise.plans.workspace import ScratchScope, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``high, low`` edges in which each ``high`` occurs once, paired with its component's minimum node.

    Input edges must satisfy ``high > low``. Edges that already form stars need only one pass.
    Neighbours are aggregated rather than collected into lists, so node degree is not limited.
    """
    with ScratchScope() as scratch:
        while True:
            edges = stage(edges.distinct())
            scratch.sweep(edges)
            endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
            nodes = _find_min_neighbours(endpoints)
            if not nodes.measures["n_forks"]:
                return scratch.keep(edges)
            star_edges = stage(
                nodes.join(edges, "least", by="low")
                .select("high", "least")
                .toDF("node", "low")
            )
            star_edges = _find_min_neighbours(star_edges).join(star_edges, "least")
            new_high = when(col("low") == col("least"), col("node")).otherwise(
                col("low")
            )
            edges = star_edges.select(new_high.alias("high"), col("least").alias("low"))


def _find_min_neighbours(endpoints: DataFrame) -> Lookup:
    """Compute each node's minimum neighbour and degree.

    ``n_forks`` counts nodes with a smaller neighbour and more than one edge; it is 0 for a forest of stars.
    """
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    return Lookup(
        nodes,
        "node",
        load="degree",
        measures={"n_forks": expr("count_if(least < node AND degree > 1)")},
    )
