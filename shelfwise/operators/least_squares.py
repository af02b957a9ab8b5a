"""ALS half-steps: solve for the factor vectors of one side with those of the other side held fixed.

Training, resuming and folding in new ids are all built from these steps. Unlike MLlib's implementation,
they support any number of ratings per id and ratings of any magnitude.

A *partner* is an id on the opposite side of a rating. A *report* is the message a block sends to a partner,
holding either a list of the block's relevant vectors or their partial normal equations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfwise.functions import bundles, kernels
from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.ordering import get_top_k_per_group
from shelfwise.plans.parallel import (
    apply_to_nonempty_blocks,
    group_by_block,
    cogroup_by_block,
    materialize_by_block,
    estimate_task_count,
)
from shelfwise.plans.skew import KeyDistribution, get_min_hot_key_rows
from shelfwise.plans.workspace import materialize, materialize_chain, compute_metrics

RATINGS_PER_MERGE = 1_000_000

# Larger blocks amortize each shuffled vector and each report over more pairs.
PAIRS_PER_BLOCK = 2_000_000
IDS_PER_BLOCK = 100_000

# Likewise, larger tasks amortize each reported vector over more partners.
REPORTED_VECTORS_PER_TASK = 1_000_000

# Number of listed pairs such a task can hold in addition to each vector.
PAIRS_PER_REPORTED_VECTOR = 2

# Below this many pairs, co-locating ids by partner and bundling the shuffled vectors cost more than they save.
BUNDLED_FROM_PAIRS = 1_000_000

# At typical ranks, a report of partial sums is about the size of this many listed vectors.
VECTORS_PER_SUM = 50


def aggregate_duplicate_pairs(ratings: DataFrame, by: str | None = None) -> DataFrame:
    """Return one row per pair with its mean ``rating`` and number of ``copies``; the ALS solution is unchanged.

    Unless the column ``by`` has a hot key, the result is partitioned by it, so grouping by it needs no further shuffle.
    """
    # Scaling by a power of two is exact, and keeps the sum of huge ratings from overflowing.
    mean = avg(col("rating") / 2.0**64) * 2.0**64
    aggregates = mean.alias("rating"), count("*").alias("copies")
    if (
        by is None
        or (distribution := KeyDistribution.take(ratings, [by])).hot is not None
    ):
        return materialize(ratings.groupBy(*PAIR_KEY).agg(*aggregates))
    n_tasks = estimate_task_count(
        ratings.sparkSession, distribution.n_rows, RATINGS_PER_MERGE
    )
    return materialize_chain(
        ratings.repartition(n_tasks, by).groupBy(*PAIR_KEY).agg(*aggregates)
    )


class RatingBlocks:
    """The output of ``aggregate_duplicate_pairs``, partitioned once by user or item into blocks of bounded size.

    A hot id is split into shards in different blocks. Its normal equations are then summed
    across the shards, which gives the same solution.

    With ``for_reports``, blocks may be up to twice as large if few pairs need a vector of their own.
    On large inputs, ids that share a rare partner are also co-located, so its vector is sent to fewer blocks,
    and ``rare_counts`` holds a histogram of the number of rare partners per id.
    """

    def __init__(
        self, pairs: DataFrame, id_col: str, partner: str, for_reports: bool = False
    ):
        spark = pairs.sparkSession
        pairs = pairs.withColumnsRenamed({id_col: "id", partner: "partner"})
        id_stats = Lookup(
            pairs.groupBy("id")
            .agg(*_count_aggregates())
            .withColumn("place", F.hash("id")),
            "id",
            load="n_pairs",
        )
        self.ids = id_stats.table.select("id", "n_ratings")
        shard_size = get_min_hot_key_rows(spark)
        # Every step launches one task per block, so blocks much smaller than a shard are not worth the overhead.
        max_useful_blocks = math.ceil(
            2 * id_stats.total_load / min(shard_size, PAIRS_PER_BLOCK)
        )
        blocks_for_pairs = min(
            estimate_task_count(spark, id_stats.total_load, PAIRS_PER_BLOCK),
            max_useful_blocks,
        )
        self.n_blocks = max(
            1, blocks_for_pairs, math.ceil(id_stats.n_rows / IDS_PER_BLOCK)
        )
        if for_reports and self.n_blocks > (
            cores := spark.sparkContext.defaultParallelism
        ):
            min_blocks = max(
                self.n_blocks / 2,
                _count_reported_vectors(pairs, "partner", self.n_blocks)
                / REPORTED_VECTORS_PER_TASK,
            )
            self.n_blocks = min(self.n_blocks, cores * math.ceil(min_blocks / cores))
        self.n_pairs = id_stats.total_load
        self.has_cut_ids = id_stats.top_load > shard_size
        self.rare_counts = None
        if for_reports and self.n_pairs >= BUNDLED_FROM_PAIRS and self.n_blocks > 1:
            id_stats = Lookup(
                _colocate_by_partner(id_stats.table, pairs, self.n_blocks),
                "id",
                load="n_pairs",
            )
            self.rare_counts = dict(id_stats.table.groupBy("n_rare").count().collect())
        entries = collect_list(struct("partner", "rating", "copies")).alias("entries")
        if self.has_cut_ids:
            salt = pmod(xxhash64("partner"), ceil(col("n_pairs") / shard_size)).alias(
                "piece"
            )
            stat_cols = "n_pairs", "n_ratings", "place"
            grouped = (
                id_stats.join(pairs, *stat_cols)
                .groupBy("id", salt, *stat_cols)
                .agg(entries)
            )
        else:
            grouped = (
                pairs.groupBy("id")
                .agg(*_count_aggregates(), entries)
                .withColumn("piece", lit(0))
            )
            if self.rare_counts:
                grouped = grouped.join(id_stats.table.select("id", "place"), "id")
            else:
                grouped = grouped.withColumn("place", F.hash("id"))
        shards = grouped.selectExpr(
            f"int(pmod(bigint(place) + piece, {self.n_blocks})) AS block",
            "id",
            "n_ratings",
            f"n_pairs <= {shard_size} AS is_whole",
            "entries.partner AS partners",
            "entries.rating AS ratings",
            "entries.copies AS copies",
        )
        self._pieces = materialize_by_block(shards, "block", self.n_blocks)
        self._cut_pieces = None
        if self.has_cut_ids:
            self._cut_pieces = materialize_by_block(
                self._pieces.where("NOT is_whole"), "block", self.n_blocks
            )

    def address(self, vectors: DataFrame) -> DataFrame:
        """Add a ``feeds`` column listing the blocks that need each partner ``id``. Every partner must be present."""
        routes = self._pieces.select(
            explode("partners").alias("id"), "block"
        ).distinct()
        return vectors.join(
            routes.groupBy("id").agg(collect_list("block").alias("feeds")), "id"
        )

    def reports(
        self,
        vectors: DataFrame,
        n_homes: int,
        penalty: float,
        confidence: float | None = None,
    ) -> DataFrame:
        """Build reports from this side's ``id, features`` for a ``PartnerSolver`` with ``n_homes`` partitions."""
        same_id_type = (
            vectors.schema["id"].dataType == self._pieces.schema["id"].dataType
        )
        if self.has_cut_ids or self.rare_counts or not same_id_type:
            block_vectors = self._pieces.select("block", "id").join(
                vectors.select("id", "features"), "id"
            )
        else:
            block_vectors = vectors.withColumn(
                "block", pmod(F.hash("id"), self.n_blocks)
            )
        return self._report_given(
            self._pieces,
            block_vectors,
            kernels.RidgeSolver(penalty, confidence),
            n_homes,
        )

    def derived_reports(
        self,
        features: Column,
        n_homes: int,
        penalty: float,
        confidence: float | None = None,
    ) -> DataFrame:
        """Build ``reports`` for vectors that depend only on the ``id``, computing them within each block."""
        solver = kernels.RidgeSolver(penalty, confidence)
        max_listed = self._most_listed()
        blocks = self._pieces.withColumn("features", features).groupBy("block")
        return blocks.applyInArrow(
            lambda block: solver.report_block(
                block, block["features"], max_listed, n_homes
            ),
            self._report_schema(),
        )

    def solved_reports(
        self,
        partners: DataFrame,
        n_homes: int,
        penalty: float,
        confidence: float | None = None,
    ) -> DataFrame:
        """Build ``reports`` for the result of ``solve``. Unsplit ids are solved and reported in the same task.

        With ``confidence`` or split ids, ``partners`` is read twice and should be materialized.
        """
        solver = _build_ridge_solver(partners, penalty, confidence)
        unsplit = self._pieces.where("is_whole") if self.has_cut_ids else self._pieces
        routed_vectors = self._delivered(partners)
        reports = self._report(
            unsplit,
            routed_vectors,
            solver,
            n_homes,
            lambda block, vectors: solver.solve_block(block, vectors)["features"],
        )
        if not self.has_cut_ids:
            return reports
        split_vectors = _solve_split_ids(
            self._solve_pieces(self._cut_pieces, partners, solver), solver
        )
        block_vectors = self._cut_pieces.select("block", "id").join(
            split_vectors.select("id", "features"), "id"
        )
        return reports.union(
            self._report_given(
                self._cut_pieces, materialize_chain(block_vectors), solver, n_homes
            )
        )

    def solve(
        self, partners: DataFrame, penalty: float, confidence: float | None = None
    ) -> DataFrame:
        """Solve for this side's ``id, n_ratings, features``, given partner vectors with a ``feeds`` column."""
        solver = _build_ridge_solver(partners, penalty, confidence)
        solved = self._solve_pieces(self._pieces, partners, solver)
        if not self.has_cut_ids:
            return solved.drop("sums")
        solved = materialize(solved)
        return (
            solved.where("sums IS NULL")
            .drop("sums")
            .unionByName(_solve_split_ids(solved, solver))
        )

    def explain(
        self,
        partners: DataFrame,
        targets: DataFrame,
        penalty: float,
        n_contributors: int,
    ) -> DataFrame:
        """Return ``id, target, partner, share, pos`` for the top contributors to each ``id, target`` score.

        A partner's share is the score the id's solved vector would give the target if all its other
        ratings were 0, so the shares of all its partners sum to the score. Assumes few targets per id.
        """
        solver = kernels.RidgeSolver(penalty)
        shards = self._pieces.join(
            targets.groupBy("id").agg(collect_list("target").alias("targets")), "id"
        )
        if not self.has_cut_ids:
            shards = materialize(
                shards.withColumn("sums", lit(None).cast("array<double>"))
            )
        else:
            total_sums = _sum_arrays_by_key(
                self._solve_pieces(self._cut_pieces, self.address(partners), solver),
                "id",
            )
            shards = materialize(shards.join(total_sums, "id", "left"))
        routes = shards.select(
            "block", explode(concat("partners", "targets")).alias("id")
        ).distinct()
        id_type, partner_type = (
            df.schema["id"].dataType.simpleString() for df in (shards, partners)
        )
        contributions = cogroup_by_block(
            shards, routes.join(partners, "id"), "block", self.n_blocks
        ).applyInArrow(
            lambda block, vectors: solver.explain_block(block, vectors, n_contributors),
            f"id {id_type}, target {partner_type}, partner {partner_type}, share double, pos int",
        )
        if not self.has_cut_ids:
            return contributions
        return get_top_k_per_group(
            contributions.drop("pos"),
            ["id", "target"],
            [desc("share"), "partner"],
            n_contributors,
        )

    def _delivered(self, partners: DataFrame) -> DataFrame:
        """Route partner vectors to each ``block`` in their ``feeds``, in a format ``bundles.to_vector_table`` accepts."""
        if self.n_pairs < BUNDLED_FROM_PAIRS:
            return partners.selectExpr("explode(feeds) AS block", "id", "features")
        schema = f"block int, ids array<{partners.schema['id'].dataType.simpleString()}>, bundle binary"
        return partners.select("id", "feeds", "features").mapInArrow(
            bundles.bundle_by_block, schema
        )

    def _beside(self, shards: DataFrame, vectors: DataFrame) -> PandasCogroupedOps:
        """Cogroup the vectors with the materialized blocks, shuffling only the vectors."""
        # Re-alias the columns to avoid ambiguous references when the vectors derive from the same pairs.
        shards, vectors = (df.toDF(*df.columns) for df in (shards, vectors))
        return shards.groupBy("block").cogroup(
            group_by_block(vectors, "block", self.n_blocks)
        )

    def _solve_pieces(
        self, shards: DataFrame, partners: DataFrame, solver: kernels.RidgeSolver
    ) -> DataFrame:
        id_type = shards.schema["id"].dataType.simpleString()
        return apply_to_nonempty_blocks(
            self._beside(shards, self._delivered(partners)),
            lambda block, vectors: solver.solve_block(block, vectors),
            f"id {id_type}, n_ratings bigint, features array<float>, sums array<double>",
        )

    def _report_given(
        self,
        shards: DataFrame,
        block_vectors: DataFrame,
        solver: kernels.RidgeSolver,
        n_homes: int,
    ) -> DataFrame:
        def lookup_features(block: pa.Table, vectors: pa.Table) -> pa.ChunkedArray:
            return vectors["features"].take(
                pc.index_in(block["id"], vectors["id"].combine_chunks())
            )

        return self._report(
            shards,
            block_vectors.select("block", "id", "features"),
            solver,
            n_homes,
            lookup_features,
        )

    def _report(
        self,
        shards: DataFrame,
        vectors: DataFrame,
        solver: kernels.RidgeSolver,
        n_homes: int,
        features: Callable,
    ) -> DataFrame:
        max_listed = self._most_listed()
        is_split = shards is self._cut_pieces
        return apply_to_nonempty_blocks(
            self._beside(shards, vectors),
            lambda block, block_vectors: solver.report_block(
                block, features(block, block_vectors), max_listed, n_homes, is_split
            ),
            self._report_schema(),
        )

    def _most_listed(self) -> int:
        return get_min_hot_key_rows(self._pieces.sparkSession) // self.n_blocks

    def _report_schema(self) -> str:
        partner_type = self._pieces.schema[
            "partners"
        ].dataType.elementType.simpleString()
        return f"home int, id {partner_type}, n_ratings bigint, source int, bundle int, form tinyint, content binary"


class PartnerSolver:
    """Solver for the opposite side of a ``RatingBlocks``, using the reports of its blocks.

    A partner receives one compact report from each block it appears in, however many ratings it has there.
    Partners in the same partition (their ``home``) are solved in one task and share the vectors those reports list.
    """

    def __init__(self, pairs: DataFrame, id_col: str, blocks: RatingBlocks):
        self.ids = (
            pairs.groupBy(col(id_col).alias("id"))
            .agg(*_count_aggregates())
            .select("id", "n_ratings")
        )
        self.n_reported = _count_reported_vectors(pairs, id_col, blocks.n_blocks)
        # Each extra partition replicates vectors, which is not worth it for less than half a block's work.
        max_useful_homes = math.ceil(
            2 * blocks.n_blocks * self.n_reported / max(1, blocks.n_pairs)
        )
        cores = pairs.sparkSession.sparkContext.defaultParallelism
        parallelism = min(blocks.n_blocks, cores, max_useful_homes)
        self.n_homes = max(
            1, parallelism, math.ceil(self.n_reported / REPORTED_VECTORS_PER_TASK)
        )
        if blocks.rare_counts:
            self.n_homes = next(
                (n for n in range(2, self.n_homes) if self._fit_in(n, blocks, cores)),
                self.n_homes,
            )

    def _fit_in(self, n_homes: int, blocks: RatingBlocks, cores: int) -> bool:
        """Return whether ``n_homes`` partitions suffice, given that each stores a vector once for all its pairs."""
        n_rare, n_ids = np.array(list(blocks.rare_counts.items())).T
        n_listed = n_ids @ n_rare / n_homes
        n_distinct = n_ids @ (1 - (1 - 1 / n_homes) ** n_rare)
        sums_size = self.n_reported / n_homes - n_listed
        # Idle cores are acceptable if no partition has more pairs than a block; their memory lets a partition double.
        is_fast_enough = (
            n_homes >= cores or n_listed <= blocks.n_pairs / blocks.n_blocks
        )
        capacity = REPORTED_VECTORS_PER_TASK * (2 if 2 * n_homes <= cores else 1)
        return (
            is_fast_enough
            and n_distinct + sums_size <= capacity
            and n_listed <= PAIRS_PER_REPORTED_VECTOR * capacity
        )

    def solve(
        self,
        reports: DataFrame,
        rank: int,
        penalty: float,
        confidence: float | None = None,
    ) -> DataFrame:
        """Solve for the partners' ``id, n_ratings, feeds, features``, where ``feeds`` lists the reporting blocks."""
        solver = kernels.RidgeSolver(penalty, confidence)
        id_type = reports.schema["id"].dataType.simpleString()
        # A report with a null home applies to all partners, so replicate it to every partition.
        homes = expr(
            f"explode(if(home IS NULL, sequence(0, {self.n_homes - 1}), array(home)))"
        )
        return group_by_block(
            reports.withColumn("home", homes), "home", self.n_homes
        ).applyInArrow(
            lambda block: solver.solve_reports(block, rank),
            f"id {id_type}, n_ratings bigint, feeds array<int>, features array<float>",
        )


def fit_vectors(
    ratings: DataFrame,
    id_col: str,
    partner: str,
    partner_vectors: DataFrame,
    penalty: float,
) -> DataFrame:
    """Return ``id, n_ratings, features`` for each id in ``id_col``. Every partner must have a vector."""
    blocks = RatingBlocks(aggregate_duplicate_pairs(ratings), id_col, partner)
    return blocks.solve(blocks.address(partner_vectors), penalty)


def _count_aggregates() -> list[Column]:
    return [count("*").alias("n_pairs"), F.sum("copies").alias("n_ratings")]


def _colocate_by_partner(
    id_stats: DataFrame, pairs: DataFrame, n_blocks: int
) -> DataFrame:
    """Set each id's partition hash (``place``) to that of its rarest shared partner.

    An id keeps its own hash if co-locating could put more pairs together than a shard holds.
    Also adds ``n_rare``, the number of its partners that are too rare to receive partial sums.
    """
    popular_partners = Lookup(
        pairs.groupBy("partner")
        .count()
        .where(col("count") > VECTORS_PER_SUM * n_blocks),
        "partner",
    )
    n_ids = count("*").over(Window.partitionBy("partner"))
    rare_pairs = popular_partners.drop(pairs).select(
        "id", n_ids.alias("n_ids"), F.hash("partner").alias("place")
    )
    shared_partner = when(
        col("n_ids").between(2, VECTORS_PER_SUM), struct("n_ids", "place")
    )
    rare_stats = rare_pairs.groupBy("id").agg(
        count("*").alias("n_rare"), F.min(shared_partner).alias("rarest")
    )
    return id_stats.join(rare_stats, "id", "left").selectExpr(
        "id",
        "n_pairs",
        "n_ratings",
        f"if(n_pairs * rarest.n_ids <= {get_min_hot_key_rows(pairs.sparkSession)}, rarest.place, place) AS place",
        "coalesce(n_rare, 0) AS n_rare",
    )


def _count_reported_vectors(pairs: DataFrame, partner: str, n_blocks: int) -> int:
    """Return the total size, in vectors, of the reports that ``n_blocks`` blocks send to the partners."""
    total_size = F.sum(least("count", lit(VECTORS_PER_SUM * n_blocks)))
    return compute_metrics(pairs.groupBy(partner).count(), n=total_size)["n"] or 0


def _build_ridge_solver(
    partners: DataFrame, penalty: float, confidence: float | None
) -> kernels.RidgeSolver:
    return kernels.RidgeSolver(
        penalty, confidence, 0.0 if confidence is None else _gram_matrix(partners)
    )


def _solve_split_ids(partial_sums: DataFrame, solver: kernels.RidgeSolver) -> DataFrame:
    """Return ``id, n_ratings, features`` for the split ids by combining the partial ``sums`` of their shards."""

    @arrow_udf("array<float>")
    def solve_from_sums(sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
        return solver.solve_sums(sums, n_ratings)

    return (
        _sum_arrays_by_key(partial_sums, "id", "n_ratings")
        .withColumn("features", solve_from_sums("sums", "n_ratings"))
        .drop("sums")
    )


def _sum_arrays_by_key(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``sums`` arrays element-wise for each key."""
    return (
        parts.selectExpr(*keys, "posexplode(sums) AS (cell, value)")
        .groupBy(*keys, "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(cell, value))).value AS sums"))
    )


def _gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Return the rank-by-rank sum of the vectors' outer products."""
    partial_sums = vectors.select("features").mapInArrow(
        kernels.gram_of_vectors, "sums array<double>"
    )
    flat_gram = np.array(_sum_arrays_by_key(partial_sums).first().sums)
    rank = math.isqrt(len(flat_gram))
    return flat_gram.reshape(rank, rank)
