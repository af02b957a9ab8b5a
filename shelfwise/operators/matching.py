"""Top-k maximum inner product search between two tables of ``id, features`` vectors.

Results are ``id, pos, match_id, score``. Vectors are cogrouped into *tiles* of bounded size, where a task
multiplies a matrix of queries (``requests``) by one of candidates (``offers``) and emits only each query's top k.
Intermediate results are shuffled as *match lists*: one ``id, match_ids, scores`` row per query.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from shelfwise.functions import kernels, vectors
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.ordering import (
    add_row_numbers,
    add_row_numbers_by_range,
    sample_rows,
)
from shelfwise.plans.parallel import (
    group_by_block,
    cogroup_by_block,
    estimate_task_count,
)
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize,
    materialize_with_count,
    compute_metrics,
    release_shuffles,
    stage,
)

log = logging.getLogger(__name__)

# The larger a tile, the fewer copies of each vector are shuffled.
ITEMS_PER_BLOCK = 131_072
REQUESTS_PER_TILE = 65_536
MATCHES_PER_TILE = 8_000_000
MATCHES_PER_MERGE = 2_000_000

# Norms within this ratio differ only by rounding error.
EQUALLY_LONG = 1 + 1e-9

# Use more cells than blocks, so that few cells span two clusters of directions.
CELLS_PER_BLOCK = 4

# Growth factor for the blocks probed per round of the exact search, and for the shortlist size per attempt.
GROWTH = 4
FIRST_SHORTLIST = 256
AUDITED_QUERIES = 2000


def top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip: DataFrame | None = None,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``k`` items for each query, excluding the (query id, item id) pairs in ``skip``.

    If the queries have a ``floor`` column, only items scoring above it are returned. Vectors with a positive
    ``divisor`` column are shuffled unscaled, then divided by it in double precision at scoring time. Both
    inputs are read several times and should be materialized.
    """
    return _entries(top_k_match_lists(queries, items, k, skip, block_size))


def top_k_match_lists(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip: DataFrame | None = None,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the result of ``top_k_matches`` as one match list per query that has a match.

    All queries are first scored against one block of the highest-norm items. Only those whose k-th score
    a lower-norm item could beat go on to search the remaining items.
    """
    floor = col("floor") if "floor" in queries.columns else lit(None)
    queries = queries.select(
        *_vector_columns(queries), coalesce(floor, lit(-math.inf)).alias("floor")
    )
    items = items.select(*_vector_columns(items))
    n_items = items.count()
    if n_items <= block_size:
        requests = queries
        if skip is not None:
            requests = queries.join(
                _build_skip_lists(skip, items.withColumn("block", lit(0))), "id", "left"
            )
        return _score_all_pairs(requests, queries.count(), items, k)

    with ScratchScope() as scratch:
        items = stage(items.withColumn("length", _scaled_norm(items)))
        quantile = (n_items - block_size - 0.5) / n_items
        accuracy = 1000 * math.ceil(n_items / block_size)
        cutoff = (
            EQUALLY_LONG
            * compute_metrics(
                items, length=percentile_approx("length", quantile, accuracy)
            )["length"]
        )
        high_norm_items = items.where(col("length") > cutoff)
        remaining_items = items.where(col("length") <= cutoff)
        if high_norm_items.isEmpty():
            return scratch.keep(
                _search_in_rounds(queries, None, remaining_items, k, skip, block_size)
            )

        top_k = stage(_search_single_block(queries, high_norm_items, k, skip))
        active_queries = stage(
            _with_score_floors(queries, top_k, k).where(
                _scaled_norm(queries) * cutoff > col("floor")
            )
        )
        active_ids = build_distinct_key_lookup(active_queries, "id")
        if not active_ids.n_rows:
            return scratch.keep(top_k)

        if skip is not None:
            skip = active_ids.keep(skip.toDF("id", "match_id"))
        if n_items <= 2 * block_size and remaining_items.count() <= block_size:
            new_matches = _search_single_block(active_queries, remaining_items, k, skip)
            updated_top_k = stage(
                _merge(
                    active_ids.keep(top_k).union(new_matches), 2 * active_ids.n_rows, k
                )
            )
        else:
            updated_top_k = _search_in_rounds(
                active_queries,
                active_ids.keep(top_k),
                remaining_items,
                k,
                skip,
                block_size,
            )
        return scratch.keep(active_ids.drop(top_k).union(updated_top_k))


def _search_single_block(
    queries: DataFrame, items: DataFrame, k: int, skip: DataFrame | None
) -> DataFrame:
    probes, candidates = (df.withColumn("block", lit(0)) for df in (queries, items))
    requests = (
        probes
        if skip is None
        else probes.join(
            _build_skip_lists(skip, candidates).drop("block"), "id", "left"
        )
    )
    return _visit_blocks(probes, requests, candidates, k)


def _search_in_rounds(
    active_queries: DataFrame,
    top_k: DataFrame | None,
    items: DataFrame,
    k: int,
    skip: DataFrame | None,
    block_size: int,
) -> DataFrame:
    """Search ``items``, which must have a ``length`` column, and merge the matches into the running ``top_k`` lists.

    Items are partitioned into blocks of similar direction and norm, so a bounding cone and a norm range give
    an upper bound on each block's scores. Each query probes the blocks in rounds, in descending order of its
    own bounds, and prunes those that cannot beat its ``floor``.
    """
    with ScratchScope() as scratch:
        blocks = stage(_partition_by_direction(items, items.count(), block_size))
        cones = stage(_compute_bounding_cones(blocks))
        static_tables = [
            blocks,
            cones,
            *([] if skip is None else [stage(_build_skip_lists(skip, blocks))]),
        ]
        n_queries = n_active = active_queries.count()
        probe_range = range(1)
        while top_k is None or n_active:
            release_shuffles(items.sparkSession)
            probes, n_probes = materialize_with_count(
                _plan_block_probes(active_queries, n_active, cones, probe_range), stage
            )
            requests = (
                probes
                if skip is None
                else probes.join(static_tables[-1], ["id", "block"], "left")
            )
            new_matches = _visit_blocks(
                probes, requests.join(active_queries, "id"), blocks, k
            )
            top_k = stage(
                new_matches
                if top_k is None
                else _merge(top_k.union(new_matches), n_queries + n_probes, k)
            )

            # Bounds are non-increasing, so a query that pruned the last block of this round is done.
            remaining_queries = active_queries.join(
                probes.where(col("place") == probe_range[-1]), "id", "left_semi"
            )
            active_queries, n_active = materialize_with_count(
                _with_score_floors(remaining_queries, top_k, k), stage
            )
            scratch.sweep(*static_tables, top_k, active_queries)
            probe_range = range(probe_range.stop, probe_range.stop * GROWTH)
        return scratch.keep(top_k)


def approximate_matches(
    queries: DataFrame, items: DataFrame, k: int, rank: int, recall: float = 0.95
) -> DataFrame:
    """Return the approximate top ``k`` items for each query, with exact scores.

    Queries are clustered into cells by direction and scored only against a shortlist of the top items for
    their cell's centroid. The shortlists grow until they reach the target ``recall`` on a sample of
    queries whose exact results are known.
    """
    queries = queries.select("id", "features")
    items = items.select("id", "features")
    n_queries = queries.count()
    query_cells = materialize(
        _assign_cells(queries, n_queries, math.isqrt(n_queries) + 1)
    )
    cell_members = vectors.normalize_vectors(
        query_cells.selectExpr("cell AS id", "features")
    ).groupBy("id")
    centroids = materialize(
        cell_members.agg(vectors.mean_vector("features", rank)).toDF("id", "features")
    )

    sampled_queries = materialize(
        sample_rows(queries, "id", AUDITED_QUERIES, n_queries, seed=1)
    )
    ground_truth = materialize(
        top_k_matches(sampled_queries, items, k)
        .select("id", "match_id")
        .join(query_cells.drop("features"), "id")
    )
    shortlist_pos = coalesce(col("pos").cast("double"), lit(math.inf))
    trial_size = max(k, FIRST_SHORTLIST)
    required_size = math.inf
    while required_size == math.inf:
        shortlists = materialize(
            top_k_matches(centroids, items, trial_size).selectExpr(
                "id AS cell", "pos", "match_id"
            )
        )
        positions = ground_truth.join(shortlists, ["cell", "match_id"], "left")
        required_size = max(
            k,
            compute_metrics(positions, length=percentile_approx(shortlist_pos, recall))[
                "length"
            ]
            or 0,
        )
        trial_size *= GROWTH
    log.info("approximate matches: shortlists of %d items", math.ceil(required_size))

    n_parts = math.ceil(required_size / ITEMS_PER_BLOCK)
    probes = query_cells.withColumn("part", _explode_range(lit(n_parts)))
    probes = probes.selectExpr("id", "features", f"cell * {n_parts}L + part AS block")
    candidates = shortlists.where(col("pos") <= math.ceil(required_size))
    candidates = candidates.selectExpr(
        f"cell * {n_parts}L + pos % {n_parts} AS block", "match_id AS id"
    ).join(items, "id")
    match_lists = _visit_blocks(probes, probes, candidates, k)
    return _entries(
        match_lists if n_parts == 1 else _merge(match_lists, n_parts * n_queries, k)
    )


def _assign_cells(rows: DataFrame, n_rows: int, n_cells: int) -> DataFrame:
    """Assign each vector a ``cell``: the index of the sampled pivot with the highest cosine similarity."""
    pivots = sample_rows(rows, "id", n_cells, n_rows).withColumn("id", col("pos") - 1)
    passthrough_cols = _vector_columns(rows)[1:]
    nearest = _score_tiles(
        *_assign_tiles(rows, n_rows, materialize(vectors.normalize_vectors(pivots)), 1),
        1,
        passthrough_cols,
    )
    return nearest.select("id", *passthrough_cols, get("match_ids", 0).alias("cell"))


def _partition_by_direction(
    items: DataFrame, n_items: int, block_size: int
) -> DataFrame:
    """Group items by direction and return ``id, features, block``. Cells larger than a block are split by norm."""
    n_cells = CELLS_PER_BLOCK * math.ceil(n_items / block_size)
    item_cells = stage(
        _assign_cells(items, n_items, n_cells).withColumn("length", _scaled_norm(items))
    )
    ranked = add_row_numbers(item_cells, ["cell"], [desc("length"), "id"])
    return ranked.selectExpr(
        *_vector_columns(items),
        f"(pos - 1) div {block_size} * {n_cells} + cell AS block",
    )


def _compute_bounding_cones(blocks: DataFrame) -> DataFrame:
    schema = "block bigint, axis array<double>, angle double, shortest double, longest double"
    return blocks.groupBy("block").applyInArrow(
        lambda block: kernels.compute_bounding_cone(block), schema
    )


def _plan_block_probes(
    active_queries: DataFrame, n_active: int, cones: DataFrame, probe_range: range
) -> DataFrame:
    """Return ``id, block, place`` for the blocks that each query should probe in this round.

    A block qualifies if its rank by upper bound (``place``) is in ``probe_range`` and it could beat the query's ``floor``.
    """
    id_type = active_queries.schema["id"].dataType.simpleString()
    tiles = _assign_tiles(active_queries, n_active, cones, len(probe_range))
    return cogroup_by_block(*tiles).applyInArrow(
        lambda queries, blocks: kernels.select_candidate_blocks(
            queries, blocks, probe_range
        ),
        f"id {id_type}, block bigint, place bigint",
    )


def _build_skip_lists(skip: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect the excluded items per query and block, so that no list exceeds the block size."""
    skip_with_blocks = Lookup(blocks.select("id", "block"), "id").join(
        skip.toDF("id", "match_id"), "block", by="match_id"
    )
    return skip_with_blocks.groupBy("id", "block").agg(
        collect_set("match_id").alias("skip")
    )


def _assign_tiles(
    requests: DataFrame, n_requests: int, offers: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, str, int]:
    """Hash-partition ``requests`` into tiles and replicate ``offers``, which must be bounded in size, to every tile."""
    n_tiles = estimate_task_count(
        requests.sparkSession, n_requests, _requests_per_tile(k)
    )
    requests = requests.withColumn("tile", pmod(xxhash64("id"), n_tiles).cast("int"))
    return (
        requests,
        offers.withColumn("tile", _explode_range(lit(n_tiles))),
        "tile",
        n_tiles,
    )


def _score_all_pairs(
    requests: DataFrame, n_requests: int, offers: DataFrame, k: int
) -> DataFrame:
    return _score_tiles(*_assign_tiles(requests, n_requests, offers, k), k)


def _visit_blocks(
    visits: DataFrame, requests: DataFrame, offers: DataFrame, k: int
) -> DataFrame:
    """Return each request's top ``k`` candidates in its ``block``. A block's tile count scales with its rows in ``visits``."""
    tile_counts = visits.groupBy("block").agg(
        ceil(F.count("*") / _requests_per_tile(k)).alias("n_tiles")
    )
    tile_offsets = add_row_numbers_by_range(
        tile_counts, [], ["block"], "end", weight="n_tiles"
    ).select("block", "n_tiles", "end")
    tiles = Lookup(tile_offsets, "block", measures={"n": F.max("end")})
    requests = tiles.join(requests, "n_tiles", "end").withColumn(
        "share", pmod(xxhash64("id"), col("n_tiles"))
    )
    offers = tiles.join(offers, "n_tiles", "end").withColumn(
        "share", _explode_range(col("n_tiles"))
    )
    requests, offers = (
        df.withColumn("tile", expr("int(end - share - 1)")) for df in (requests, offers)
    )
    return _score_tiles(requests, offers, "tile", tiles.measures["n"] or 1, k)


def _score_tiles(
    requests: DataFrame,
    offers: DataFrame,
    tile_col: str,
    n_tiles: int,
    k: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the match list of each request, followed by its ``passthrough_cols``."""
    id_type, match_type = (
        df.schema["id"].dataType.simpleString() for df in (requests, offers)
    )
    if "skip" not in requests.columns:
        requests = requests.withColumn("skip", lit(None).cast(f"array<{match_type}>"))
    if "floor" not in requests.columns:
        requests = requests.withColumn("floor", lit(-math.inf))
    requests = requests.select(tile_col, *_vector_columns(requests), "skip", "floor")
    offers = offers.select(tile_col, *_vector_columns(offers))
    passthrough_schema = "".join(
        f", {name} {requests.schema[name].dataType.simpleString()}"
        for name in passthrough_cols
    )
    return cogroup_by_block(requests, offers, tile_col, n_tiles).applyInArrow(
        lambda queries, candidates: kernels.attach_request_columns(
            kernels.top_k_by_dot_product(queries, candidates, k),
            queries,
            passthrough_cols,
        ),
        f"id {id_type}, match_ids array<{match_type}>, scores array<double>{passthrough_schema}",
    )


def _merge(match_lists: DataFrame, n_lists: int, k: int) -> DataFrame:
    n_blocks = estimate_task_count(
        match_lists.sparkSession, n_lists * k, MATCHES_PER_MERGE
    )
    bucketed = match_lists.withColumn(
        "block", pmod(xxhash64("id"), n_blocks).cast("int")
    )
    return group_by_block(bucketed, "block", n_blocks).applyInArrow(
        lambda block: kernels.merge_top_k_lists(block, k), match_lists.schema
    )


def _with_score_floors(queries: DataFrame, match_lists: DataFrame, k: int) -> DataFrame:
    """Raise each query's ``floor`` to its current k-th score, which an item must beat to enter the list."""
    kth_scores = match_lists.select("id", get("scores", k - 1).alias("last"))
    return (
        queries.join(kth_scores, "id", "left")
        .withColumn("floor", greatest("floor", "last"))
        .drop("last")
    )


def _entries(match_lists: DataFrame) -> DataFrame:
    entries = match_lists.selectExpr(
        "id", "posexplode(arrays_zip(match_ids, scores)) AS (index, entry)"
    )
    return entries.selectExpr(
        "id", "index + 1 AS pos", "entry.match_ids AS match_id", "entry.scores AS score"
    )


def _vector_columns(rows: DataFrame) -> list[str]:
    return [name for name in ("id", "features", "divisor") if name in rows.columns]


def _scaled_norm(rows: DataFrame) -> Column:
    return vectors.l2_norm("features") / (
        col("divisor") if "divisor" in rows.columns else 1
    )


def _requests_per_tile(k: int) -> int:
    return max(1, min(REQUESTS_PER_TILE, MATCHES_PER_TILE // k))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
