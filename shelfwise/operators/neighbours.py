"""Item-to-item collaborative filtering: items are similar if the same users rated them.

Similarity is the cosine similarity of two items' user sets. The results are exact, but avoid a
self-join on the accounts that rated a large part of the catalogue:

* Co-occurrences from regular users are counted in tiles of bounded size.
* Each *bulk* account is one bit in a per-item bitmask, so these accounts' contribution to a pair is
  the number of shared bits. Items with the same mask differ only in their number of users, so only
  the few least rated of them can be a neighbour through bulk accounts alone. Those candidates are
  compared with the distinct masks as matrices, and each task emits only the top candidates per mask.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nth_value,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from shelfwise.functions import kernels
from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.ordering import (
    TIE_TOLERANCE,
    order_by_score_desc,
    get_top_k_per_group,
    get_top_k,
)
from shelfwise.plans.parallel import cogroup_by_block, estimate_task_count
from shelfwise.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    stage,
)

BULK_FROM_ITEMS = 1000
MAX_BULK_ACCOUNTS = 4096
MASK_TILE_EDGE = 4096
TILE_EDGE = 256
PAIRS_PER_TASK = 50_000_000

# Approximate cost of comparing two masks within a task, relative to shuffling one item pair.
MASK_PAIR_COST = 0.05


def item_neighbours(
    ratings: DataFrame,
    k: int = 10,
    bulk_threshold: int = BULK_FROM_ITEMS,
    tile_edge: int = TILE_EDGE,
) -> DataFrame:
    """Return ``item_id, pos, neighbour_id, n_common, similarity`` for each item's ``k`` nearest neighbours."""
    links = materialize(ratings.select(*PAIR_KEY).distinct())
    users = Lookup(
        links.groupBy("user_id").agg(count("*").alias("n_items")),
        "user_id",
        "n_items",
        measures={"work": _self_join_cost()},
    )
    bulk_accounts, bulk_metrics = materialize_with_metrics(
        _select_bulk_accounts(links, users.table, bulk_threshold),
        work=_self_join_cost(),
        n=count("*"),
    )
    n_words = math.ceil(bulk_metrics["n"] / 64)
    items = Lookup(
        _build_item_bitmasks(links, bulk_accounts, n_words),
        "item_id",
        measures={"most_users": F.max("n_users")},
    )

    regular_links = users.join(
        links.join(broadcast(bulk_accounts), "user_id", "left_anti"), "n_items"
    )
    n_tasks = estimate_task_count(
        ratings.sparkSession,
        (users.measures["work"] or 0) - (bulk_metrics["work"] or 0),
        PAIRS_PER_TASK,
    )
    cooccurrences = _meetings(regular_links, tile_edge, n_tasks)
    if bulk_metrics["work"]:
        cooccurrences = cooccurrences.unionByName(
            _find_bulk_candidates(items, k).withColumn("n", lit(0))
        )
    pairs = cooccurrences.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).agg(F.sum("n").alias("n"))
    return _rank_neighbours(
        pairs if items.fits_broadcast else stage(pairs), items, k, n_words
    )


def _self_join_cost() -> Column:
    return F.sum(F.pow("n_items", 2))


def _select_bulk_accounts(
    links: DataFrame, users: DataFrame, bulk_threshold: int
) -> DataFrame:
    """Return the largest accounts, ranked by ``pos``, to encode in bitmasks.

    Their number is chosen to maximize the item pairs avoided minus the cost of comparing distinct masks.
    """
    largest_accounts = get_top_k(
        users.where(col("n_items") >= bulk_threshold),
        [desc("n_items"), "user_id"],
        MAX_BULK_ACCOUNTS,
    )
    accounts, n_accounts = materialize_with_count(largest_accounts)
    if not n_accounts:
        return accounts
    widths = [2**power for power in range((n_accounts - 1).bit_length() + 1)]
    masks = links.join(broadcast(accounts), "user_id").groupBy("item_id")
    masks = masks.agg(
        *(
            expr(f"bit_xor(if(pos <= {width}, xxhash64(pos), NULL)) AS m{width}")
            for width in widths
        )
    )
    n_masks = masks.agg(
        *(approx_count_distinct(f"m{width}") for width in widths)
    ).first()
    pairs_saved = accounts.agg(
        *(expr(f"sum(if(pos <= {width}, pow(n_items, 2) / 2, 0))") for width in widths)
    ).first()
    _, width = max(
        (saved - MASK_PAIR_COST * n**2, width)
        for saved, n, width in zip(pairs_saved, n_masks, widths)
    )
    return accounts.where(col("pos") <= width)


def _build_item_bitmasks(
    links: DataFrame, bulk_accounts: DataFrame, n_words: int
) -> DataFrame:
    """Return each item's ``n_users`` and a ``mask`` of the bulk accounts that rated it, as 64-bit words."""
    word_exprs = ", ".join(
        f"bit_or(if((pos - 1) div 64 = {i}, shiftleft(1L, (pos - 1) % 64), 0L))"
        for i in range(n_words)
    )
    return (
        links.join(broadcast(bulk_accounts), "user_id", "left")
        .groupBy("item_id")
        .agg(
            count("*").alias("n_users"),
            expr(f"cast(array({word_exprs}) AS array<bigint>) AS mask"),
        )
    )


def _meetings(links: DataFrame, tile_edge: int, tasks: int) -> DataFrame:
    """Emit one ``a, b, n = 1`` row per user who rated both items. Long histories are tiled across tasks to limit skew."""
    n_chunks = ceil(col("n_items") / tile_edge)
    chunks = (
        links.where(col("n_items") > 1)
        .groupBy(
            "user_id",
            n_chunks.alias("n_chunks"),
            pmod(xxhash64("item_id"), n_chunks).alias("chunk"),
        )
        .agg(collect_list("item_id").alias("items"))
        .withColumn("other", explode(sequence(lit(0), col("n_chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
    )
    tile_key = ["user_id", "low", "high"]
    on_diagonal = col("low") == col("high")
    return (
        chunks.repartition(tasks, *tile_key)
        .groupBy(*tile_key)
        .agg(collect_list("items").alias("edges"))
        .select(
            on_diagonal.alias("on_diagonal"),
            get("edges", when(on_diagonal, 0).otherwise(1)).alias("opposite"),
            explode(get("edges", 0)).alias("a"),
        )
        .withColumn("b", explode("opposite"))
        .where("a < b OR NOT on_diagonal")
        .select("a", "b", lit(1).alias("n"))
    )


def _find_bulk_candidates(items: Lookup, k: int) -> DataFrame:
    """Return the ``a, b`` pairs where b could be a nearest neighbour of a through bulk accounts alone."""
    # Nearly equal similarities count as ties, so keep candidates just below the cutoff.
    slack = 2 * TIE_TOLERANCE * math.sqrt(items.measures["most_users"])
    bulk_rated_items = items.table.where(exists("mask", lambda word: word != 0))
    weighted_items = bulk_rated_items.select(
        "mask",
        col("item_id").alias("b"),
        "n_users",
        (1 / sqrt("n_users")).alias("strength"),
    )
    # Keep k + 1 because an item may match itself.
    candidates, n_candidates = materialize_with_count(
        _top_k_with_slack(weighted_items, "mask", k + 1, slack)
    )

    grid_size = math.ceil(n_candidates / MASK_TILE_EDGE)
    replica_index = explode(sequence(lit(0), lit(grid_size - 1)))
    masks = candidates.select("mask").distinct().withColumn("across", replica_index)
    masks = masks.withColumn(
        "tile", expr(f"int(pmod(xxhash64(mask), {grid_size}) * {grid_size} + across)")
    )
    candidates = candidates.withColumn("across", replica_index)
    candidates = candidates.withColumn(
        "tile", expr(f"int(across * {grid_size} + pmod(xxhash64(b), {grid_size}))")
    )
    tile_matches = cogroup_by_block(
        masks, candidates, "tile", grid_size * grid_size
    ).applyInArrow(
        lambda tile_masks, tile_candidates: kernels.top_k_by_overlap(
            tile_masks, tile_candidates, k + 1, slack
        ),
        f"mask array<bigint>, b {candidates.schema['b'].dataType.simpleString()}, strength double",
    )
    top_matches = Lookup(_top_k_with_slack(tile_matches, "mask", k + 1, slack), "mask")
    return (
        top_matches.join(bulk_rated_items, "b")
        .select(col("item_id").alias("a"), "b")
        .where("a != b")
    )


def _top_k_with_slack(
    rows: DataFrame, group_col: str, k: int, slack: float
) -> DataFrame:
    """Return each group's top ``k`` rows by ``strength``, plus any within ``slack`` of the k-th.

    Exact ties are capped at ``k`` rows first, which keeps each window partition small.
    """
    capped = get_top_k_per_group(rows, [group_col, "strength"], ["b"], k)
    window = Window.partitionBy(group_col).orderBy(desc("strength"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cutoff = coalesce(nth_value("strength", k).over(window), lit(0.0)) - slack
    return (
        capped.withColumn("cutoff", cutoff)
        .where("strength >= cutoff")
        .select(*rows.columns)
    )


def _rank_neighbours(
    pairs: DataFrame, items: Lookup, k: int, n_words: int
) -> DataFrame:
    for side in ("a", "b"):
        pairs = items.join(
            pairs,
            col("n_users").alias(f"{side}_users"),
            col("mask").alias(f"{side}_mask"),
            by=side,
        )
    shared_bits = "".join(
        f" + bit_count(a_mask[{i}] & b_mask[{i}])" for i in range(n_words)
    )
    scored = pairs.selectExpr(
        "inline(array(struct(a AS item_id, b AS neighbour_id), struct(b AS item_id, a AS neighbour_id)))",
        f"n{shared_bits} AS n_common",
        "sqrt(double(a_users) * b_users) AS scale",
    ).withColumn("similarity", col("n_common") / col("scale"))
    nearest = get_top_k_per_group(
        scored, ["item_id"], order_by_score_desc("similarity", "neighbour_id"), k
    )
    return nearest.select("item_id", "pos", "neighbour_id", "n_common", "similarity")


def recommend_from_neighbours(
    neighbours: DataFrame, train: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``user_id, pos, item_id, score``, ranking unseen items by summed similarity to the user's rated items."""
    seen = materialize(
        build_distinct_key_lookup(users, "user_id")
        .keep(train)
        .select(*PAIR_KEY)
        .distinct()
    )
    neighbour_lookup = Lookup(
        neighbours.select("item_id", "neighbour_id", "similarity"), "item_id"
    )
    candidates = (
        neighbour_lookup.join(seen, "neighbour_id", "similarity")
        .groupBy("user_id", col("neighbour_id").alias("item_id"))
        .agg(F.sum("similarity").alias("score"))
        .join(seen, PAIR_KEY, "left_anti")
    )
    top_k = get_top_k_per_group(
        candidates, ["user_id"], order_by_score_desc("score", "item_id"), k
    )
    return top_k.select("user_id", "pos", "item_id", "score")
