"""Popularity-based recommendations. All users share one global ranking, which is never replicated per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    size,
    when,
)

from shelfwise.operators.evaluation import conversion_from_counts
from shelfwise.operators.lists import distinct_users, top_k_unseen_for_test_users
from shelfwise.operators.ratings import PAIR_KEY, count_pairs_by_split
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.ordering import (
    add_row_numbers_by_range,
    get_top_k_per_group,
    get_top_k,
)
from shelfwise.plans.workspace import materialize


def popularity_conversion(
    train: DataFrame, test: DataFrame, n_candidates: int, max_k: int
) -> DataFrame:
    """Compute conversion rates when every user is recommended the ``n_candidates`` most rated items.

    A hit's position in a user's list is its global rank minus the number of higher-ranked items
    that the user has already seen.
    """
    top_items = get_top_k(
        train.groupBy("item_id").count(), [desc("count"), "item_id"], n_candidates
    )
    top_items = broadcast(materialize(top_items.select("item_id", "pos")))
    is_seen = col("n_train") > 0
    hits = (
        count_pairs_by_split(
            train.join(top_items, "item_id"), test.join(top_items, "item_id")
        )
        .join(top_items, "item_id")
        .groupBy("user_id")
        .agg(
            F.min(when(~is_seen, col("pos"))).alias("best"),
            collect_list(when(is_seen, col("pos"))).alias("seen"),
        )
        .withColumn(
            "first_hit",
            col("best") - size(F.filter("seen", lambda pos: pos < col("best"))),
        )
    )
    return conversion_from_counts(
        distinct_users(test).join(hits, "user_id", "left").groupBy("first_hit").count(),
        max_k,
    )


def fill_with_popular(
    recs: DataFrame, train: DataFrame, test: DataFrame, k: int
) -> DataFrame:
    """Return ``k`` unseen items per test user: saved recommendations first, padded with the most rated items.

    The output columns are ``user_id, pos, item_id, source``. Fallback items are drawn from the
    whole catalogue, regardless of how many items a user has seen.
    """
    saved_recs = materialize(
        top_k_unseen_for_test_users(recs, train, test, k).select(
            "user_id", "pos", "item_id"
        )
    )
    rec_counts = saved_recs.groupBy("user_id").agg(F.max("pos").alias("n_saved"))
    rec_counts = (
        distinct_users(test).join(rec_counts, "user_id", "left").fillna({"n_saved": 0})
    )
    users_to_fill = Lookup(rec_counts.where(col("n_saved") < k), "user_id")

    ranked = add_row_numbers_by_range(
        train.groupBy("item_id").count(), [], [desc("count"), "item_id"], "rank"
    )
    rank_lookup = Lookup(ranked.select("item_id", "rank"), "item_id")
    excluded = users_to_fill.join(
        train.select(*PAIR_KEY).union(saved_recs.select(*PAIR_KEY)), "n_saved"
    )
    excluded = rank_lookup.join(excluded, "rank").select("user_id", "n_saved", "rank")

    # Each of a user's first m available ranks is at most m positions after an excluded rank or rank 0.
    available_ranks = (
        excluded.union(users_to_fill.table.select("user_id", "n_saved", lit(0)))
        .withColumn("step", explode(sequence(lit(0), k - col("n_saved"))))
        .groupBy("user_id", "n_saved", (col("rank") + col("step")).alias("rank"))
        .agg(F.min("step").alias("step"))
        .where(col("step") > 0)
    )
    fallback_ranks = (
        get_top_k_per_group(available_ranks, ["user_id"], ["rank"], k)
        .select("user_id", (col("n_saved") + col("pos")).alias("pos"), "rank")
        .where(col("pos") <= k)
    )
    popular_recs = (
        Lookup(rank_lookup.table, "rank")
        .join(fallback_ranks, "item_id")
        .select(*saved_recs.columns)
    )
    return saved_recs.withColumn("source", lit("saved")).union(
        popular_recs.withColumn("source", lit("popular"))
    )
