"""Model-agnostic evaluation metrics for rating predictions and recommendation lists.

``recs`` holds recommendations in long format. Every list metric first excludes a user's training items
and averages over all test users, so a user with no recommendations counts as a miss.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.records import is_finite
from shelfwise.operators.lists import (
    ENTRIES_PER_UNSEEN,
    prune_recommendations,
    distinct_users,
    top_k_unseen,
    flag_rated_pairs,
    top_k_unseen_for_test_users,
)
from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.workspace import materialize


def squared_error(prediction_col: str = "prediction") -> Column:
    return (col("rating") - col(prediction_col)) ** 2


def with_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join each pair's ``prediction`` onto the ratings, averaging duplicates to avoid join fan-out."""
    mean_predictions = predictions.groupBy(*PAIR_KEY).agg(
        avg("prediction").alias("prediction")
    )
    return Lookup(mean_predictions, PAIR_KEY).join(ratings, "prediction", how="left")


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Summarize the finite ratings in one row: ``n_rows``, ``n_scored`` (rows with a prediction) and ``mse``."""
    return predictions.where(is_finite("rating")).agg(
        count("*").alias("n_rows"),
        count("prediction").alias("n_scored"),
        avg(squared_error()).alias("mse"),
    )


def find_first_hits(
    recs: DataFrame, train: DataFrame, test: DataFrame, max_k: int
) -> DataFrame:
    """Return the position of each test user's first recommended test item, or null if there is none."""
    hits = top_k_unseen_for_test_users(recs, train, test, max_k).where("is_hit")
    return distinct_users(test).join(
        hits.groupBy("user_id").agg(F.min("pos").alias("first_hit")), "user_id", "left"
    )


def _users(condition: Column) -> Column:
    """Sum the user ``count`` column over rows matching ``condition``, defaulting to 0."""
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def conversion_from_counts(
    first_hit_counts: DataFrame, max_k: int, *group_cols: str
) -> DataFrame:
    """Compute ``k, n_hits, n_users, rate`` from the number of users (``count``) at each ``first_hit``."""
    hits_at_k = [
        struct(lit(k).alias("k"), _users(col("first_hit") <= k).alias("n_hits"))
        for k in range(1, max_k + 1)
    ]
    return (
        first_hit_counts.groupBy(*group_cols)
        .agg(array(*hits_at_k).alias("steps"), _users(lit(True)).alias("n_users"))
        .select(*group_cols, inline("steps"), "n_users")
        .withColumn("rate", try_divide("n_hits", "n_users"))
    )


def conversion_rates(
    recs: DataFrame,
    train: DataFrame,
    test: DataFrame,
    max_k: int,
    list_length: int | None = None,
) -> DataFrame:
    """Compute the fraction of test users with a test item in their top k, for each k up to ``max_k``.

    ``list_length`` is an optional hint of the typical list length and only affects the query plan.
    """
    if list_length is not None and list_length > ENTRIES_PER_UNSEEN * max_k:
        recs = prune_recommendations(recs, train, max_k)
    return conversion_from_counts(
        find_first_hits(recs, train, test, max_k).groupBy("first_hit").count(), max_k
    )


def conversion_by_activity(
    recs: DataFrame, train: DataFrame, test: DataFrame, max_k: int
) -> DataFrame:
    """Compute ``conversion_rates`` per ``band``: the user's training row count rounded down to a power of two."""
    band = expr("shiftleft(1L, length(bin(count(*))) - 1)").alias("band")
    users = find_first_hits(recs, train, test, max_k).join(
        train.groupBy("user_id").agg(band), "user_id", "left"
    )
    return conversion_from_counts(
        users.fillna({"band": 0}).groupBy("band", "first_hit").count(), max_k, "band"
    )


def compare_recommendations(
    saved_recs: DataFrame, new_recs: DataFrame, test: DataFrame, max_k: int
) -> DataFrame:
    """Run a paired, per-user comparison of two ``top_k_unseen`` results.

    Returns ``k, n_users, n_saved_hits, n_new_hits, n_gained, n_lost, z``. ``z`` is McNemar's statistic:
    users gained minus users lost, in standard deviations.
    """
    users = distinct_users(test)
    for name, recs in (("saved", saved_recs), ("new", new_recs)):
        users = users.join(
            recs.where("is_hit").groupBy("user_id").agg(F.min("pos").alias(name)),
            "user_id",
            "left",
        )
    first_hit_counts = (
        users.fillna(max_k + 1, ["saved", "new"]).groupBy("saved", "new").count()
    )

    def count_outcomes_at_k(k: int) -> Column:
        saved_hit = col("saved") <= k
        new_hit = col("new") <= k
        conditions = {
            "n_saved_hits": saved_hit,
            "n_new_hits": new_hit,
            "n_gained": new_hit & ~saved_hit,
            "n_lost": saved_hit & ~new_hit,
        }
        counts = (
            _users(condition).alias(name)
            for name, condition in {"n_users": lit(True), **conditions}.items()
        )
        return struct(lit(k).alias("k"), *counts)

    outcomes = first_hit_counts.agg(
        array(*map(count_outcomes_at_k, range(1, max_k + 1))).alias("steps")
    ).select(inline("steps"))
    return outcomes.withColumn(
        "z",
        expr("coalesce(try_divide(n_gained - n_lost, sqrt(n_gained + n_lost)), 0D)"),
    )


def ranking_metrics(
    recs: DataFrame, train: DataFrame, test: DataFrame, max_k: int
) -> DataFrame:
    """Compute mean precision, recall, reciprocal rank (MRR) and NDCG for each k up to ``max_k``."""
    relevant_counts = test.groupBy("user_id").agg(
        count_distinct("item_id").alias("n_relevant")
    )
    hit_rows = top_k_unseen_for_test_users(recs, train, test, max_k).where("is_hit")
    hit_positions = hit_rows.groupBy("user_id").agg(
        collect_list("pos").alias("positions")
    )

    k, hits = col("k"), col("hits")
    ideal_dcg = lit(
        list(
            itertools.accumulate(1 / math.log2(pos + 1) for pos in range(1, max_k + 1))
        )
    )
    dcg = aggregate(hits, lit(0.0), lambda acc, pos: acc + 1 / log2(pos + 1))
    user_metrics = {
        "mean_precision": array_size(hits) / k,
        "mean_recall": array_size(hits) / col("n_relevant"),
        "mrr": 1 / array_min(hits),
        "ndcg": dcg / element_at(ideal_dcg, least(k, col("n_relevant")).cast("int")),
    }
    mean_metrics = (
        relevant_counts.join(hit_positions, "user_id", "left")
        .withColumn("k", explode(sequence(lit(1), lit(max_k))))
        .withColumn("hits", F.filter("positions", lambda pos: pos <= k))
        .groupBy("k")
        .agg(
            count("*").alias("n_users"),
            *(
                avg(coalesce(metric, lit(0.0))).alias(name)
                for name, metric in user_metrics.items()
            ),
        )
    )
    cutoffs = test.sparkSession.range(1, max_k + 1, numPartitions=1).select(
        col("id").cast("int").alias("k")
    )
    return cutoffs.join(mean_metrics, "k", "left").fillna({"n_users": 0}).orderBy("k")


def item_exposure(
    recs: DataFrame, train: DataFrame, test: DataFrame, k: int
) -> DataFrame:
    """Count each item's training users, and its top-k impressions and hits among test users."""
    flagged_pairs = materialize(flag_rated_pairs(recs, train, test))
    impressions = (
        top_k_unseen(flagged_pairs, k)
        .join(distinct_users(test), "user_id", "left_semi")
        .groupBy("item_id")
        .agg(count("*").alias("n_shown"), count_if("is_hit").alias("n_hits"))
    )
    return (
        flagged_pairs.groupBy("item_id")
        .agg(count_if("in_train").alias("n_train_users"))
        .join(impressions, "item_id", "left")
        .fillna(0, ["n_shown", "n_hits"])
        .withColumn("hit_rate", try_divide("n_hits", "n_shown"))
    )
