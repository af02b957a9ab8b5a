"""Operations on recommendation lists in long format (``user_id, list_pos, item_id, score``) and nested format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.lookup import build_distinct_key_lookup
from shelfwise.plans.ordering import get_top_k_per_group
from shelfwise.plans.workspace import ScratchScope, stage

# List entries to scan per unseen item needed. Few users have seen so many items that this is not enough.
ENTRIES_PER_UNSEEN = 4


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def deduplicate_recommendations(recs: DataFrame) -> DataFrame:
    """Return one row per user-item pair, keeping its best position and the score at that position."""
    return recs.groupBy(*PAIR_KEY).agg(
        F.min("list_pos").alias("list_pos"), min_by("score", "list_pos").alias("score")
    )


def nest_recommendations(recs: DataFrame, position_col: str = "list_pos") -> DataFrame:
    """Return one row per user with a ``recommendations`` array of (user, item, score) structs in list order.

    The row size is bounded by the list length requested from the recommender.
    """
    sorted_entries = sort_array(
        collect_list(struct(position_col, struct(*PAIR_KEY, "score").alias("entry")))
    )
    return recs.groupBy("user_id").agg(sorted_entries["entry"].alias("recommendations"))


def nest_matches(matches: DataFrame) -> DataFrame:
    """Convert sorted ``id, match_ids, scores`` rows to the ``nest_recommendations`` format without a shuffle."""
    entries = "zip_with(match_ids, scores, (item, score) -> struct(id AS user_id, item AS item_id, score AS score))"
    return matches.selectExpr("id AS user_id", f"{entries} AS recommendations")


def explode_recommendations(
    nested_recs: DataFrame, position_col: str = "list_pos"
) -> DataFrame:
    """Convert nested lists to long format, with 1-based positions."""
    entries = nested_recs.select(
        "user_id", posexplode("recommendations").alias("index", "entry")
    )
    return entries.select(
        "user_id",
        (col("index") + 1).alias(position_col),
        "entry.item_id",
        "entry.score",
    )


def flag_rated_pairs(recs: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per pair in any input, with ``list_pos`` (null if not recommended), ``in_train`` and ``in_test``.

    A single aggregation replaces three deduplications and two joins.
    """
    null_pos = lit(None).cast("int")
    tagged = (
        recs.select(
            *PAIR_KEY,
            "list_pos",
            lit(False).alias("in_train"),
            lit(False).alias("in_test"),
        )
        .union(train.select(*PAIR_KEY, null_pos, lit(True), lit(False)))
        .union(test.select(*PAIR_KEY, null_pos, lit(False), lit(True)))
    )
    return tagged.groupBy(*PAIR_KEY).agg(
        F.min("list_pos").alias("list_pos"),
        F.max("in_train").alias("in_train"),
        F.max("in_test").alias("in_test"),
    )


def get_rated_recommendations(
    recs: DataFrame, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return the recommended pairs that are rated in the training set, the test set or both."""
    return flag_rated_pairs(recs, train, test).where(
        "list_pos IS NOT NULL AND (in_train OR in_test)"
    )


def top_k_unseen(flagged_pairs: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` recommendations not rated in training, given the output of ``flag_rated_pairs``.

    The columns are ``user_id, pos, item_id, list_pos, is_hit``, where ``pos`` is renumbered after filtering.
    """
    unseen = flagged_pairs.where("list_pos IS NOT NULL AND NOT in_train")
    top_k = get_top_k_per_group(unseen, ["user_id"], ["list_pos", "item_id"], k)
    return top_k.select(
        "user_id", "pos", "item_id", "list_pos", col("in_test").alias("is_hit")
    )


def prune_recommendations(recs: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """Prune long lists while preserving their top ``k`` unseen items, without shuffling the full lists.

    Keeps the head of every list, plus the entire tail of any list whose head has too few unseen items.
    """
    with ScratchScope() as scratch:
        recs, is_head = (
            stage(recs.select(*PAIR_KEY, "list_pos")),
            col("list_pos") <= ENTRIES_PER_UNSEEN * k,
        )
        heads = recs.where(is_head)
        tails = recs.where(~is_head)
        unseen = flag_rated_pairs(heads, train, test=train.limit(0)).where(
            "NOT in_train"
        )
        complete_users = unseen.groupBy("user_id").count().where(col("count") >= k)
        incomplete_users = build_distinct_key_lookup(
            distinct_users(tails).join(complete_users, "user_id", "left_anti"),
            "user_id",
        )
        return scratch.keep(stage(heads.union(incomplete_users.keep(tails))))


def top_k_unseen_for_test_users(
    recs: DataFrame, train: DataFrame, test: DataFrame, k: int
) -> DataFrame:
    """Apply ``top_k_unseen`` to the test users only, giving the items they would have been shown."""
    test_users = build_distinct_key_lookup(test, "user_id")
    return top_k_unseen(
        flag_rated_pairs(test_users.keep(recs), test_users.keep(train), test), k
    )
