"""Queries that evaluate ``saved_recs`` against ``ratings_train`` and ``ratings_test``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators import evaluation, lists, popularity
from shelfwise.plans.lookup import build_distinct_key_lookup
from shelfwise.plans.workspace import new_scratch_path
from shelfwise.queries import inputs
from shelfwise.sources.readers import read_table
from shelfwise.sources.writers import write_table

LIST_LENGTH = 10

# Requires a ``recs`` CTE with columns user_id, list_pos and item_id.
SHOWN = """test_users AS (SELECT user_id, count(DISTINCT item_id) AS n_relevant FROM ratings_test GROUP BY user_id),
listed AS (SELECT user_id, item_id, min(list_pos) AS list_pos FROM recs GROUP BY ALL),
shown AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY list_pos))::INT AS pos, item_id, list_pos,
           EXISTS (SELECT 1 FROM ratings_test t WHERE t.user_id = l.user_id AND t.item_id = l.item_id) AS is_hit
    FROM listed l ANTI JOIN ratings_train USING (user_id, item_id) SEMI JOIN test_users USING (user_id)
    QUALIFY pos <= 10),
outcomes AS (
    SELECT user_id, n_relevant, coalesce(list(pos) FILTER (is_hit), []) AS hits, min(pos) FILTER (is_hit) AS first_hit
    FROM test_users LEFT JOIN shown USING (user_id) GROUP BY ALL),
cutoffs AS (SELECT unnest(range(1, 11))::INT AS k),
rates AS (
    SELECT k, count(*) FILTER (first_hit <= k) AS n_hits, count(user_id) AS n_users, n_hits / nullif(n_users, 0) AS rate
    FROM cutoffs LEFT JOIN outcomes ON true GROUP BY k)"""

SAVED_SHOWN = f"recs AS (SELECT * FROM saved_recs), {SHOWN}"

SAVED_RECS_PACK_SQL = """
SELECT user_id, list(item_id ORDER BY list_pos) AS item_ids, list(score ORDER BY list_pos) AS scores
FROM (SELECT * FROM saved_recs QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY list_pos) = 1)
SEMI JOIN ratings_test USING (user_id) GROUP BY user_id
"""


def saved_recs_pack(
    spark: SparkSession, data_dir: str, output_path: str = ""
) -> DataFrame:
    """Write each test user's deduplicated recommendations as a nested array and read back item IDs and scores."""
    recs_df, test_df = (
        read_table(spark, data_dir, name) for name in ("saved_recs", "ratings_test")
    )
    nested_df = lists.nest_recommendations(
        lists.deduplicate_recommendations(
            build_distinct_key_lookup(test_df, "user_id").keep(recs_df)
        )
    )
    return write_table(
        nested_df, output_path or new_scratch_path(spark, "recommendation-lists")
    ).select(
        "user_id",
        col("recommendations.item_id").alias("item_ids"),
        col("recommendations.score").alias("scores"),
    )


TOP_K_UNSEEN_SQL = f"WITH {SAVED_SHOWN} SELECT * FROM shown"


def top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's top 10 unseen recommendations, flagging test set hits."""
    return lists.top_k_unseen_for_test_users(
        *inputs.load_recs_train_test(spark, data_dir), LIST_LENGTH
    )


RECS_SEEN_OVERLAP_SQL = """
SELECT * FROM (
    SELECT *, EXISTS (SELECT 1 FROM ratings_train t WHERE t.user_id = l.user_id AND t.item_id = l.item_id) AS in_train,
           EXISTS (SELECT 1 FROM ratings_test t WHERE t.user_id = l.user_id AND t.item_id = l.item_id) AS in_test
    FROM (SELECT user_id, item_id, min(list_pos) AS list_pos FROM saved_recs GROUP BY ALL) l)
WHERE in_train OR in_test
"""


def recs_seen_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved recommendations whose user-item pair appears in the training or test set."""
    return lists.get_rated_recommendations(
        *inputs.load_recs_train_test(spark, data_dir)
    )


PREDICTION_MSE_SQL = """
SELECT count(*) AS n_rows, count(score) AS n_scored, avg((rating - score) ** 2) AS mse
FROM ratings_test
LEFT JOIN (SELECT user_id, item_id, arg_min(score, list_pos) AS score FROM saved_recs GROUP BY ALL)
USING (user_id, item_id) WHERE isfinite(rating)
"""


def prediction_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of saved scores against test ratings, over the user-item pairs that have a score."""
    recs_df, test_df = (
        read_table(spark, data_dir, name) for name in ("saved_recs", "ratings_test")
    )
    predictions_df = lists.deduplicate_recommendations(recs_df).withColumnRenamed(
        "score", "prediction"
    )
    return evaluation.prediction_error(
        evaluation.with_predictions(test_df, predictions_df)
    )


CONVERSION_RATE_SQL = f"WITH {SAVED_SHOWN} SELECT * FROM rates"


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of test users with a hit in their top k unseen recommendations, for k from 1 to 10."""
    return evaluation.conversion_rates(
        *inputs.load_recs_train_test(spark, data_dir), LIST_LENGTH
    )


CONVERSION_BY_ACTIVITY_SQL = f"""
WITH {SAVED_SHOWN},
bands AS (SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM ratings_train GROUP BY user_id)
SELECT coalesce(band, 0) AS band, k, count(*) FILTER (first_hit <= k) AS n_hits, count(*) AS n_users,
       n_hits / n_users AS rate
FROM outcomes LEFT JOIN bands USING (user_id), cutoffs GROUP BY 1, 2
"""


def conversion_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates with users bucketed by their number of training ratings."""
    return evaluation.conversion_by_activity(
        *inputs.load_recs_train_test(spark, data_dir), LIST_LENGTH
    )


RANKING_METRICS_SQL = f"""
WITH {SAVED_SHOWN},
cut AS (SELECT *, list_filter(hits, lambda p: p <= k) AS found FROM cutoffs LEFT JOIN outcomes ON true)
SELECT k, count(user_id) AS n_users, avg(len(found) / k) AS mean_precision, avg(len(found) / n_relevant) AS mean_recall,
       avg(if(len(found) = 0, 0, 1 / first_hit)) AS mrr,
       avg(if(len(found) = 0, 0, list_sum(list_transform(found, lambda p: 1 / log2(p + 1)))
           / list_sum(list_transform(range(least(k, n_relevant)), lambda p: 1 / log2(p + 2))))) AS ndcg
FROM cut GROUP BY k
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, MRR and NDCG at k for the saved recommendations."""
    return evaluation.ranking_metrics(
        *inputs.load_recs_train_test(spark, data_dir), LIST_LENGTH
    )


RECS_ITEM_EXPOSURE_SQL = f"""
WITH {SAVED_SHOWN},
items AS (
    SELECT item_id FROM saved_recs UNION SELECT item_id FROM ratings_train UNION SELECT item_id FROM ratings_test),
raters AS (SELECT item_id, count(DISTINCT user_id) AS n FROM ratings_train GROUP BY item_id)
SELECT item_id, coalesce(n, 0) AS n_train_users, count(user_id) AS n_shown, count(*) FILTER (is_hit) AS n_hits,
       n_hits / nullif(n_shown, 0) AS hit_rate
FROM items LEFT JOIN raters USING (item_id) LEFT JOIN shown USING (item_id) GROUP BY item_id, n
"""


def recs_item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and hits per item to reveal popularity bias."""
    return evaluation.item_exposure(
        *inputs.load_recs_train_test(spark, data_dir), LIST_LENGTH
    )


RECS_COLD_START_FILL_SQL = f"""
WITH {SAVED_SHOWN},
popular AS (
    SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank FROM ratings_train GROUP BY item_id),
offers AS (
    SELECT user_id, item_id, pos AS place, 'saved' AS source FROM shown
    UNION ALL SELECT * FROM (SELECT user_id, item_id, 10 + rank, 'popular' FROM test_users, popular)
    ANTI JOIN ratings_train USING (user_id, item_id) ANTI JOIN shown USING (user_id, item_id))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS pos, item_id, source
FROM offers QUALIFY pos <= 10
"""


def recs_cold_start_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 unseen items per test user, backfilling short or missing lists with popular items."""
    return popularity.fill_with_popular(
        *inputs.load_recs_train_test(spark, data_dir), LIST_LENGTH
    )
