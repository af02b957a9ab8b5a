"""Queries that prepare ratings for training: ingestion, upserts, filtering, encoding and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.jobs.ingest import ingest_rating_lines
from shelfwise.operators import dictionaries, graph, ratings, splits
from shelfwise.operators.current_ratings import CurrentRatings
from shelfwise.plans.workspace import new_scratch_path
from shelfwise.queries import inputs
from shelfwise.queries.inputs import PARSED_RATING_LINES_CTE, VALID_RATINGS_CTE
from shelfwise.sources.readers import read_table

NEWEST_FIRST = "ORDER BY ts DESC, item_id DESC, rating DESC"
ACTIVE = f"{VALID_RATINGS_CTE}, active AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM valid QUALIFY n > 2)"

RATING_CSV_INGEST_SQL = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, status, if(status = 'ok', COLUMNS('user_id|item_id|rating|^ts$'), NULL) FROM parsed_lines
"""


def rating_csv_ingest(
    spark: SparkSession, data_dir: str, output_path: str = "", strict: bool = False
) -> DataFrame:
    """Write valid CSV lines, quarantine invalid ones and return the status of each line."""
    lines_df = read_table(spark, data_dir, "rating_csv_lines")
    return ingest_rating_lines(
        lines_df, output_path or new_scratch_path(spark, "rating-ingest"), strict
    ).drop("received_at")


RATINGS_UPSERT_SQL = f"""
WITH {VALID_RATINGS_CTE}, {PARSED_RATING_LINES_CTE},
versions AS (
    SELECT user_id, item_id, {{'ts': ts, 'rating': rating}} AS state, true AS is_old FROM valid
    UNION ALL SELECT user_id, item_id, {{'ts': ts, 'rating': rating}}, false FROM parsed_lines WHERE status = 'ok')
SELECT user_id, item_id, winner.rating, winner.ts,
       CASE WHEN old IS NULL THEN 'inserted' WHEN old <> winner THEN 'updated' ELSE 'kept' END AS change
FROM (SELECT user_id, item_id, max(state) AS winner, max(state) FILTER (is_old) AS old FROM versions GROUP BY ALL)
"""


def ratings_upsert(
    spark: SparkSession, data_dir: str, table_path: str = ""
) -> DataFrame:
    """Upsert incoming ratings into the current ratings table and return each row with its change type."""
    ratings_table = CurrentRatings(
        spark, table_path or new_scratch_path(spark, "current-ratings")
    )
    ratings_table.merge(inputs.load_valid_ratings(spark, data_dir))
    ratings_table.merge(inputs.load_received_ratings(spark, data_dir))
    return ratings_table.changes_since(0)


ACTIVE_USER_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts, category FROM ratings_raw
WHERE user_id <> '' QUALIFY count(*) OVER (PARTITION BY user_id) > 2
"""


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ratings of users with more than two rows."""
    return ratings.filter_active_users(
        read_table(spark, data_dir, "ratings_raw").drop("loaded_at")
    )


ID_DICTIONARY_SQL = """
SELECT kind, external_id, (row_number() OVER (PARTITION BY kind ORDER BY external_id) - 1)::INT AS code
FROM (SELECT 'user' AS kind, user_id AS external_id FROM ratings_raw UNION SELECT 'item', item_id FROM ratings_raw)
WHERE external_id <> ''
"""


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous integer codes to all users and items, in ID order."""
    return dictionaries.dictionaries(read_table(spark, data_dir, "ratings_raw"))


ID_DICTIONARY_EXTEND_SQL = f"""
WITH ids AS (
    SELECT kind, external_id, min(loaded_at) >= TIMESTAMP '{inputs.HISTORY_CUTOFF}' AS added
    FROM (SELECT 'user' AS kind, user_id AS external_id, loaded_at FROM ratings_raw
          UNION ALL SELECT 'item', item_id, loaded_at FROM ratings_raw)
    WHERE external_id <> '' GROUP BY ALL)
SELECT kind, external_id, added, if(added, NULL, code) AS old_code, code
FROM (SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY added, external_id) - 1)::INT AS code FROM ids)
"""


def id_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ID dictionaries from historical ratings, then append newer IDs without changing existing codes."""
    raw_df = read_table(spark, data_dir, "ratings_raw")
    dictionary_store = dictionaries.StoredDictionaries(
        spark, new_scratch_path(spark, "dictionaries")
    )
    dictionary_store.extend(raw_df.where(inputs.IS_HISTORY_SQL))
    old_codes_df = dictionary_store.read().withColumnRenamed("code", "old_code")
    dictionary_store.extend(raw_df.where(f"NOT {inputs.IS_HISTORY_SQL}"))
    joined_df = dictionary_store.read().join(
        old_codes_df, ["kind", "external_id"], "left"
    )
    return joined_df.select(
        "kind",
        "external_id",
        col("old_code").isNull().alias("added"),
        "old_code",
        "code",
    )


ENCODE_RATINGS_SQL = f"""
WITH {ACTIVE}
SELECT (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_code,
       (dense_rank() OVER (ORDER BY item_id) - 1)::INT AS item_code, rating, ts
FROM active
"""


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users' valid ratings with user and item IDs encoded as contiguous integers."""
    encoding = dictionaries.encode(
        inputs.load_valid_ratings(spark, data_dir), ratings.MIN_ACTIVE_RATINGS
    )
    return encoding.ratings.select("user_code", "item_code", "rating", "ts")


RANDOM_SPLIT_SQL = f"""
WITH {ACTIVE}
SELECT user_id, item_id, rating,
       if(('0x' || md5(concat_ws('|', 42, user_id, item_id))[:8])::BIGINT / 16 ** 8 < 0.1, 'test', 'train') AS split
FROM active
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split active users' ratings 90/10 deterministically, keeping each user-item pair in a single split."""
    return splits.pair_split(
        ratings.filter_active_users(inputs.load_valid_ratings(spark, data_dir)).drop(
            "ts"
        )
    )


TEMPORAL_HOLDOUT_SQL = f"""
WITH {ACTIVE},
test AS (
    SELECT user_id, item_id, rating FROM active
    QUALIFY row_number() OVER (PARTITION BY user_id {NEWEST_FIRST}) <= n // 10)
SELECT *, 'test' AS split FROM test
UNION ALL SELECT *, 'train' FROM (SELECT user_id, item_id, rating FROM active EXCEPT SELECT * FROM test)
"""


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each active user's latest 10% of ratings for testing and deduplicate the rest for training."""
    return splits.temporal_split(inputs.load_valid_ratings(spark, data_dir))


USER_HISTORY_SQL = f"""
WITH {ACTIVE}
SELECT user_id, list(item_id {NEWEST_FIRST}) AS item_ids, list(rating {NEWEST_FIRST}) AS ratings
FROM active GROUP BY user_id
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active user with arrays of their items and ratings, newest first."""
    return ratings.build_user_histories(inputs.load_valid_ratings(spark, data_dir))


USER_HISTORY_PAGES_SQL = f"""
WITH {ACTIVE}
SELECT user_id, page_no, list(item_id {NEWEST_FIRST}) AS item_ids, list(rating {NEWEST_FIRST}) AS ratings
FROM (SELECT *, ((row_number() OVER (PARTITION BY user_id {NEWEST_FIRST}) - 1) // 1000)::INT AS page_no FROM active)
GROUP BY user_id, page_no
"""


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user histories in pages of 1,000 ratings, to support histories too large for a single row."""
    return ratings.build_history_pages(inputs.load_valid_ratings(spark, data_dir))


USER_ITEM_SETS_SQL = """
WITH train AS (SELECT user_id, list_sort(list(DISTINCT item_id)) AS train_items FROM ratings_train GROUP BY user_id),
test AS (SELECT user_id, list_sort(list(DISTINCT item_id)) AS test_items FROM ratings_test GROUP BY user_id)
SELECT user_id, coalesce(train_items, []) AS train_items, test_items FROM test LEFT JOIN train USING (user_id)
"""


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct training items and test items for each test user."""
    return ratings.collect_item_sets(*inputs.load_train_test(spark, data_dir))


SPLIT_AUDIT_SQL = """
WITH test AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM ratings_train) AS cold_user,
           item_id NOT IN (SELECT item_id FROM ratings_train) AS cold_item
    FROM ratings_test),
every_row AS (SELECT * FROM ratings_train UNION ALL SELECT * FROM ratings_test)
SELECT (SELECT count(*) FROM ratings_train) AS n_train, count(*) AS n_test,
       count(*) / nullif((SELECT count(*) FROM every_row), 0) AS test_share,
       (SELECT count(*) FROM every_row WHERE rating IS NULL OR NOT isfinite(rating)) AS n_unusable,
       count(DISTINCT user_id) AS n_test_users, count(DISTINCT user_id) FILTER (cold_user) AS n_cold_users,
       count(DISTINCT item_id) FILTER (cold_item) AS n_cold_items,
       count(*) FILTER (cold_user OR cold_item) AS n_cold_rows,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM ratings_train
                              INTERSECT SELECT user_id, item_id FROM ratings_test)) AS n_leaked_pairs
FROM test
"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the split ratio, null or non-finite ratings, cold-start IDs and train/test leakage."""
    return splits.audit_split(*inputs.load_train_test(spark, data_dir))


def ratings_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of user-item pairs, with at least three items per user and two users per item."""
    return graph.compute_k_core(read_table(spark, data_dir, "ratings_raw"))
