"""Baseline predictors and recommenders (no matrix factorization) over ``ratings_train`` and ``ratings_test``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.recommender import CANDIDATES, MAX_K
from shelfwise.operators import baselines, neighbours, popularity
from shelfwise.queries import inputs
from shelfwise.queries.evaluation import SHOWN
from shelfwise.sources.readers import read_table

FINITE_TRAIN = "train AS (SELECT * FROM ratings_train WHERE isfinite(rating))"

BASELINE_MSE_SQL = f"""
WITH {FINITE_TRAIN},
rated AS (SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM ratings_test WHERE isfinite(rating)),
predicted AS (
    SELECT 'global' AS predictor, split, rating, (SELECT avg(rating) FROM train) AS prediction FROM rated
    UNION ALL SELECT 'user', split, rating, (SELECT avg(rating) FROM train WHERE user_id = r.user_id) FROM rated r
    UNION ALL SELECT 'item', split, rating, (SELECT avg(rating) FROM train WHERE item_id = r.item_id) FROM rated r),
cases AS (
    SELECT predictor, unnest(['train', 'test']) AS split FROM (SELECT unnest(['global', 'user', 'item']) AS predictor))
SELECT predictor, split, count(prediction) AS n_scored, count(rating) - count(prediction) AS n_cold,
       avg((rating - prediction) ** 2) AS mse
FROM cases LEFT JOIN predicted USING (predictor, split) GROUP BY predictor, split
"""


def baseline_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test MSE for the global, user and item mean predictors."""
    return baselines.mean_predictor_errors(*inputs.load_train_test(spark, data_dir))


BIAS_STEP = """items{n} AS MATERIALIZED (
    SELECT item_id, avg(residual - bias) AS bias, count(*) AS n_ratings
    FROM residuals JOIN users{previous} USING (user_id) GROUP BY item_id),
users{n} AS MATERIALIZED (
    SELECT user_id, avg(residual - bias) AS bias, count(*) AS n_ratings
    FROM residuals JOIN items{n} USING (item_id) GROUP BY user_id)"""

BIAS_BASELINE_SQL = f"""
WITH {FINITE_TRAIN}, residuals AS (SELECT *, rating - avg(rating) OVER () AS residual FROM train),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train),
{", ".join(BIAS_STEP.format(n=n, previous=n - 1) for n in range(1, 21))}
SELECT side, id, n_ratings, bias + (SELECT avg(rating) FROM train) AS adjusted_mean
FROM (SELECT 'user', * FROM users20 UNION ALL SELECT 'item', * FROM items20) AS biases(side, id, bias, n_ratings)
"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating adjusted for item bias, and each item's adjusted for user bias."""
    return baselines.adjusted_means(read_table(spark, data_dir, "ratings_train"))


POPULARITY_CONVERSION_SQL = f"""
WITH popular AS (
    SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS list_pos
    FROM ratings_train GROUP BY item_id QUALIFY list_pos <= 500),
recs AS (SELECT * FROM (SELECT DISTINCT user_id FROM ratings_test), popular), {SHOWN}
SELECT * FROM rates WHERE k <= 5
"""


def popularity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate of recommending the most-rated items to every test user."""
    return popularity.popularity_conversion(
        *inputs.load_train_test(spark, data_dir), CANDIDATES, MAX_K
    )


NEIGHBOURS = """links AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM (SELECT DISTINCT user_id, item_id FROM ratings_train)),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common, count(*) / sqrt(a.n * b.n) AS similarity
    FROM links a JOIN links b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id, a.n, b.n),
neighbours AS (
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS pos,
           neighbour_id, n_common, similarity
    FROM pairs QUALIFY pos <= 10)"""

ITEM_NEIGHBOURS_SQL = f"WITH {NEIGHBOURS} SELECT * FROM neighbours"


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of the sets of users who rated them."""
    return neighbours.item_neighbours(read_table(spark, data_dir, "ratings_train"))


ITEM_NEIGHBOUR_RECOMMEND_SQL = f"""
WITH {NEIGHBOURS},
candidates AS (
    SELECT user_id, neighbour_id AS item_id, sum(similarity) AS score
    FROM links SEMI JOIN ratings_test USING (user_id) JOIN neighbours USING (item_id) GROUP BY user_id, neighbour_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS pos,
       item_id, score
FROM candidates ANTI JOIN links USING (user_id, item_id) QUALIFY pos <= 10
"""


def item_neighbour_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items per test user from the nearest neighbours of the items they rated."""
    train_df, test_df = inputs.load_train_test(spark, data_dir)
    return neighbours.recommend_from_neighbours(
        neighbours.item_neighbours(train_df), train_df, test_df
    )
