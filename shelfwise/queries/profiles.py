"""Profiling queries for ``ratings_raw``: row counts, data quality and activity distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import estimates, graph, profiles
from shelfwise.queries import inputs
from shelfwise.queries.inputs import (
    HAS_VALID_IDS_SQL,
    HAS_VALID_RATING_SQL,
    HAS_VALID_TS_SQL,
    VALID_RATINGS_CTE,
)
from shelfwise.sources.readers import read_table

RATINGS_PROFILE_SQL = """
SELECT (SELECT count(*) FROM ratings_raw) AS n_ratings, count(*) AS n_users,
       (SELECT count(DISTINCT item_id) FROM ratings_raw WHERE item_id <> '') AS n_items,
       count(*) FILTER (n = 1) AS n_single_users, count(*) FILTER (n > 2) AS n_active_users,
       coalesce(sum(n) FILTER (n > 2), 0)::BIGINT AS n_active_ratings
FROM (SELECT count(*) AS n FROM ratings_raw WHERE user_id <> '' GROUP BY user_id)
"""


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users, items, single-rating users, and the users and ratings that pass the activity filter."""
    return profiles.profile_ratings(read_table(spark, data_dir, "ratings_raw"))


RATINGS_VALIDATION_REPORT_SQL = f"""
SELECT category, count(*) AS n_rows, count(*) FILTER (NOT {HAS_VALID_IDS_SQL}) AS n_bad_id,
       count(*) FILTER (NOT {HAS_VALID_RATING_SQL}) AS n_bad_rating, count(*) FILTER (NOT {HAS_VALID_TS_SQL}) AS n_bad_ts,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND try_cast(rating AS DOUBLE) NOT BETWEEN 1 AND 5) AS n_off_scale,
       n_valid - count(DISTINCT (user_id, item_id)) FILTER (is_valid) AS n_surplus
FROM (SELECT *, {HAS_VALID_IDS_SQL} AND {HAS_VALID_RATING_SQL} AND {HAS_VALID_TS_SQL} AS is_valid FROM ratings_raw) GROUP BY category
"""


def ratings_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, out-of-range and duplicate ratings per category that would affect data preparation."""
    return profiles.validation_report(read_table(spark, data_dir, "ratings_raw"))


USER_ACTIVITY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY user_id
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating and item counts, mean rating, and first and last timestamps."""
    return profiles.user_summaries(inputs.load_valid_ratings(spark, data_dir))


ITEM_RATING_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM valid GROUP BY item_id
"""


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating summary statistics and popularity rank."""
    return profiles.item_summaries(inputs.load_valid_ratings(spark, data_dir))


ACTIVITY_DISTRIBUTION_SQL = """
SELECT n_ratings, count(*) AS n_users
FROM (SELECT count(*) AS n_ratings FROM ratings_raw WHERE user_id <> '' GROUP BY user_id) GROUP BY n_ratings
"""


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their number of ratings, sorted by ascending rating count."""
    return profiles.activity_distribution(
        read_table(spark, data_dir, "ratings_raw")
    ).orderBy("n_ratings")


ACTIVITY_HISTOGRAM_SQL = """
WITH activity AS (SELECT count(*) AS n FROM ratings_raw WHERE user_id <> '' GROUP BY user_id HAVING n < 200),
members AS (SELECT 'all' AS cohort, n FROM activity UNION ALL SELECT 'repeat', n FROM activity WHERE n > 1),
ranges AS (
    SELECT cohort, min(n) - if(min(n) = max(n), 0.5, 0) AS start, greatest(max(n) - min(n), 1) AS span, count(*) AS size
    FROM members GROUP BY cohort),
bins AS (
    SELECT *, start + bin * span * 0.01 AS lo, start + (bin + 1) * span * 0.01 AS hi
    FROM (SELECT *, unnest(range(100))::INT AS bin FROM ranges))
SELECT bins.cohort, bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi, count(n) AS n_users,
       count(n) * 100 / (size * span) AS density
FROM bins LEFT JOIN members ON bins.cohort = members.cohort AND n >= lo AND n < hi + (bin = 99)::INT
GROUP BY bins.cohort, bin, lo, hi, size, span
"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms of ratings per user (below 200), with and without single-rating users."""
    return profiles.activity_histograms(
        profiles.activity_distribution(read_table(spark, data_dir, "ratings_raw"))
    )


ACTIVITY_DISTRIBUTION_BY_CATEGORY_SQL = """
SELECT category, n_ratings, count(*) AS n_users,
       sum(sum(n_ratings)) OVER (PARTITION BY category ORDER BY n_ratings DESC)
           / sum(sum(n_ratings)) OVER (PARTITION BY category) AS kept_share
FROM (SELECT category, count(*) AS n_ratings FROM ratings_raw WHERE user_id <> '' GROUP BY category, user_id)
GROUP BY category, n_ratings
"""


def activity_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's activity distribution and the share of ratings retained at each activity threshold."""
    distribution_df = profiles.activity_distribution(
        read_table(spark, data_dir, "ratings_raw"), "category"
    )
    return profiles.with_cumulative_share(distribution_df, "category")


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-item graph's connected components, across which collaborative filtering has no signal."""
    return graph.components(read_table(spark, data_dir, "ratings_raw"))


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts by category and month, with running totals."""
    return estimates.estimate_monthly_reach(read_table(spark, data_dir, "ratings_raw"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating count per user and per item."""
    return estimates.activity_quantiles(read_table(spark, data_dir, "ratings_raw"))


RATER_RETENTION_SQL = f"""
WITH {VALID_RATINGS_CTE},
presences AS (
    SELECT DISTINCT user_id, date_trunc('month', DATE '1970-01-01' + (ts // 86400)::INT) AS month
    FROM valid WHERE ts BETWEEN 0 AND {profiles.MAX_EPOCH_SECONDS}),
counts AS (
    SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month)::INT AS months_later,
           count(*) AS n_users
    FROM (SELECT month, min(month) OVER (PARTITION BY user_id) AS first FROM presences) GROUP BY ALL)
SELECT *, arg_min(n_users, months_later) OVER (PARTITION BY cohort) AS cohort_size, n_users / cohort_size AS share
FROM counts
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    return profiles.cohort_retention(inputs.load_valid_ratings(spark, data_dir))
