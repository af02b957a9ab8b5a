"""Exact rating statistics: totals, per-user activity, and per-item summaries.

Several steps operate on a *distribution*, with one row per distinct count. Fewer than sqrt(2n)
distinct counts can sum to at most n, so such a table is small enough for a single window partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    left,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from shelfwise.functions.records import is_valid_id, is_valid_rating, is_valid_timestamp
from shelfwise.operators.ratings import MIN_ACTIVE_RATINGS, PAIR_KEY, has_both_ids
from shelfwise.operators.reviews import MAX_STARS, MIN_STARS
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.ordering import add_row_numbers
from shelfwise.plans.workspace import materialize

HISTOGRAM_BINS = 100

# The end of the year 9999, in epoch seconds.
MAX_EPOCH_SECONDS = 253_402_300_799

# Inclusive (min, max) number of ratings per user for each histogram cohort.
COHORTS = {"all": (1, 199), "repeat": (2, 199)}

PROFILE_SQL = """
WITH ids AS (
    SELECT grouping(item_id) = 1 AS by_user, user_id <> '' AS is_user, item_id <> '' AS is_item, count(*) AS n
    FROM IDENTIFIER(:ratings)
    GROUP BY GROUPING SETS ((user_id), (item_id))
)
SELECT coalesce(sum(n) FILTER (WHERE by_user), 0) AS n_ratings,
       count_if(is_user) AS n_users,
       count_if(is_item) AS n_items,
       count_if(is_user AND n = 1) AS n_single_users,
       count_if(is_user AND n >= :active_from) AS n_active_users,
       coalesce(sum(n) FILTER (WHERE is_user AND n >= :active_from), 0) AS n_active_ratings
FROM ids
"""


def profile_ratings(
    ratings: DataFrame,
    view_name: str = "ratings",
    min_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Compute one row of totals in a single scan. The ratings stay registered as the temp view ``view_name``."""
    ratings.createOrReplaceTempView(view_name)
    return ratings.sparkSession.sql(
        PROFILE_SQL, args={"ratings": view_name, "active_from": min_ratings}
    )


def validation_report(raw_df: DataFrame) -> DataFrame:
    """Count, per category, the raw ratings that fail each rule, are out of range or duplicate a user-item pair."""
    checks = raw_df.select(
        "category",
        *PAIR_KEY,
        (~has_both_ids()).alias("bad_id"),
        (~is_valid_rating("rating")).alias("bad_rating"),
        (~is_valid_timestamp("ts")).alias("bad_ts"),
        col("rating")
        .try_cast("double")
        .between(MIN_STARS, MAX_STARS)
        .alias("on_scale"),
    )
    is_valid = ~(col("bad_id") | col("bad_rating") | col("bad_ts"))
    count_exprs = {
        "n_rows": count("*"),
        "n_bad_id": count_if("bad_id"),
        "n_bad_rating": count_if("bad_rating"),
        "n_bad_ts": count_if("bad_ts"),
        "n_valid": count_if(is_valid),
        "n_off_scale": count_if(is_valid & ~col("on_scale")),
    }
    n_duplicates = F.sum(greatest(col("n_valid") - 1, lit(0)))
    return (
        checks.groupBy("category", *PAIR_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("category")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            n_duplicates.alias("n_surplus"),
        )
    )


def user_summaries(ratings: DataFrame) -> DataFrame:
    """Aggregate typed ratings per user: rating and item counts, mean rating, and first and last timestamps."""
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("item_id").alias("n_items"),
        avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_summaries(ratings: DataFrame) -> DataFrame:
    """Compute each item's rating count, distinct user count, mean, exact median and rank by rating count."""
    rating_counts = materialize(
        ratings.groupBy("item_id", "rating").agg(count("*").alias("n"))
    )
    cumulative_count = col("pos")
    group_size = col("group_size")
    contains_median = (2 * cumulative_count >= group_size) & (
        2 * (cumulative_count - col("n")) <= group_size
    )
    rating_stats = (
        add_row_numbers(rating_counts, ["item_id"], ["rating"], weight="n")
        .groupBy("item_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum(col("rating") * col("n")) / F.sum("n")).alias("mean_rating"),
            avg(when(contains_median, col("rating"))).alias("median_rating"),
        )
    )
    user_counts = ratings.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    item_stats = materialize(rating_stats.join(user_counts, "item_id"))

    distribution = item_stats.groupBy("n_ratings").agg(count("*").alias("n_items"))
    n_ranked_higher = F.sum("n_items").over(Window.orderBy(desc("n_ratings"))) - col(
        "n_items"
    )
    rank_lookup = Lookup(
        distribution.withColumn("popularity_rank", n_ranked_higher + 1),
        "n_ratings",
        load="n_items",
    )
    return rank_lookup.join(item_stats, "popularity_rank").select(
        "item_id",
        "n_ratings",
        "n_users",
        "mean_rating",
        "median_rating",
        "popularity_rank",
    )


def activity_distribution(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Count the users (``n_users``) with each number of ratings (``n_ratings``), grouped by ``group_cols``."""
    return (
        ratings.where(is_valid_id("user_id"))
        .groupBy(*group_cols, "user_id")
        .agg(count("*").alias("n_ratings"))
        .groupBy(*group_cols, "n_ratings")
        .agg(count("*").alias("n_users"))
    )


def with_cumulative_share(distribution: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``kept_share``, the fraction of rows retained by a minimum activity threshold of ``n_ratings``."""
    n_rows = F.sum(col("n_ratings") * col("n_users"))
    window = Window.partitionBy(*group_cols)
    return distribution.withColumn(
        "kept_share",
        n_rows.over(window.orderBy(desc("n_ratings"))) / n_rows.over(window),
    )


def activity_histograms(
    distribution: DataFrame,
    cohorts: Mapping[str, tuple[int, int]] = COHORTS,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a density histogram of each cohort's activity: ``cohort, bin, lo, hi, n_users, density``.

    Equal-width bins span the cohort's observed range, widened by 0.5 on each side if it is a single
    value. Binning uses integer arithmetic, so a value on an edge always falls in the upper bin.
    """
    activity = col("n_ratings")
    min_activity = col("least")
    max_activity = col("most")
    cohort_names = array(
        *(when(activity.between(*bounds), name) for name, bounds in cohorts.items())
    )
    cohort_window = Window.partitionBy("cohort")
    cohort_activity = distribution.withColumn(
        "cohort", explode(array_compact(cohort_names))
    ).withColumns(
        {
            "least": F.min(activity).over(cohort_window),
            "most": F.max(activity).over(cohort_window),
        }
    )
    bin_index = when(max_activity == min_activity, n_bins // 2).otherwise(
        least(
            F.expr(f"(n_ratings - least) * {n_bins} div (most - least)"),
            lit(n_bins - 1),
        )
    )
    dense_bins = (
        cohort_activity.groupBy(
            "cohort", "least", "most", bin_index.cast("int").alias("bin")
        )
        .agg(F.sum("n_users").alias("n"))
        .groupBy("cohort", "least", "most")
        .agg(
            map_from_entries(collect_list(struct("bin", "n"))).alias("sizes"),
            F.sum("n").alias("total"),
        )
        .withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    )
    start = min_activity - when(max_activity == min_activity, 0.5).otherwise(0.0)
    span = greatest(max_activity - min_activity, lit(1))
    n_users = coalesce(try_element_at("sizes", col("bin")), lit(0))
    return dense_bins.select(
        "cohort",
        "bin",
        (start + col("bin") * span / n_bins).alias("lo"),
        (start + (col("bin") + 1) * span / n_bins).alias("hi"),
        n_users.alias("n_users"),
        (n_users * n_bins / (col("total") * span)).alias("density"),
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly user retention by first active month: ``cohort, months_later, n_users, cohort_size, share``.

    Months are in UTC. Only typed ratings from 1970 to 9999 count, which bounds the rows per user and per cohort.
    """
    month = trunc(date_from_unix_date(F.expr("int(ts div 86400)")), "month").alias(
        "month"
    )
    rating_months = ratings.where(col("ts").between(0, MAX_EPOCH_SECONDS)).select(
        "user_id", month
    )
    user_months = rating_months.groupBy("user_id").agg(
        collect_set("month").alias("months")
    )
    active_months = user_months.select(
        array_min("months").alias("first"), explode("months").alias("month")
    )
    user_counts = active_months.groupBy("first", "month").agg(
        count("*").alias("n_users")
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("first"))
    return user_counts.select(
        left(col("first").cast("string"), lit(7)).alias("cohort"),
        F.expr(
            "12 * (year(month) - year(first)) + month(month) - month(first) AS months_later"
        ),
        "n_users",
        cohort_size.alias("cohort_size"),
        (col("n_users") / cohort_size).alias("share"),
    )
