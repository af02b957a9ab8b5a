"""Rating validation, active-user filtering, and per-user rating histories.

*Raw* ratings have the string columns ``user_id, item_id, rating, ts``. *Typed* ratings are the valid
ones, with ``rating`` and ``ts`` cast to numeric types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.records import (
    parse_csv_fields,
    is_valid_id,
    is_valid_rating,
    is_valid_timestamp,
)
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.ordering import add_row_numbers
from shelfwise.sources import schemas

PAIR_KEY = ["user_id", "item_id"]

# Minimum number of ratings for a user to count as active.
MIN_ACTIVE_RATINGS = 3


def has_both_ids() -> Column:
    return is_valid_id("user_id") & is_valid_id("item_id")


def is_valid_record() -> Column:
    return has_both_ids() & is_valid_rating("rating") & is_valid_timestamp("ts")


def rating_status(is_malformed: Column) -> Column:
    """Return the first validation rule that a raw rating fails, or 'ok'."""
    return (
        when(is_malformed, "bad_shape")
        .when(~has_both_ids(), "bad_id")
        .when(~is_valid_rating("rating"), "bad_rating")
        .when(~is_valid_timestamp("ts"), "bad_ts")
        .otherwise("ok")
    )


def cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Cast ``rating`` and ``ts`` to numeric types without validating them."""
    return raw_df.withColumns(
        {"rating": col("rating").try_cast("double"), "ts": col("ts").try_cast("bigint")}
    )


def filter_valid_ratings(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows as typed ratings, preserving all other columns. Supports streaming DataFrames."""
    return cast_numeric_columns(raw_df.where(is_valid_record()))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV ``line`` column, adding a ``status`` and typed rating columns that are null unless it is 'ok'."""
    field_names = schemas.RAW_RATING_CSV_SCHEMA.names
    # Use a generator so that later filters are not pushed below the parse, which would re-evaluate it.
    parsed = lines.select(
        "*",
        explode(array(parse_csv_fields(col("line"), len(field_names)))).alias(
            "_fields"
        ),
    )
    raw_df = parsed.withColumns(
        {name: get("_fields", index) for index, name in enumerate(field_names)}
    )
    validated = cast_numeric_columns(
        raw_df.withColumn("status", rating_status(col("_fields").isNull()))
    )
    rating_cols = [
        when(col("status") == "ok", col(name)).alias(name) for name in field_names
    ]
    return validated.select(*lines.columns, "status", *rating_cols)


def filter_active_users(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Keep the raw or typed ratings of users with at least ``min_ratings`` rows."""
    with_user_id = ratings.where(is_valid_id("user_id"))
    activity = with_user_id.groupBy("user_id").agg(count("*").alias("n"))
    active_users = Lookup(activity.where(col("n") >= min_ratings), "user_id", load="n")
    return active_users.keep(with_user_id).select(*ratings.columns)


def latest_first_order() -> list[Column]:
    """Return the newest-first sort order for typed ratings. Timestamps often tie, so item and rating break ties."""
    return [desc("ts"), desc("item_id"), desc("rating")]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate typed ratings to the latest per user and item, breaking ties by highest rating."""
    latest = ratings.groupBy(*PAIR_KEY).agg(
        F.max(struct("ts", "rating")).alias("latest")
    )
    return latest.select(*PAIR_KEY, "latest.rating", "latest.ts")


def build_history_pages(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS, page_size: int = 1000
) -> DataFrame:
    """Paginate each active user's typed ratings, newest first: ``user_id, page_no, item_ids, ratings``.

    Row size is bounded by ``page_size``, so this scales to users with any number of ratings.
    """
    return (
        add_row_numbers(
            ratings.select(*PAIR_KEY, "rating", "ts"), ["user_id"], latest_first_order()
        )
        .where(col("group_size") >= min_ratings)
        .groupBy("user_id", expr(f"int((pos - 1) div {page_size})").alias("page_no"))
        .agg(sort_array(collect_list(struct("pos", "item_id", "rating"))).alias("page"))
        .select(
            "user_id",
            "page_no",
            col("page.item_id").alias("item_ids"),
            col("page.rating").alias("ratings"),
        )
    )


def build_user_histories(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Concatenate the pages from ``build_history_pages`` into one row per user, which must fit in memory.

    Sorting is distributed across tasks even for a skewed user; only the final concatenation is not.
    """
    pages = sort_array(collect_list(struct("page_no", "item_ids", "ratings")))
    return (
        build_history_pages(ratings, min_ratings)
        .groupBy("user_id")
        .agg(pages.alias("pages"))
        .select(
            "user_id",
            flatten("pages.item_ids").alias("item_ids"),
            flatten("pages.ratings").alias("ratings"),
        )
    )


def count_pairs_by_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count each user-item pair's rows in the train and test splits, as ``n_train`` and ``n_test``."""
    tagged = train.select(*PAIR_KEY, lit(False).alias("is_test")).union(
        test.select(*PAIR_KEY, lit(True))
    )
    return tagged.groupBy(*PAIR_KEY).agg(
        count_if(~col("is_test")).alias("n_train"), count_if("is_test").alias("n_test")
    )


def collect_item_sets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Collect each test user's sorted ``train_items`` and ``test_items``.

    Non-test users and duplicates are first removed in parallel, so no array exceeds the catalogue size.
    """

    def collect_items(split: str) -> Column:
        item_id = when(col(f"n_{split}") > 0, col("item_id"))
        return sort_array(collect_list(item_id)).alias(f"{split}_items")

    pairs = count_pairs_by_split(
        build_distinct_key_lookup(test, "user_id").keep(train), test
    )
    return pairs.groupBy("user_id").agg(collect_items("train"), collect_items("test"))
