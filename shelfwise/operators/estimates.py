"""Approximate statistics on raw ratings, using mergeable sketches where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    trunc,
)

from shelfwise.operators.dictionaries import KINDS, id_counts
from shelfwise.plans.frames import union_all

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8%.
REGISTER_BITS = 14

PERMILLES = (500, 750, 900, 990, 999)
QUANTILE_RANK_ERROR = 0.0001


def estimate_monthly_reach(raw_ratings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, items and cumulative users per category and load month.

    Scans the input once and shuffles only sketches. The cumulative count merges the monthly sketches.
    """

    def build_hll_sketch(col_name: str) -> Column:
        return hll_sketch_agg(nullif(col_name, lit("")), REGISTER_BITS)

    monthly = raw_ratings.groupBy(
        "category", trunc(col("loaded_at").cast("date"), "month").alias("month")
    ).agg(
        count("*").alias("n_ratings"),
        build_hll_sketch("user_id").alias("users"),
        build_hll_sketch("item_id").alias("items"),
    )
    cumulative_users = hll_union_agg("users").over(
        Window.partitionBy("category").orderBy("month")
    )
    return monthly.withColumn("users_to_date", cumulative_users).select(
        "category",
        date_format("month", "yyyy-MM").alias("load_month"),
        "n_ratings",
        *(
            _estimate_cardinality(name).alias(f"n_{name}")
            for name in ("users", "items", "users_to_date")
        ),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union makes the result independent of row order, because a merged sketch is estimated
    from its registers alone.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def activity_quantiles(
    raw_ratings: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Return approximate quantiles of the row count per user and per item as ``side, permille, n_ratings``."""
    quantiles = percentile_approx(
        "n_ratings", [p / 1000 for p in permilles], int(1 / QUANTILE_RANK_ERROR)
    )
    return union_all(
        id_counts(raw_ratings, kind)
        .agg(lit(list(permilles)).alias("permille"), quantiles.alias("n_ratings"))
        .select(lit(kind).alias("side"), inline(arrays_zip("permille", "n_ratings")))
        for kind in KINDS
    )
