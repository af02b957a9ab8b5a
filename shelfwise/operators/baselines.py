"""Baseline rating predictors for benchmarking the trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.records import is_finite
from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.frames import union_all
from shelfwise.plans.lookup import Lookup, IterativeJoin
from shelfwise.plans.workspace import materialize_with_metrics

SPLITS = ("train", "test")

# Grouping keys for each mean predictor.
MEAN_PREDICTORS = {"global": (), "user": ("user_id",), "item": ("item_id",)}


def mean_predictor_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the MSE of predicting the global, per-user or per-item mean training rating.

    Returns ``predictor, split, n_scored, n_cold, mse``. A group's squared error against any constant
    can be derived from its count, mean and variance, which avoids joining the means back to the ratings.
    """
    ratings = union_all(
        df.select(*PAIR_KEY, "rating", lit(split).alias("split"))
        for split, df in zip(SPLITS, (train, test))
    ).where(is_finite("rating"))

    moments, split_metrics = [], []
    for split in SPLITS:
        rating = when(col("split") == split, col("rating"))
        moments.append(
            struct(
                count(rating).alias("n"),
                avg(rating).alias("mean"),
                var_pop(rating).alias("variance"),
            ).alias(split)
        )
        stats = col(split)
        prediction = col("train.mean")
        n_scored = F.sum(when(prediction.isNotNull(), stats["n"]))
        n_cold = F.sum(when(prediction.isNull(), stats["n"]))
        sum_squared_error = F.sum(
            stats["n"] * (stats["variance"] + (stats["mean"] - prediction) ** 2)
        )
        split_metrics.append(
            struct(
                lit(split).alias("split"),
                coalesce(n_scored, lit(0)).alias("n_scored"),
                coalesce(n_cold, lit(0)).alias("n_cold"),
                try_divide(sum_squared_error, n_scored).alias("mse"),
            )
        )
    return union_all(
        ratings.groupBy(*keys)
        .agg(*moments)
        .agg(array(*split_metrics).alias("results"))
        .select(lit(predictor).alias("predictor"), inline("results"))
        for predictor, keys in MEAN_PREDICTORS.items()
    )


def adjusted_means(ratings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each user's mean rating adjusted for item bias, and each item's adjusted for user bias.

    Returns ``side, id, n_ratings, adjusted_mean``. Item and user biases are fitted alternately, starting
    from zero user bias; each pass is one join and one aggregation over the distinct pairs.
    """
    pairs, metrics = materialize_with_metrics(
        ratings.where(is_finite("rating"))
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n"), F.sum("rating").alias("total")),
        mean=try_divide(F.sum("total"), F.sum("n")),
    )
    global_mean = metrics["mean"] or 0.0
    bias_aggs = [
        (
            F.sum(col("total") - col("n") * (global_mean + col("bias"))) / F.sum("n")
        ).alias("bias"),
        F.sum("n").alias("n_ratings"),
    ]

    pairs_with_bias = pairs.withColumn("bias", lit(0.0))
    biases = {}
    with IterativeJoin(pairs) as item_join, IterativeJoin(pairs) as user_join:
        for _ in range(iterations):
            for side, side_join in (("item", item_join), ("user", user_join)):
                biases[side] = Lookup(
                    pairs_with_bias.groupBy(f"{side}_id").agg(*bias_aggs), f"{side}_id"
                )
                pairs_with_bias = side_join.attach(biases[side], "bias")
    return union_all(
        lookup.table.select(
            lit(side).alias("side"),
            col(f"{side}_id").alias("id"),
            "n_ratings",
            (global_mean + col("bias")).alias("adjusted_mean"),
        )
        for side, lookup in biases.items()
    )
