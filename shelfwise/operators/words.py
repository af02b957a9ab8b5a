"""Word statistics for plain text. Inputs have a ``line`` column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    substring,
)

from shelfwise.functions import text

Tokenizer = Callable[[Column], Column]

# Number of intermediate groups that sketches are merged into before the final merge.
SKETCH_MERGE_GROUPS = 64


def tokenize_lines(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Explode each line into one ``word`` row per token."""
    return lines.select(explode(tokenizer(col("line"))).alias("word"))


def word_counts(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the occurrences of each word. Also supports streaming DataFrames."""
    return tokenize_lines(lines, tokenizer).groupBy("word").agg(count("*").alias("n"))


def initial_counts(lines: DataFrame) -> DataFrame:
    """Count space-separated words by their first character, sorted by code point."""
    return (
        tokenize_lines(lines, text.space_pieces)
        .where(col("word") != "")
        .groupBy(substring("word", 1, 1).alias("initial"))
        .agg(count("*").alias("n"))
        .orderBy("initial")
    )


def estimate_frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / inverse_support``, using fixed-size sketches.

    This avoids shuffling the vocabulary. With ``10 * inverse_support`` counters, the estimation error
    is less than a quarter of the threshold, so filtering at three quarters keeps every word above the
    threshold and none below half of it.
    """
    n_counters = 10 * inverse_support
    accumulate = expr(f"approx_top_k_accumulate(word, {n_counters}) AS sketch")
    combine = expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch")
    merged = (
        tokenize_lines(lines, text.words)
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(accumulate, count("*").alias("total"))
        # Combining zero sketches fails; grouping by a constant makes empty input return no rows.
        .groupBy(lit("all"))
        .agg(combine, F.sum("total").alias("total"))
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
            "total",
        )
        .toDF("word", "n", "total")
        .where(col("n") >= col("total") * (0.75 / inverse_support))
    )
