"""Word count jobs that read text files and write a directory of text output. Each returns the counts it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import text
from shelfwise.operators import words
from shelfwise.plans.workspace import materialize
from shelfwise.sources import readers, writers


def count_spaced_words(
    spark: SparkSession, text_path: str, output_path: str
) -> DataFrame:
    """Count words split on single spaces and write them as ``(word,n)``."""
    counts = words.word_counts(readers.read_lines(spark, text_path), text.space_pieces)
    return _write_counts(counts, output_path, writers.PLAIN_PAIR_FORMAT)


def count_words(spark: SparkSession, text_path: str, output_path: str) -> DataFrame:
    """Count words split on non-word characters and write them as ``('word', n)``."""
    counts = words.word_counts(readers.read_lines(spark, text_path), text.word_pieces)
    return _write_counts(counts, output_path, writers.QUOTED_PAIR_FORMAT)


def count_initials(spark: SparkSession, text_path: str, output_path: str) -> DataFrame:
    """Count words by their first character and write them as ``(initial,n)`` in code point order."""
    counts = words.initial_counts(readers.read_lines(spark, text_path))
    return _write_counts(counts, output_path, writers.PLAIN_PAIR_FORMAT)


def _write_counts(counts: DataFrame, output_path: str, line_format: str) -> DataFrame:
    writers.require_empty_dir(counts.sparkSession, output_path)
    counts = materialize(counts)
    writers.write_pairs(counts, output_path, line_format)
    return counts
