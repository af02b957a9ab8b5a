"""Word count queries over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import text
from shelfwise.operators import words
from shelfwise.sources.readers import read_table

WORD_COUNT_SPACE_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM text_lines WHERE line NOT SIMILAR TO ' +')
GROUP BY word
"""


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words split on single spaces, including empty tokens."""
    return words.word_counts(
        read_table(spark, data_dir, "text_lines"), text.space_pieces
    )


WORD_COUNT_NONWORD_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[^\pL\pN_]+')) AS word FROM text_lines)
GROUP BY word
"""


def word_count_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words split on non-word characters, including empty tokens."""
    return words.word_counts(
        read_table(spark, data_dir, "text_lines"), text.word_pieces
    )


INITIAL_COUNT_SQL = """
SELECT substr(word, 1, 1) AS initial, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY initial
"""


def initial_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by their first character."""
    return words.initial_counts(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: words estimated to make up at least 0.1% of all tokens."""
    return words.estimate_frequent_words(read_table(spark, data_dir, "text_lines"))
