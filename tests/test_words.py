"""Tests for the tokenizers and word count jobs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfwise.functions import text
from shelfwise.jobs import words as jobs
from shelfwise.operators import words
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    write_lines,
    read_output_lines,
)

SAMPLE_LINES = ["rain on the roof, ", "", "   ", " the  Rain's gone."]


@pytest.mark.parametrize(
    ("line", "pieces"),
    [
        ("", [""]),
        ("  ", []),
        (" a  b  ", ["", "a", "", "b"]),
        ("a\tb c", ["a\tb", "c"]),
    ],
)
def test_space_tokenizer(spark, line, pieces):
    assert collect_rows(
        words.tokenize_lines(
            create_df(spark, [(line,)], "line string"), text.space_pieces
        )
    ) == [(p,) for p in pieces]


def test_word_tokenizer_matches_python_regex_split(spark):
    tokens_df = create_df(
        spark, [(line,) for line in EDGE_CASE_TEXTS], "line string"
    ).select(text.word_pieces(col("line")))
    assert collect_rows(tokens_df) == [
        (re.split(r"\W+", line),) for line in EDGE_CASE_TEXTS
    ]


def test_terms_are_tokenized_before_lowercasing(spark):
    terms_df = spark.range(1).select(
        text.distinct_terms(lit("\N{KELVIN SIGN}ey Fox_fox it's"))
    )
    assert collect_rows(terms_df) == [(["ey", "fox", "it", "s"],)]


def test_space_delimited_word_counts_are_written_as_unquoted_pairs(spark, tmp_path):
    counts_df = jobs.count_spaced_words(
        spark, write_lines(tmp_path / "verse.txt", SAMPLE_LINES), str(tmp_path / "out")
    )
    expected = {
        "rain": 1,
        "on": 1,
        "the": 2,
        "roof,": 1,
        "": 3,
        "Rain's": 1,
        "gone.": 1,
    }
    assert_rows_equal(counts_df, expected.items())
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(
        f"({word},{n})" for word, n in expected.items()
    )


def test_word_counts_are_written_as_quoted_pairs(spark, tmp_path):
    jobs.count_words(
        spark, write_lines(tmp_path / "verse.txt", SAMPLE_LINES), str(tmp_path / "out")
    )
    expected = {
        "rain": 1,
        "on": 1,
        "the": 2,
        "roof": 1,
        "": 6,
        "Rain": 1,
        "s": 1,
        "gone": 1,
    }
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(
        map(repr, expected.items())
    )


def test_initials_are_sorted_by_code_point_across_files(spark, tmp_path):
    lines = SAMPLE_LINES + EDGE_CASE_TEXTS
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        jobs.count_initials(
            spark, write_lines(tmp_path / "verse.txt", lines), str(tmp_path / "out")
        )
    expected = Counter(word[0] for line in lines for word in line.split(" ") if word)
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [
        f"({initial},{n})" for initial, n in sorted(expected.items())
    ]


def test_frequent_word_estimates_are_within_error_bounds(spark):
    """The 60,000 words that occur only once far exceed the number of counters in the sketch."""
    exact_counts = Counter(
        {f"w{n}": 6000 // n for n in range(1, 400)}
        | {f"once{n}": 1 for n in range(60_000)}
    )
    tokens = random.Random(5).sample(
        list(exact_counts.elements()), exact_counts.total()
    )
    lines = [
        (" ".join(tokens[start : start + 50]),) for start in range(0, len(tokens), 50)
    ]
    estimates = collect_rows(
        words.estimate_frequent_words(
            create_df(spark, lines, "line string").coalesce(2)
        )
    )

    total = exact_counts.total()
    assert {word for word, _, _ in estimates} >= {
        word for word, n in exact_counts.items() if n >= total / 1000
    }
    for word, n, reported_total in estimates:
        assert reported_total == total
        assert (
            exact_counts[word] >= total / 2000
            and abs(n - exact_counts[word]) <= total / 2000
        )
