"""Text tokenizers. Each function returns an array column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[\p{L}\p{N}_]+"
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]+"
TERM_PATTERN = "[a-zA-Z0-9]+"


def space_pieces(line: Column) -> Column:
    """Split on single spaces, dropping trailing empty tokens.

    An empty line yields one empty token; a line of only spaces yields null.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " "))


def word_pieces(line: Column) -> Column:
    """Split on runs of non-word characters. A leading or trailing delimiter yields an empty token."""
    return split(line, NON_WORD_PATTERN)


def words(line: Column) -> Column:
    """Extract tokens made of Unicode letters, numbers and underscores."""
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def term_runs(text: Column) -> Column:
    """Extract ASCII alphanumeric tokens, preserving case.

    Lowercase only after tokenizing: some non-ASCII uppercase letters have ASCII lowercase forms.
    """
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def term_frequencies(text: Column) -> Column:
    """Return a ``term, tf`` struct for each distinct lowercased ``term_runs`` token. Sorting groups the duplicates."""

    def count_terms(sorted_terms: Column) -> Column:
        def count_runs(run_ends: Column) -> Column:
            def build_term_count(end: Column, i: Column) -> Column:
                tf = end - coalesce(get(run_ends, i - 1), lit(-1))
                return struct(
                    sorted_terms[end].alias("term"), tf.cast("bigint").alias("tf")
                )

            return transform(run_ends, build_term_count)

        last_indices = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return transform(array(array_compact(last_indices)), count_runs)[0]

    # Transforming a one-element array binds the value to a lambda variable, so it is evaluated only once.
    return transform(array(sort_array(transform(term_runs(text), lower))), count_terms)[
        0
    ]


def distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased ``term_runs`` tokens."""
    return array_distinct(transform(term_runs(text), lower))
