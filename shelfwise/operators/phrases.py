"""Exact phrase search using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from shelfwise.functions.text import term_runs
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.workspace import materialize, stage

POSITIONS_SCHEMA = (
    "term string, passage bigint, place int, doc_id string, copies bigint"
)


def build_positional_index(fields_df: DataFrame) -> DataFrame:
    """Index token positions in ``doc_id, text`` rows as ``POSITIONS_SCHEMA``, sorted by term for data skipping.

    A *passage* is a distinct text within a document. It is indexed once, with its occurrence count
    in ``copies``. Phrases never match across passages.
    """
    passages = (
        fields_df.where(col("text") != "")
        .groupBy("doc_id", "text")
        .agg(count("*").alias("copies"))
    )
    passages = stage(passages.withColumn("passage", monotonically_increasing_id()))
    tokens = passages.select(
        "*", posexplode(term_runs(col("text"))).alias("place", "term")
    )
    tokens = tokens.select(
        lower("term").alias("term"), "passage", "place", "doc_id", "copies"
    )
    return tokens.sortWithinPartitions("term", "passage")


def find_phrase_matches(positions: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_id, doc_id, n_matches`` for ``search_id, query_text`` rows, counting overlapping matches.

    Candidates come only from the positions of a phrase's rarest term, so stop words add no candidates.
    """
    tokens = term_runs(col("query_text"))
    terms = searches.select(
        "search_id",
        size(tokens).alias("n_words"),
        posexplode(tokens).alias("offset", "term"),
    )
    terms = materialize(terms.withColumn("term", lower("term")))
    postings = stage(build_distinct_key_lookup(terms, "term").keep(positions))

    term_counts = terms.join(postings.groupBy("term").count(), "term", "left").fillna(
        {"count": 0}
    )
    rarest = term_counts.groupBy("search_id").agg(
        F.min(struct("count", "term", "offset")).alias("word")
    )
    anchors = Lookup(
        rarest.where("word.count > 0").select("search_id", "word.term", "word.offset"),
        "term",
    )
    candidates = anchors.join(postings, "search_id", "offset").selectExpr(
        "search_id", "doc_id", "copies", "passage", "place - offset AS start"
    )

    expected = Lookup(terms, "search_id").join(candidates, "n_words", "offset", "term")
    expected = expected.withColumn("place", col("start") + col("offset"))
    matched = expected.join(
        postings.select("passage", "place", "term"),
        ["passage", "place", "term"],
        "left_semi",
    )
    full_matches = (
        matched.groupBy(*candidates.columns, "n_words").count().where("count = n_words")
    )
    return full_matches.groupBy("search_id", "doc_id").agg(
        F.sum("copies").alias("n_matches")
    )
