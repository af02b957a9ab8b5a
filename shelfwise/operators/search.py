"""Keyword search by cosine similarity between TF-IDF vectors and a query with equally weighted terms.

``weights`` arguments are the tables that :mod:`shelfwise.operators.tfidf` produces.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    sqrt,
    struct,
    when,
)

from shelfwise.operators.terms import TermSet, extract_query_terms
from shelfwise.operators.tfidf import (
    compute_document_norms,
    normalize_by_length,
    unit_weights,
    l2_norm,
)
from shelfwise.plans.frames import create_small_df
from shelfwise.plans.lookup import Lookup, build_key_count_lookup
from shelfwise.plans.ordering import order_by_score_desc, get_top_k_per_group, get_top_k
from shelfwise.plans.parallel import estimate_task_count
from shelfwise.plans.workspace import materialize, stage

TOP_K = 20
MATCHES_PER_TASK = 500_000


def query_length(query: TermSet) -> float:
    """Return the L2 norm of the query vector, including terms that cannot match any document."""
    return math.sqrt(max(1, query.size))


def _aggregate_document_matches(weights: DataFrame, query: TermSet) -> DataFrame:
    """Return ``doc_id, length, matches, score``, computing the norm and dot product in one aggregation."""
    return (
        query.mark(weights, "wanted")
        .groupBy("doc_id")
        .agg(
            l2_norm().alias("length"),
            F.sum(when(col("wanted"), col("weight"))).alias("matched"),
        )
        .select(
            "doc_id",
            "length",
            col("matched").isNotNull().alias("matches"),
            (normalize_by_length("matched", "length") / query_length(query)).alias(
                "score"
            ),
        )
    )


def compute_cosine_scores(
    weights: DataFrame, query: TermSet, only_matches: bool = False
) -> DataFrame:
    """Return ``doc_id, score`` for every document with any term, or with a query term if ``only_matches`` is set."""
    scored = _aggregate_document_matches(weights, query)
    return (scored.where("matches") if only_matches else scored).select(
        "doc_id", "score"
    )


def best_documents(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` documents by score with their ``pos``, breaking ties by ascending id."""
    return get_top_k(scores, order_by_score_desc("score", "doc_id"), k)


def explain_scores(weights: DataFrame, query: TermSet, k: int = TOP_K) -> DataFrame:
    """Return each query term's contribution to the score of each of the top ``k`` documents."""
    top_docs = best_documents(_aggregate_document_matches(weights, query), k).select(
        "pos", "doc_id", "length"
    )
    contribution = normalize_by_length("weight", "length") / query_length(query)
    return (
        query.keep(weights)
        .join(broadcast(top_docs), "doc_id")
        .select("pos", "doc_id", "term", "tf", "df", contribution.alias("contribution"))
    )


def expand_query(
    weights: DataFrame, query: TermSet, n_terms: int = 5, k: int = TOP_K
) -> DataFrame:
    """Apply pseudo-relevance feedback: repeatedly add the highest-weighted new term from the top ``k`` documents.

    Returns ``round_no, term, weight_sum`` for each added term. Stops early if no candidates remain.
    """
    normalized = stage(unit_weights(weights).select("doc_id", "term", "unit_weight"))
    weight_sum = F.sum("unit_weight").alias("weight_sum")
    added_terms = []
    for round_no in range(1, n_terms + 1):
        matching_docs = (
            query.keep(normalized)
            .groupBy("doc_id")
            .agg(weight_sum)
            .where(col("weight_sum") > 0)
        )
        top_docs = matching_docs.orderBy(
            *order_by_score_desc("weight_sum", "doc_id")
        ).limit(k)
        top_term = (
            query.drop(normalized.join(broadcast(top_docs), "doc_id", "left_semi"))
            .groupBy("term")
            .agg(weight_sum)
            .orderBy(*order_by_score_desc("weight_sum", "term"))
            .first()
        )
        if top_term is None:
            break
        added_terms.append((round_no, *top_term))
        query = query.plus(top_term.term)
    return create_small_df(
        weights.sparkSession,
        added_terms,
        "round_no int, term string, weight_sum double",
    )


def _estimate_task_count(matches: DataFrame) -> int:
    """Size tasks by row count, since per-(search, document) aggregation state is many times the input size."""
    return estimate_task_count(matches.sparkSession, matches.count(), MATCHES_PER_TASK)


class SavedSearches:
    """A batch of queries, given as ``search_id, query_text`` rows and evaluated in a single pass."""

    def __init__(self, searches: DataFrame):
        self._ids = searches.select("search_id")
        terms = materialize(extract_query_terms(searches, "query_text", "search_id"))
        self._terms = Lookup(
            build_key_count_lookup(terms, "search_id", "n_terms").join(
                terms, "n_terms"
            ),
            "term",
        )

    def scores(self, weights: DataFrame) -> DataFrame:
        """Return ``search_id, doc_id, score`` for each document that contains a term of the search."""
        matched_terms = self._terms.join(
            weights.select("doc_id", "term", "weight"), "search_id", "n_terms"
        )
        n_partitions = _estimate_task_count(matched_terms)
        matches = (
            matched_terms.repartition(n_partitions, "doc_id")
            .groupBy("search_id", "doc_id")
            .agg(
                F.sum("weight").alias("matched"),
                sqrt(F.max("n_terms")).alias("query_length"),
            )
        )
        # Normalize the sums rather than the weights to keep unmatched postings out of the shuffle.
        score = normalize_by_length("matched", "length") / col("query_length")
        doc_norms = compute_document_norms(weights).repartition(n_partitions, "doc_id")
        return matches.join(doc_norms, "doc_id").select(
            "search_id", "doc_id", score.alias("score")
        )

    def best_documents(self, weights: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` matching documents for each search."""
        ranked = get_top_k_per_group(
            self.scores(weights),
            ["search_id"],
            order_by_score_desc("score", "doc_id"),
            k,
        )
        return ranked.select("search_id", "pos", "doc_id", "score")

    def coverage(self, term_counts: DataFrame) -> DataFrame:
        """Count each search's out-of-vocabulary terms and the documents matching any or all of its other terms."""
        matches = stage(
            self._terms.join(term_counts.select("doc_id", "term"), "search_id")
        )
        query_sizes = self._terms.table.select("search_id", "n_terms").distinct()
        matched_term_counts = matches.groupBy("search_id").agg(
            count_distinct("term").alias("n_live")
        )
        doc_counts = (
            matches.repartition(_estimate_task_count(matches), "doc_id")
            .groupBy("search_id", "doc_id")
            .agg(count("*").alias("held"))
            .groupBy("search_id", "held")
            .agg(count("*").alias("n_docs"))
            .groupBy("search_id")
            .agg(
                F.sum("n_docs").alias("n_any"),
                F.max(struct("held", "n_docs")).alias("fullest"),
            )
        )
        has_full_match = col("fullest.held") == col("n_live")
        return (
            self._ids.join(query_sizes, "search_id", "left")
            .join(matched_term_counts, "search_id", "left")
            .join(doc_counts, "search_id", "left")
            .fillna(0, ["n_terms", "n_live", "n_any"])
            .select(
                "search_id",
                "n_terms",
                (col("n_terms") - col("n_live")).alias("n_dead"),
                col("n_any").alias("n_docs_any"),
                when(has_full_match, col("fullest.n_docs"))
                .otherwise(0)
                .alias("n_docs_all"),
            )
        )
