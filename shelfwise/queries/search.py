"""Indexing and search queries over ``reviews`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.search import parse_review_edits
from shelfwise.operators import search, tfidf
from shelfwise.operators.postings import build_posting_blocks
from shelfwise.operators.saved_index import SavedIndex
from shelfwise.operators.terms import TermSet
from shelfwise.plans.workspace import new_scratch_path, stage
from shelfwise.queries import inputs
from shelfwise.queries.inputs import (
    QUERY_CTE,
    REVIEW_WEIGHTS_CTE,
    SCORES_CTE,
    SEARCH_TERMS_CTE,
)
from shelfwise.sources.readers import read_table
from shelfwise.sources.writers import write_table

# Stop words and query terms for the general ``documents`` corpus.
CORPUS_STOPWORDS = [
    "the",
    "of",
    "and",
    "to",
    "in",
    "a",
    "is",
    "that",
    "it",
    "for",
    "as",
    "was",
]
CORPUS_QUERY = ["orre", "thatin", "ment"]

BEST_20 = """best AS (
    SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, doc_id))::INT AS pos, doc_id, score
    FROM scores QUALIFY pos <= 20)"""


def _count_review_terms(spark: SparkSession, data_dir: str) -> tfidf.TermCounts:
    return tfidf.count_terms(
        inputs.load_review_documents(spark, data_dir), inputs.stopwords(spark, data_dir)
    )


def _get_or_build_review_index(
    spark: SparkSession, data_dir: str, index_path: str
) -> SavedIndex:
    index = SavedIndex(spark, index_path or new_scratch_path(spark, "review-index"))
    if not index.exists():
        index.build(
            inputs.load_review_documents(spark, data_dir),
            inputs.stopwords(spark, data_dir),
        )
    return index


def _load_saved_searches(spark: SparkSession, data_dir: str) -> search.SavedSearches:
    return search.SavedSearches(read_table(spark, data_dir, "saved_searches"))


REVIEW_DOCUMENTS_SQL = inputs.REVIEW_DOCUMENTS_SELECT


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each review to a search document keyed by reviewer and product, with body and summary as its text."""
    return inputs.load_review_documents(spark, data_dir)


TERM_FREQUENCY_SQL = f"WITH {REVIEW_WEIGHTS_CTE} SELECT * FROM counts"


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per review, excluding stop words."""
    return _count_review_terms(spark, data_dir).table


DOCUMENT_FREQUENCY_SQL = f"""
WITH {REVIEW_WEIGHTS_CTE} SELECT term, df, sum(tf)::BIGINT AS total_tf, idf FROM raw_weights GROUP BY ALL
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review vocabulary with each term's document frequency, total count and IDF."""
    term_counts = _count_review_terms(spark, data_dir)
    return tfidf.vocabulary(term_counts.table, term_counts.n_rows)


TFIDF_WEIGHTS_SQL = (
    f"WITH {REVIEW_WEIGHTS_CTE} SELECT doc_id, term, weight FROM weights"
)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each review."""
    return inputs.load_review_weights(spark, data_dir).select(
        "doc_id", "term", "weight"
    )


UNIT_WEIGHTS_SQL = (
    f"WITH {REVIEW_WEIGHTS_CTE} SELECT doc_id, term, unit_weight FROM weights"
)


def unit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each review."""
    return tfidf.unit_weights(inputs.load_review_weights(spark, data_dir)).select(
        "doc_id", "term", "unit_weight"
    )


COSINE_SCORES_SQL = f"WITH {REVIEW_WEIGHTS_CTE}, {QUERY_CTE}, {SCORES_CTE} SELECT doc_id, score FROM scores"


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review by cosine similarity to the keyword query."""
    return search.compute_cosine_scores(
        inputs.load_review_weights(spark, data_dir), inputs.load_query(spark, data_dir)
    )


SEARCH_TOP_K_SQL = f"WITH {REVIEW_WEIGHTS_CTE}, {QUERY_CTE}, {SCORES_CTE}, {BEST_20} SELECT * FROM best"


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 reviews most relevant to the keyword query."""
    return search.best_documents(cosine_scores(spark, data_dir))


SEARCH_SAVED_INDEX_SQL = COSINE_SCORES_SQL


def search_saved_index(
    spark: SparkSession, data_dir: str, index_path: str = "", output_path: str = ""
) -> DataFrame:
    """Score every review using the saved index, building it first if missing, and write the scores."""
    index = _get_or_build_review_index(spark, data_dir, index_path)
    return write_table(
        index.scores(inputs.load_query(spark, data_dir)),
        output_path or new_scratch_path(spark, "scores"),
    )


DOCUMENT_SEARCH_SQL = f"""
WITH stopwords AS (SELECT unnest({CORPUS_STOPWORDS}) AS term), query AS (SELECT unnest({CORPUS_QUERY}) AS term),
docs AS (SELECT doc_id, text FROM documents), {inputs.WEIGHTS_CTE}, {SCORES_CTE}, {BEST_20}
SELECT * FROM best
"""


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 TF-IDF search results from a general corpus of long documents."""
    documents_df = read_table(spark, data_dir, "documents")
    weights_df = tfidf.compute_tfidf_weights(
        documents_df, TermSet.of(CORPUS_STOPWORDS), unique_ids=True
    )
    return search.best_documents(
        search.compute_cosine_scores(weights_df, TermSet.of(CORPUS_QUERY))
    )


SEARCH_INDEX_UPSERT_SQL = f"""
WITH {inputs.STOPWORDS_CTE}, {inputs.PARSED_REVIEW_LINES_CTE},
edits AS (
    SELECT reviewer_id || '-' || asin AS doc_id, {inputs.REVIEW_TEXT_SQL} AS text FROM parsed_lines WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, line_id DESC) = 1),
docs AS (SELECT * FROM ({REVIEW_DOCUMENTS_SQL}) ANTI JOIN edits USING (doc_id) UNION ALL SELECT * FROM edits),
{inputs.WEIGHTS_CTE}
SELECT doc_id, term, tf, unit_weight FROM weights
"""


def search_index_upsert(
    spark: SparkSession, data_dir: str, index_path: str = ""
) -> DataFrame:
    """Upsert incoming JSON reviews into the saved review index and return the updated index."""
    index = _get_or_build_review_index(spark, data_dir, index_path)
    index.merge(parse_review_edits(read_table(spark, data_dir, "review_json_lines")))
    return index.read().select("doc_id", "term", "tf", "unit_weight")


POSTING_LISTS_SQL = f"""
WITH {REVIEW_WEIGHTS_CTE}
SELECT term, block_no, list(doc_id ORDER BY doc_id) AS doc_ids, list(tf ORDER BY doc_id) AS tfs
FROM (SELECT *, ((row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 1000)::INT AS block_no FROM counts)
GROUP BY term, block_no
"""


def posting_lists(
    spark: SparkSession, data_dir: str, output_path: str = ""
) -> DataFrame:
    """Build the inverted review index and write it in blocks of 1,000 sorted postings."""
    blocks_df = build_posting_blocks(stage(_count_review_terms(spark, data_dir).table))
    return write_table(
        blocks_df, output_path or new_scratch_path(spark, "posting-lists")
    )


BATCH_SEARCH_SQL = f"""
WITH {REVIEW_WEIGHTS_CTE}, {SEARCH_TERMS_CTE},
scores AS (
    SELECT search_id, doc_id, sum(unit_weight / sqrt(n_terms)) AS score
    FROM weights JOIN search_terms USING (term) GROUP BY ALL)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id))::INT AS pos,
       doc_id, score
FROM scores QUALIFY pos <= 20
"""


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 reviews for each saved search."""
    return _load_saved_searches(spark, data_dir).best_documents(
        inputs.load_review_weights(spark, data_dir)
    )


SEARCH_EXPLAIN_SQL = f"""
WITH {REVIEW_WEIGHTS_CTE}, {QUERY_CTE}, {SCORES_CTE}, {BEST_20}
SELECT pos, doc_id, term, tf, df, unit_weight / sqrt((SELECT count(*) FROM query)) AS contribution
FROM best JOIN weights USING (doc_id) JOIN query USING (term)
"""


def search_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query term's contribution to the score of each of the top 20 reviews."""
    return search.explain_scores(
        inputs.load_review_weights(spark, data_dir), inputs.load_query(spark, data_dir)
    )


SEARCH_COVERAGE_SQL = f"""
WITH {REVIEW_WEIGHTS_CTE}, {SEARCH_TERMS_CTE},
sizes AS (
    SELECT search_id, count(term) AS n_terms, count(term) FILTER (term IN (SELECT term FROM counts)) AS n_live
    FROM saved_searches LEFT JOIN search_terms USING (search_id) GROUP BY search_id),
held AS (SELECT search_id, doc_id, count(*) AS n FROM counts JOIN search_terms USING (term) GROUP BY ALL)
SELECT search_id, n_terms, n_terms - n_live AS n_dead, count(doc_id) AS n_docs_any,
       count(doc_id) FILTER (n = n_live) AS n_docs_all
FROM sizes LEFT JOIN held USING (search_id) GROUP BY search_id, n_terms, n_live
"""


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's out-of-vocabulary terms and the reviews matching any or all of its other terms."""
    return _load_saved_searches(spark, data_dir).coverage(
        _count_review_terms(spark, data_dir).table
    )


FEEDBACK_STEP = """best{n} AS (
    SELECT doc_id FROM weights SEMI JOIN query{n} USING (term) GROUP BY doc_id HAVING sum(unit_weight) > 0
    ORDER BY round(sum(unit_weight), 9) DESC, doc_id LIMIT 20),
added{n} AS MATERIALIZED (
    SELECT {n} AS round_no, term, sum(unit_weight) AS weight_sum
    FROM weights SEMI JOIN best{n} USING (doc_id) ANTI JOIN query{n} USING (term)
    GROUP BY term ORDER BY round(weight_sum, 9) DESC, term LIMIT 1),
query{next} AS MATERIALIZED (SELECT term FROM query{n} UNION ALL SELECT term FROM added{n})"""

SEARCH_FEEDBACK_SQL = f"""
WITH {REVIEW_WEIGHTS_CTE}, {QUERY_CTE}, query1 AS (SELECT term FROM query),
{", ".join(FEEDBACK_STEP.format(n=n, next=n + 1) for n in range(1, 6))}
{" UNION ALL ".join(f"SELECT * FROM added{n}" for n in range(1, 6))}
"""


def search_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five query expansion terms by pseudo-relevance feedback, one from each round's top reviews."""
    return search.expand_query(
        inputs.load_review_weights(spark, data_dir), inputs.load_query(spark, data_dir)
    )
