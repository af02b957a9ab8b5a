"""Review search jobs: one-off searches over raw files, and searches backed by a persisted, updatable index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, left, lit, when

from shelfwise.operators import phrases, search, tfidf
from shelfwise.operators.postings import build_posting_blocks
from shelfwise.operators.reviews import (
    document_id,
    parse_review_lines,
    build_review_documents,
)
from shelfwise.operators.saved_index import SavedIndex
from shelfwise.operators.terms import TermSet
from shelfwise.plans.workspace import materialize, materialize_with_metrics, stage
from shelfwise.sources import readers, schemas, writers
from shelfwise.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Load review ids and text from JSON lines, parsing them once with the ingestion rules.

    Lines that are malformed or missing an id are dropped; their counts and an example are logged.
    """
    parsed = parse_review_lines(readers.read_lines(spark, path))
    is_invalid = col("status").isin("malformed", "missing_id")
    columns = ["reviewer_id", "asin", "review_text", "summary"]
    reviews, metrics = materialize_with_metrics(
        parsed.select(
            *columns, "status", when(is_invalid, left("line", lit(200))).alias("line")
        ),
        store=lambda df: stage(df.select(*columns)),
        keep=col("status") == "ok",
        malformed=count_if(col("status") == "malformed"),
        missing_id=count_if(col("status") == "missing_id"),
        example=F.min("line"),
    )
    if metrics["example"] is not None:
        log.warning(
            "left out %(malformed)d malformed lines and %(missing_id)d without ids, such as %(example)r",
            metrics,
        )
    return reviews


def read_terms(spark: SparkSession, path: str) -> TermSet:
    """Read a query or a stop-word list from a text file."""
    return TermSet.from_lines(readers.read_lines(spark, path))


def search_reviews(
    spark: SparkSession,
    reviews_path: str,
    query_path: str,
    stopwords_path: str,
    output_path: str,
    k: int = search.TOP_K,
) -> DataFrame:
    """Find the top ``k`` reviews for a query and write ``doc_id,score`` lines in descending score order."""
    writers.require_empty_dir(spark, output_path)
    documents = build_review_documents(load_reviews(spark, reviews_path))
    weights = tfidf.compute_tfidf_weights(documents, read_terms(spark, stopwords_path))
    top_k = materialize(
        search.best_documents(
            search.compute_cosine_scores(weights, read_terms(spark, query_path)), k
        )
    )
    writers.write_csv(top_k.select("doc_id", "score"), output_path)
    return top_k


def build_index(
    spark: SparkSession, reviews_path: str, stopwords_path: str, index_path: str
) -> DataFrame:
    """Build the review index, or resume an interrupted build, and return the persisted rows."""
    index = SavedIndex(spark, index_path)
    if not index.exists():
        index.build(
            build_review_documents(load_reviews(spark, reviews_path)),
            read_terms(spark, stopwords_path),
        )
    return index.read().drop("df")


def search_index(
    spark: SparkSession, index_path: str, query_path: str, output_path: str
) -> DataFrame:
    """Score every indexed review against a query using only the index, and write the scores."""
    return writers.write_table(
        SavedIndex(spark, index_path).scores(read_terms(spark, query_path)), output_path
    )


def parse_review_edits(lines: DataFrame) -> DataFrame:
    """Parse incoming JSON lines and return the valid ones as edits for ``SavedIndex.merge``."""
    return build_review_documents(
        parse_review_lines(lines).where(col("status") == "ok"), "received_at", "line_id"
    )


def update_index(spark: SparkSession, lines_path: str, index_path: str) -> DataFrame:
    """Merge a table of incoming JSON lines into the index. The result matches a full rebuild."""
    index = SavedIndex(spark, index_path)
    index.merge(parse_review_edits(spark.read.parquet(lines_path)))
    return index.read().drop("df")


def export_postings(
    spark: SparkSession, index_path: str, output_path: str
) -> DataFrame:
    """Write the index as sorted posting blocks for a search service."""
    return writers.write_table(
        build_posting_blocks(SavedIndex(spark, index_path).read()), output_path
    )


def search_phrases(
    spark: SparkSession,
    reviews_path: str,
    searches_path: str,
    index_path: str,
    output_path: str,
) -> DataFrame:
    """Run a table of saved searches as exact phrase queries against a positional index, building it if missing."""
    writers.require_empty_dir(spark, output_path)
    index = VersionedTable(spark, index_path, phrases.POSITIONS_SCHEMA)
    if not index.has(0):
        fields = explode(array("review_text", "summary")).alias("text")
        index.write(
            0,
            phrases.build_positional_index(
                load_reviews(spark, reviews_path).select(document_id(), fields)
            ),
        )
    searches = spark.read.schema(schemas.TABLE_SCHEMAS["saved_searches"]).parquet(
        searches_path
    )
    return writers.write_table(
        phrases.find_phrase_matches(index.read(0), searches), output_path
    )
