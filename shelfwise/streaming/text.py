"""Streaming jobs for text and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from shelfwise.functions import text
from shelfwise.operators import tfidf, words
from shelfwise.operators.reviews import (
    parse_review_lines,
    build_review_documents,
    review_text,
)
from shelfwise.operators.search import SavedSearches
from shelfwise.operators.terms import TermSet, explode_terms
from shelfwise.plans.workspace import materialize, stage
from shelfwise.sources.versioned import KeyedTable, VersionedTable
from shelfwise.streaming.base import AggregateJob, StreamJob, compute_running_counts

MIN_ALERT_SCORE = 0.2


class WordCounts(AggregateJob):
    """Maintain running word counts (``word, n``) over a stream of text lines."""

    source = "text_lines"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/counts", "word string, n bigint", ["word"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return words.word_counts(stream, text.word_pieces)


class Vocabulary(AggregateJob):
    """Maintain document and term frequencies (``term, df, total_tf``) over a stream of reviews.

    The state store holds one row per (term, document) to detect a term's first occurrence in a
    document, and one row per term with a null ``doc_id`` to count its total occurrences.
    """

    source = "reviews"

    def __init__(self, spark: SparkSession, path: str, stopwords: TermSet):
        super().__init__(spark, path)
        self._stopwords = stopwords
        schema = "term string, df bigint, total_tf bigint"
        self.table = KeyedTable(
            spark, f"{path}/vocabulary", schema, ["term"], combine={"df": F.sum}
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        occurrences = explode_terms(build_review_documents(stream), self._stopwords)
        with_totals = occurrences.withColumn(
            "doc_id", explode(array("doc_id", lit(None)))
        )
        return compute_running_counts(with_totals, "term", "doc_id")

    def changes(self, batch: DataFrame) -> DataFrame:
        is_total = col("doc_id").isNull()
        return batch.groupBy("term").agg(
            count_if(col("is_new") & ~is_total).alias("df"),
            F.max(when(is_total, col("n"))).alias("total_tf"),
        )


class SearchAlerts(StreamJob):
    """Append ``line_id, search_id, score`` when a JSON review scores at least ``threshold`` for a saved search.

    TF-IDF weights use the statistics of a fixed corpus, which incoming reviews never update.
    """

    source = "review_json_lines"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        weighting: tfidf.Weighting,
        searches: SavedSearches,
        threshold: float = MIN_ALERT_SCORE,
    ):
        super().__init__(spark, path)
        self._weighting = weighting
        self._searches = searches
        self._threshold = threshold
        self._alerts = VersionedTable(
            spark, f"{path}/alerts", "line_id bigint, search_id bigint, score double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_reviews = parse_review_lines(stream).where(
            col("status").isin("ok", "missing_id")
        )
        return parsed_reviews.select(col("line_id").alias("doc_id"), review_text())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # No stop word filter is needed here, since the corpus statistics already exclude them.
        term_counts = tfidf.count_terms(stage(batch), TermSet.of([])).table
        scores = self._searches.scores(materialize(self._weighting.apply(term_counts)))
        alerts = scores.where(col("score") >= self._threshold)
        self._alerts.write(
            batch_id,
            alerts.select(col("doc_id").alias("line_id"), "search_id", "score"),
        )

    def read(self) -> DataFrame:
        return self._alerts.read_all()
