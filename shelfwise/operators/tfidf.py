"""TF-IDF vectors in long format: one row per document and term.

Input documents have ``doc_id`` and ``text`` columns. The id may have any type, and rows with the
same id belong to the same document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    sqrt,
    try_divide,
)

from shelfwise.functions.text import term_frequencies
from shelfwise.operators.terms import TermSet, explode_terms
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.parallel import get_input_file_bytes, estimate_task_count
from shelfwise.plans.skew import KeyDistribution
from shelfwise.plans.workspace import stage

FILE_BYTES_PER_TASK = 64 << 20
TYPICAL_TERMS_PER_TEXT = 20

# Merging texts into documents needs a counter per document and term, which takes many times the input size in memory.
MERGED_TEXTS_PER_TASK = 16_000
MERGED_FILE_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class TermCounts:
    """A ``doc_id, term, tf`` table, with the input's row count and distinct document count."""

    table: DataFrame
    n_rows: int
    n_documents: int


def count_terms(
    documents: DataFrame, stopwords: TermSet, unique_ids: bool = False
) -> TermCounts:
    """Compute term frequencies for each document.

    Texts are repartitioned by document before tokenization. This shuffles far fewer bytes than
    shuffling their terms, and co-locates each document's rows for downstream steps. Skewed documents
    with very many rows are instead pre-aggregated in their input partitions and merged by term.

    With ``unique_ids``, each row is a complete document and is counted independently. Texts are then
    repartitioned only if the input files are too small to use all cores.
    """
    documents = documents.select("doc_id", "text")
    spark = documents.sparkSession
    n_bytes = get_input_file_bytes(documents)
    if unique_ids:
        n_rows, n_tasks = documents.count(), estimate_task_count(
            spark, n_bytes, FILE_BYTES_PER_TASK
        )
        is_small = 1 < n_tasks <= spark.sparkContext.defaultParallelism
        texts = documents.repartition(n_tasks, "doc_id") if is_small else documents
        return TermCounts(
            stopwords.drop(
                texts.select("doc_id", inline(term_frequencies(col("text"))))
            ),
            n_rows,
            n_rows,
        )

    key_stats = KeyDistribution.take(
        documents, ["doc_id"], row_cost=TYPICAL_TERMS_PER_TEXT, exact=True
    )
    n_tasks = estimate_task_count(
        spark,
        max(
            n_bytes / MERGED_FILE_BYTES_PER_TASK,
            key_stats.n_rows / MERGED_TEXTS_PER_TASK,
        ),
        1,
    )

    def compute_tf(texts: DataFrame) -> DataFrame:
        return (
            explode_terms(texts, stopwords)
            .groupBy("doc_id", "term")
            .agg(count("*").alias("tf"))
        )

    counts = key_stats.route(
        documents,
        ordinary=lambda texts: compute_tf(texts.repartition(n_tasks, "doc_id")),
        hot=compute_tf,
    )
    return TermCounts(counts, key_stats.n_rows, key_stats.n_keys)


def vocabulary(counts: DataFrame, n: int) -> DataFrame:
    """Return each term's document frequency ``df``, ``total_tf`` and ``idf = log10(n / df)``."""
    totals = counts.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )
    return totals.withColumn("idf", _idf(n))


@dataclass(frozen=True)
class Weighting:
    """Corpus statistics for converting term counts to TF-IDF weights, for corpus or unseen documents."""

    frequencies: Lookup
    n: int

    @classmethod
    def fit(cls, counts: DataFrame, n: int) -> Weighting:
        return cls(
            Lookup(vocabulary(counts, n).select("term", "df"), "term", load="df"), n
        )

    def apply(self, counts: DataFrame) -> DataFrame:
        """Add ``df`` and ``weight = (1 + log10 tf) * idf``, dropping out-of-vocabulary terms."""
        weight = (1 + log10("tf")) * _idf(self.n)
        return self.frequencies.join(counts, "df").select(
            *counts.columns, "df", weight.alias("weight")
        )


def _idf(n: int) -> Column:
    return log10(lit(n) / col("df"))


def fit_corpus_weighting(documents: DataFrame, stopwords: TermSet) -> Weighting:
    """Fit TF-IDF statistics on a corpus, for weighting unseen documents."""
    term_counts = count_terms(documents, stopwords)
    return Weighting.fit(term_counts.table, term_counts.n_rows)


def compute_tfidf_weights(
    documents: DataFrame,
    stopwords: TermSet,
    count_rows: bool = True,
    unique_ids: bool = False,
) -> DataFrame:
    """Return ``doc_id, term, tf, df, weight`` for a corpus.

    The corpus size used for IDF is the row count, or the distinct id count if ``count_rows`` is false.
    """
    term_counts = count_terms(documents, stopwords, unique_ids)
    counts = stage(term_counts.table)
    return Weighting.fit(
        counts, term_counts.n_rows if count_rows else term_counts.n_documents
    ).apply(counts)


def l2_norm() -> Column:
    """Return an aggregate expression for the L2 norm of a document's weights."""
    return sqrt(F.sum(col("weight") * col("weight")))


def normalize_by_length(value: Column | str, length: Column | str) -> Column:
    """Return ``value / length``, or 0 for a zero-length vector."""
    return coalesce(try_divide(value, length), lit(0.0))


def compute_document_norms(weights: DataFrame) -> DataFrame:
    """Return ``doc_id, length, n_terms`` for each document with at least one term."""
    return weights.groupBy("doc_id").agg(
        l2_norm().alias("length"), count("*").alias("n_terms")
    )


def unit_weights(
    weights: DataFrame, stored_norms: DataFrame | None = None
) -> DataFrame:
    """Add ``unit_weight``: the weight after L2-normalizing each document vector."""
    is_stored = stored_norms is not None
    norms = Lookup(
        stored_norms if is_stored else compute_document_norms(weights),
        "doc_id",
        "n_terms",
        is_stored,
    )
    return norms.join(weights, "length").select(
        *weights.columns, normalize_by_length("weight", "length").alias("unit_weight")
    )
