"""A persisted search index with resumable staged builds, querying, and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shelfwise.operators import tfidf
from shelfwise.operators.search import query_length
from shelfwise.operators.terms import TermSet
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize_with_count,
    compute_metrics,
)
from shelfwise.sources.versioned import VersionedTable

REVISION_TYPE = "struct<received_at: timestamp_ntz, line_id: bigint>"
COUNTS_SCHEMA = "doc_id string, term string, tf bigint"
WEIGHTS_SCHEMA = f"{COUNTS_SCHEMA}, df bigint, weight double"


class SavedIndex:
    """A TF-IDF index of documents with string ids, stored as one directory per stage under ``path``.

    The initial build writes version 0 of every stage, ending with ``unit_weights``. A merge writes
    a new version of ``documents`` and ``counts`` containing only the updated documents, followed by
    the term ``frequencies`` and document ``lengths``, from which weights are derived at read time.
    Readers see only versions whose last stage exists, so partial output from an interrupted job is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{path}/{name}", schema)

        self.stopwords = open_table("stopwords", "term string")
        self.documents = open_table(
            "documents", f"doc_id string, n_rows bigint, revision {REVISION_TYPE}"
        )
        self.counts = open_table("counts", COUNTS_SCHEMA)
        self.frequencies = open_table("frequencies", "term string, df bigint")
        self.weights = open_table("weights", WEIGHTS_SCHEMA)
        self.lengths = open_table(
            "lengths", "doc_id string, length double, n_terms bigint"
        )
        self.unit_weights = open_table(
            "unit_weights", f"{WEIGHTS_SCHEMA}, unit_weight double"
        )

    def exists(self) -> bool:
        return self.unit_weights.has(0)

    def read(self, terms: TermSet | None = None) -> DataFrame:
        """Return the current ``doc_id, term, tf, df, weight, unit_weight`` rows, optionally filtered to ``terms``."""
        versions = self._versions()
        filter_terms = terms.keep if terms else lambda df: df
        if versions == [0]:
            return filter_terms(self.unit_weights.read(0))
        weights = self._weighting(versions).apply(
            filter_terms(self._newest(self.counts, versions))
        )
        return tfidf.unit_weights(weights, self.lengths.read(versions[-1]))

    def build(self, documents: DataFrame, stopwords: TermSet) -> None:
        """Write version 0 of the index, skipping stages that are already complete.

        The stop words are persisted too, so that later merges use the same list.
        """
        self.stopwords.write(0, stopwords.to_table(documents.sparkSession))
        if not self.documents.has(0):
            row_counts = documents.groupBy("doc_id").agg(count("*").alias("n_rows"))
            self.documents.write(
                0, row_counts.withColumn("revision", lit(None).cast(REVISION_TYPE))
            )
        if not self.counts.has(0):
            self.counts.write(0, tfidf.count_terms(documents, stopwords).table)
        term_counts = self.counts.read(0)
        self.frequencies.write(
            0, term_counts.groupBy("term").agg(count("*").alias("df"))
        )
        if not self.weights.has(0):
            self.weights.write(0, self._weighting([0]).apply(term_counts))
        self.lengths.write(0, tfidf.compute_document_norms(self.weights.read(0)))
        if not self.exists():
            # Sort by term so that a search can skip data pages containing none of its terms.
            normalized = tfidf.unit_weights(self.weights.read(0), self.lengths.read(0))
            self.unit_weights.write(0, normalized.sortWithinPartitions("term"))

    def merge(self, updates: DataFrame) -> None:
        """Upsert documents from ``doc_id, text, received_at, line_id`` rows.

        The latest revision of each document is kept, taking earlier merges into account, so the
        merge is idempotent. Only the updated documents are tokenized and have their counts written.
        """
        versions = self._versions()
        revision = (
            struct("received_at", "line_id").cast(REVISION_TYPE).alias("revision")
        )
        latest = updates.groupBy("doc_id").agg(
            F.max(struct(revision, "text")).alias("edit")
        )
        existing = (
            self.documents.read_many(versions[1:])
            .groupBy("doc_id")
            .agg(F.max("revision").alias("revision"))
        )
        with ScratchScope():
            upserts, n_upserts = materialize_with_count(
                latest.join(existing, "doc_id", "left")
                .where(
                    col("revision").isNull() | (col("edit.revision") > col("revision"))
                )
                .select("doc_id", "edit.text", "edit.revision")
            )
            if not n_upserts:
                return

            # An interrupted merge may have written different updates, so its version number is not reused.
            version = self.documents.next_number()
            self.documents.write(
                version,
                upserts.select(
                    "doc_id", lit(1).cast("bigint").alias("n_rows"), "revision"
                ),
            )
            stopwords = TermSet.from_table(self.stopwords.read())
            self.counts.write(
                version, tfidf.count_terms(upserts, stopwords, unique_ids=True).table
            )

            removed = (
                build_distinct_key_lookup(upserts, "doc_id")
                .keep(self._newest(self.counts, versions))
                .selectExpr("term", "-1L")
            )
            added = self.counts.read(version).selectExpr("term", "1L")
            combined = self.frequencies.read(versions[-1]).union(removed).union(added)
            self.frequencies.write(
                version,
                combined.groupBy("term").agg(F.sum("df").alias("df")).where("df > 0"),
            )
            versions.append(version)
            weights = self._weighting(versions).apply(
                self._newest(self.counts, versions)
            )
            self.lengths.write(version, tfidf.compute_document_norms(weights))

    def scores(self, query: TermSet) -> DataFrame:
        """Return ``doc_id, score`` for every document with any term, using only the query terms' postings."""
        matches = self.read(query).select("doc_id", "unit_weight")
        all_docs = self.lengths.read().select("doc_id", lit(0.0).alias("unit_weight"))
        score = F.sum("unit_weight") / query_length(query)
        return all_docs.unionByName(matches).groupBy("doc_id").agg(score.alias("score"))

    def _versions(self) -> list[int]:
        if not self.exists():
            raise FileNotFoundError(f"no finished index at {self.unit_weights.path}")
        return self.lengths.numbers()

    def _newest(self, table: VersionedTable, versions: list[int]) -> DataFrame:
        """Return each document's rows from the latest of ``versions`` that contains the document."""
        df = table.read_many(versions)
        if len(versions) > 1:
            latest = (
                self.documents.read_many(versions[1:])
                .groupBy("doc_id")
                .agg(F.max("version").alias("newest"))
            )
            df = (
                Lookup(latest, "doc_id")
                .join(df, "newest", how="left")
                .where("version = coalesce(newest, 0)")
            )
        return df.drop("version", "newest")

    def _weighting(self, versions: list[int]) -> tfidf.Weighting:
        n_docs = (
            compute_metrics(self._newest(self.documents, versions), n=F.sum("n_rows"))[
                "n"
            ]
            or 0
        )
        return tfidf.Weighting(
            Lookup(
                self.frequencies.read(versions[-1]), "term", load="df", is_stored=True
            ),
            n_docs,
        )
