"""Queries that apply the corpus operators to a dataset directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, regexp_extract, sha2, size

from shelfwise.llm import (
    language_id,
    licenses,
    pseudonyms,
    quality_model,
    quality_rules,
    vector_search,
    warc,
)
from shelfwise.llm.bpe import BytePairCodec
from shelfwise.llm.capture_index import build_capture_index
from shelfwise.llm.mixing import Mixture
from shelfwise.llm.near_duplicates import find_duplicate_groups
from shelfwise.llm.tables import TRAINING_MIX, get_pseudonym_key, read_corpus_table
from shelfwise.plans.workspace import new_scratch_path

MIN_GOOD_SCORE = 0.3
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return find_duplicate_groups(_read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with personal data and credentials replaced by pseudonyms."""
    pseudonymized = pseudonyms.pseudonymize(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("findings").cast("bigint").alias("n_replaced"),
        "findings",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score. A fifth of the labels are held out for model evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold(5) == 0
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .where(~held_out)
        .withColumnRenamed("quality", "label")
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    scores = quality_model.fit(docs, labels).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_rules.evaluate_quality(_read_documents(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's entry in the merged capture index."""

    def extract_page_id(record_id_col: str) -> Column:
        return regexp_extract(
            record_id_col, warc.RECORD_ID_TEMPLATE.format("(.*)"), 1
        ).try_cast("bigint")

    path = archive_path or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    index = build_capture_index(
        warc.read_archives(spark, path, with_payloads=False).drop("payload")
    )
    return index.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "url_key",
        "position",
        "capture_no",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth vector, excluding the vector itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return vector_search.nearest(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, N_NEIGHBOURS
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % {QUERY_SAMPLE_INTERVAL} = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= {N_NEIGHBOURS}
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return Mixture(_read_documents(spark, data_dir), TRAINING_MIX).documents()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language. A quarter of the documents are held out for model evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold(4) == 2
    predictions = language_id.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = BytePairCodec(spark, tokenizer_path).encode(
        _read_documents(spark, data_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
