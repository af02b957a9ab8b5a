"""Schemas, reader and preprocessing settings for the corpus tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.mixing import MixConfig

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

# Spark redacts configs with "secret" in their name from its logs. The default key is public and offers no protection.
PSEUDONYM_CONF_KEY = "spark.shelfwise.pseudonymSecret"
PUBLIC_PSEUDONYM_KEY = "for trials only"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_CONF_KEY, PUBLIC_PSEUDONYM_KEY)
