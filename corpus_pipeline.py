"""Pipeline that converts raw documents into token ids for a training mix.

The stages run in order: quality filtering, near-duplicate removal, PII pseudonymization, weighted source
mixing and tokenization. Each stage is materialized as Parquet and read back by the next, so losing an
executor does not recompute earlier stages. Every stage except the last outputs the ``documents`` schema.

Extra input columns are dropped, and empty input produces empty output. Texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfwise.llm import near_duplicates, pseudonyms, quality_rules
from shelfwise.llm.bpe import BytePairCodec
from shelfwise.llm.mixing import Mixture
from shelfwise.llm.tables import (
    DOCUMENT_COLUMNS,
    TRAINING_MIX,
    get_pseudonym_key,
    read_corpus_table,
)
from shelfwise.plans.workspace import ScratchScope, stage
from shelfwise.session import build_session
from shelfwise.sources import writers


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality rules. Null and empty texts are dropped; other nulls and duplicate rows are kept."""
    return quality_rules.filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the lowest id.

    Texts with no words are kept, and rows with a null id are dropped.
    """
    return near_duplicates.deduplicate_documents(docs.select(*DOCUMENT_COLUMNS))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in each text with pseudonyms, preserving row count, text length and nulls."""
    return pseudonyms.pseudonymize(
        docs.select(*DOCUMENT_COLUMNS), get_pseudonym_key(spark)
    ).drop("findings")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each distinct document zero, one or two times with its original id.

    Texts with no words are dropped. Null sources and ids are treated as ordinary values.
    """
    return Mixture(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for every row, including duplicates. Null and empty texts have no tokens."""
    return (
        BytePairCodec(spark)
        .encode(docs)
        .select("doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids")
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymize),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a dataset directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchScope() as scratch:
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
            scratch.sweep(docs)
        return scratch.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a dataset folder into the token ids of a mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_path", help="a new folder for the result as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    writers.require_empty_dir(spark, args.output_path)
    writers.write_table(run(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
