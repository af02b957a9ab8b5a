"""Inverted index posting lists, formatted for loading into a search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from shelfwise.plans.ordering import add_row_numbers

BLOCK_SIZE = 1000


def build_posting_blocks(
    term_counts: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Split each term's posting list, sorted by document id, into blocks: ``term, block_no, doc_ids, tfs``.

    ``term_counts`` is scanned more than once, so it should be a materialized table.
    """
    return (
        add_row_numbers(
            term_counts.select("term", "doc_id", "tf"), ["term"], ["doc_id"]
        )
        .groupBy("term", expr(f"int((pos - 1) div {block_size})").alias("block_no"))
        .agg(sort_array(collect_list(struct("doc_id", "tf"))).alias("block"))
        .select(
            "term",
            "block_no",
            col("block.doc_id").alias("doc_ids"),
            col("block.tf").alias("tfs"),
        )
    )
