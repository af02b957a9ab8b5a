"""End-to-end tests for the corpus pipeline stages and the queries over a dataset directory."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import queries
from shelfwise.llm.bpe import default_tokenizer_path
from shelfwise.llm.tables import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from shelfwise.plans.workspace import stage
from tests.llm.texts import ODD_TEXTS, documents, generate_prose
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    collect_rows,
    write_parquet,
)

# Synthetic email address used as test data.
EMAIL_ADDRESS = "jo.doe@example.org"


def run_sql(statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                f"{get_dataset_path('sf0.01')}/{name}.parquet"
            ).create_view(name)
        return connection.sql(statement).fetchall()


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_prose(150, n), "en", ("a", "b", None)[n % 3]) for n in range(40)
    ]
    clean_rows += [
        (40, f"{generate_prose(150, 40)} {EMAIL_ADDRESS}", None, "a"),
        (41, generate_prose(20_000, 41), "en", "a"),
    ]
    dropped_by_dedup = [
        clean_rows[0],
        (50, clean_rows[1][1], "en", "a"),
        (51, f"{clean_rows[2][1]} more", "en", "b"),
    ]
    dropped_by_dedup += [(None, generate_prose(99, 52), "en", "b")]
    low_quality_rows = [
        (60 + n, text, "en", "a")
        for n, text in enumerate([*ODD_TEXTS, generate_prose(150, 60).upper()])
    ]
    docs_df = documents(
        spark,
        clean_rows + dropped_by_dedup + low_quality_rows,
        "verdict",
        "findings",
        "lot",
        "ids",
    )
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert name == "quality_rules" or docs_df.columns == DOCUMENT_COLUMNS
        docs_df = stage(transform(spark, docs_df, "unused"))
        outputs[name] = collect_rows(docs_df)

    assert_rows_equal(
        [row[:4] for row in outputs["quality_rules"]], clean_rows + dropped_by_dedup
    )
    assert_rows_equal([row[:4] for row in outputs["near_duplicates"]], clean_rows)
    [(doc_id, text, _, _, n_chars)] = set(outputs["pseudonyms"]) - set(
        outputs["near_duplicates"]
    )
    assert (
        doc_id == 40
        and EMAIL_ADDRESS not in text
        and len(text) == n_chars
        and len(outputs["pseudonyms"]) == len(clean_rows)
    )

    mixed_counts = Counter(outputs["source_mix"])
    assert (
        mixed_counts.keys() <= set(outputs["pseudonyms"])
        and max(mixed_counts.values()) == 2
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encoded = [
        (row[0], tokenizer.encode(row[1], add_special_tokens=False).ids)
        for row in mixed_counts.elements()
    ]
    assert_rows_equal(
        outputs["bpe_tokens"], [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], TABLE_SCHEMAS["documents"])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_nearest_embeddings_match_reference_sql(spark):
    assert_rows_equal(
        queries.nearest_embeddings(spark, get_dataset_path("sf0.01")),
        run_sql(queries.NEAREST_EMBEDDINGS_SQL),
    )


@pytest.mark.parametrize(
    ("query", "column", "truth", "fold"),
    [
        (
            queries.quality_scores,
            "predicted",
            "SELECT doc_id, quality FROM labels",
            (5, 0),
        ),
        (
            queries.document_languages,
            "lang_pred",
            "SELECT doc_id, lang FROM documents",
            (4, 2),
        ),
    ],
    ids=["quality", "language"],
)
def test_accuracy_on_held_out_documents(spark, query, column, truth, fold):
    predictions, truth = collect_rows(
        query(spark, get_dataset_path("sf0.01")).select("doc_id", "held_out", column)
    ), dict(run_sql(truth))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for doc_id, held_out, _ in predictions
    )
    assert (
        np.mean(
            [
                predicted == truth[doc_id]
                for doc_id, held_out, predicted in predictions
                if held_out and doc_id in truth
            ]
        )
        >= 0.95
    )
