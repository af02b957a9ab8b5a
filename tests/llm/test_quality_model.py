"""Tests for the quality classifier, evaluated on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import quality_model
from tests.llm.texts import ODD_TEXTS, documents, generate_prose
from tests.support import assert_rows_equal, create_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, label int"

# Transformations that deliberately corrupt prose to produce negative examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:12] for _ in range(8)),
]


def example(n):
    text = generate_prose(30 + n % 170, n)
    return (TEXT_CORRUPTIONS[n // 4 % 3](text.split()), 0) if n % 4 == 0 else (text, 1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((n, example(n)[0]) for n in range(500)),
        (1, example(1)[0]),
        (-1, None),
        (None, "x"),
    ]
    docs_df = documents(spark, rows, "label")
    labels = [
        *((n, example(n)[1]) for n in range(500)),
        (-1, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (9999, 1),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_model, "ENTRIES_PER_SHARD", 50_000)
        return quality_model.fit(
            docs_df, create_df(spark, labels, LABELS_SCHEMA), max_examples=400
        )


def test_accuracy_on_held_out_texts(spark, model):
    scores = collect_rows(
        model.score(documents(spark, [(n, example(n)[0]) for n in range(1000, 1200)]))
    )
    assert np.mean([(score >= 0.3) == example(n)[1] for n, score in scores]) >= 0.97


def test_scores_every_edge_case_row(spark, model):
    rows = [*enumerate(ODD_TEXTS), (None, generate_prose(200_000, 1)), (3, "one")]
    scores = collect_rows(model.score(documents(spark, rows, "score", "features")))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in rows] and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[0][1] == scores[1][1] == scores[2][1] and scores[3] == scores[-1]
    assert collect_rows(model.score(documents(spark, []))) == []


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*ODD_TEXTS, "one one", "one", generate_prose(40, 1)]
    batch_features = quality_model.extract_features(pa.array(texts)).to_pylist()
    assert batch_features == [
        quality_model.extract_features(pa.array([text], pa.string()))[0].as_py()
        for text in texts
    ]


def test_dual_coordinate_descent_finds_max_margin():
    points = np.array([[2.0, 0], [3, 1], [0, 1], [-1, 3]])
    weights = quality_model.fit_linear_svm(
        [(np.arange(2), x) for x in points],
        np.array([1, 1, -1, -1]),
        2,
        cost=100,
        seed=0,
    )
    assert weights == pytest.approx([2 / 3, -1], abs=0.05)


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = quality_model.fit(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        untrained_model.score(documents(spark, [(1, "some words")])), [(1, 0.5)]
    )
