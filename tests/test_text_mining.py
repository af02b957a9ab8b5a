"""Tests for product similarity, topic clustering, star rating prediction and the hybrid recommender."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from shelfwise.operators import hybrid, tfidf
from shelfwise.operators.factor_model import AlsParams
from shelfwise.operators.stars import StarsModel
from shelfwise.operators.terms import TermSet
from shelfwise.operators.topics import cluster_documents
from tests.support import create_df, collect_rows

NO_STOPWORDS = TermSet.of([])
UNIT_WEIGHTS_TEMPLATE = "WITH {} SELECT doc_id, term, unit_weight FROM weights"


def to_dense_matrix(entries):
    """Return a document-to-row index and a dense document-term matrix from (document, term, weight) entries."""
    doc_index, term_index = (
        {key: n for n, key in enumerate({entry[axis] for entry in entries})}
        for axis in (0, 1)
    )
    matrix = np.zeros((len(doc_index), len(term_index)))
    for doc_id, term, weight in entries:
        matrix[doc_index[doc_id], term_index[term]] = weight
    return doc_index, matrix


def compute_weights(spark, texts):
    weights_df = tfidf.compute_tfidf_weights(
        create_df(spark, enumerate(texts), "documents"), NO_STOPWORDS
    )
    return weights_df, collect_rows(
        tfidf.unit_weights(weights_df).select("doc_id", "term", "unit_weight")
    )


def make_topic_texts(n):
    """Generate a corpus where a third of the texts are duplicates and one contains only the term common to all."""
    rng = random.Random(6)
    topic_texts = [
        " ".join(f"t{i % 6}w{rng.randrange(25)}" for _ in range(rng.randint(1, 14)))
        for i in range(n)
    ]
    return [
        f"always {text}" for text in [*topic_texts, *["stock phrase"] * (n // 2), ""]
    ]


def create_reviews_df(spark, rows):
    review_rows = [
        (*ids, None, None, text, stars, None, None, datetime(2022, 1, 1))
        for *ids, text, stars in rows
    ]
    return create_df(spark, review_rows, "reviews")


def assert_neighbour_recall(neighbours, entries, min_recall):
    doc_index, matrix = to_dense_matrix(entries)
    cosines = matrix @ matrix.T - 2 * np.eye(len(matrix))
    top_scores = np.sort(cosines, axis=1)[:, -10:]
    assert len({row[:2] for row in neighbours}) == len(neighbours)
    assert max(Counter(row[0] for row in neighbours).values()) <= 10
    assert all(
        score >= 0.2 and score == pytest.approx(cosines[doc_index[a], doc_index[b]])
        for a, b, score in neighbours
    )
    assert (
        sum(score >= top_scores[doc_index[a], 0] - 1e-9 for a, _, score in neighbours)
        >= min_recall * (top_scores >= 0.2).sum()
    )


def assert_valid_clusters(assignments, entries, n_clusters):
    doc_index, matrix = to_dense_matrix(entries)
    assert sorted(row[0] for row in assignments) == sorted(doc_index)
    matrix = matrix[[doc_index[row[0]] for row in assignments]]
    labels = np.unique_inverse([row[1] for row in assignments]).inverse_indices
    assert labels.max() + 1 == n_clusters
    distances = np.stack(
        [
            ((matrix - matrix[labels == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(n_clusters)
        ],
        1,
    )
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert np.allclose([row[2] for row in assignments], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    vectors = [row.round(9).tobytes() for row in matrix]
    assert len(set(zip(vectors, labels))) == len(set(vectors))


def test_clustering_with_many_duplicate_documents(spark, cramped):
    weights_df, entries = compute_weights(spark, make_topic_texts(40))
    assert_valid_clusters(collect_rows(cluster_documents(weights_df, k=7)), entries, 7)


def test_clustering_with_fewer_distinct_documents_than_clusters(spark):
    weights_df, entries = compute_weights(
        spark, ["a b", "a a b b", "c", "c", "d", None]
    )
    assert_valid_clusters(collect_rows(cluster_documents(weights_df, k=5)), entries, 3)


@pytest.mark.parametrize(
    ("examples", "prediction"),
    [
        ([("fine", None), ("fine", 9.0)], None),
        ([("fine", 4.0), ("poor", 4.0)], 4.0),
        ([("", 2.0), (None, 4.0)], 3.0),
    ],
)
def test_stars_model_handles_degenerate_training_data(spark, examples, prediction):
    model = StarsModel.fit(
        create_reviews_df(spark, [("u", "p", *example) for example in examples]),
        NO_STOPWORDS,
    )
    [(actual,)] = collect_rows(
        model.predict(create_reviews_df(spark, [(None, None, "fine", 1.0)])).select(
            "prediction"
        )
    )
    assert actual == pytest.approx(prediction)


def test_hybrid_recommender_links_products_by_text_without_shared_users(spark):
    """Each user has one product and each product one reviewer, so ratings alone provide no collaborative signal."""
    category_texts = {"drum": "snare stick beat", "lamp": "bulb shade glow"}
    rows = [
        (f"{category}-fan{n}", f"{category}{n}", text, 5.0)
        for category, text in category_texts.items()
        for n in range(4)
    ]
    ratings_df = create_df(
        spark,
        [("rater", "lamp0", 5.0)],
        "user_id string, item_id string, rating double",
    )
    params = AlsParams(rank=2, iterations=6, penalty=0.05, confidence=10.0)
    recs = collect_rows(
        hybrid.recommend_with_text(
            ratings_df, create_reviews_df(spark, rows), NO_STOPWORDS, k=3, params=params
        )
    )

    item_by_user = {user: item for user, item, _, _ in rows} | {"rater": "lamp0"}
    same_category_pairs = {
        (user, other)
        for user, item in item_by_user.items()
        for other in item_by_user.values()
        if other[:4] == item[:4]
    }
    assert {(user, item) for user, _, item, _ in recs} == same_category_pairs - set(
        item_by_user.items()
    )
