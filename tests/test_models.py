"""Tests for factor model training and inference."""

from __future__ import annotations

import dataclasses
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from shelfwise.functions.vectors import random_vector
from shelfwise.operators import als
from shelfwise.operators.factor_model import AlsParams, FactorModel, ModelStore
from shelfwise.plans.skew import HOT_KEY_SETTING
from tests.linear_algebra import (
    assert_top_k_lists,
    assert_vectors_close,
    solve_least_squares,
    filter_finite_ratings,
    mean_squared_error,
    make_synthetic_ratings,
    collect_vectors,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    stage_metrics,
    stopping_at,
)

TRAIN, TEST = make_synthetic_ratings()
PARAMS = AlsParams(rank=4, iterations=8, penalty=0.02)

# One user accounts for a third of all rows, most of them duplicate (user, item) pairs.
TRAIN_WITH_HOT_USER = TRAIN + [
    (7, n % 130, n % 4 + 1.0) for n in range(len(TRAIN) // 2)
]


@pytest.fixture(scope="module")
def train(spark):
    return create_df(spark, TRAIN, "ratings_train")


@pytest.fixture(scope="module")
def held_out(spark):
    return create_df(spark, TEST, "ratings_test")


@pytest.fixture(scope="module")
def model(train):
    return als.train(train, PARAMS)


@pytest.fixture(scope="module")
def users(model):
    return collect_vectors(model.users.table)


@pytest.fixture(scope="module")
def items(model):
    return collect_vectors(model.items.table)


def test_training_achieves_low_test_error_on_synthetic_ratings(users, items):
    assert mean_squared_error(TEST, users, items) < 0.1 * np.var(
        [rating for *_, rating in filter_finite_ratings(TEST)]
    )


def test_user_vectors_minimize_the_loss(model, users, items):
    assert_vectors_close(
        users, solve_least_squares(filter_finite_ratings(TRAIN), items, PARAMS.penalty)
    )
    counts = Counter(
        (side, row[index])
        for row in filter_finite_ratings(TRAIN)
        for index, side in enumerate(("user", "item"))
    )
    assert_rows_equal(
        model.vectors().drop("features"), [(*key, n) for key, n in counts.items()]
    )


@pytest.mark.parametrize("rank", [3, 25])
def test_hot_user_is_solved_correctly_when_split_into_chunks(spark, rank):
    with settings(spark, {HOT_KEY_SETTING: "50"}):
        trainer = als.AlsTrainer(create_df(spark, TRAIN_WITH_HOT_USER, "ratings_train"))
        fitted = trainer.fit(dataclasses.replace(PARAMS, rank=rank, iterations=2))
    expected = solve_least_squares(
        filter_finite_ratings(TRAIN_WITH_HOT_USER),
        collect_vectors(fitted.items.table),
        PARAMS.penalty,
    )
    assert_vectors_close(collect_vectors(fitted.users.table), expected)


def test_model_is_independent_of_the_execution_plan(train, users, items, cramped):
    fitted = als.train(train.repartition(3), PARAMS)
    assert_vectors_close(collect_vectors(fitted.users.table), users)
    assert_vectors_close(collect_vectors(fitted.items.table), items)


def test_vectors_stay_finite_with_extreme_ratings(spark, either_plan):
    ratings = create_df(
        spark, [*TRAIN[:60], *[(0, 3, 1.7e308)] * 3, (0, 4, -1.7e308)], "ratings_train"
    )
    fitted = als.train(ratings, AlsParams(rank=4, iterations=2, penalty=0.0001))
    assert np.isfinite(
        [features for *_, features in collect_rows(fitted.vectors())]
    ).all()


def test_explain_returns_the_largest_contributions(
    model, train, users, items, either_plan
):
    recs = model.recommend(2, seen=train)
    expected = []
    for user, pos, item, score in collect_rows(recs):
        user_ratings = [row for row in filter_finite_ratings(TRAIN) if row[0] == user]
        rated_items = {rated for _, rated, _ in user_ratings}
        masked_ratings = [
            (reason, rated, rating * (rated == reason))
            for reason in rated_items
            for _, rated, rating in user_ratings
        ]
        partial_vectors = solve_least_squares(masked_ratings, items, PARAMS.penalty)
        contributions = sorted(
            (float(vector @ items[item]), reason)
            for reason, vector in partial_vectors.items()
        )
        assert sum(contribution for contribution, _ in contributions) == pytest.approx(
            score, abs=1e-4
        )
        expected += [
            (user, pos, item, score, n, key, contribution)
            for n, (contribution, key) in enumerate(contributions[:-4:-1], 1)
        ]
    assert_rows_equal(model.explain(recs, train, 3), expected, 1e-6)


def test_user_vectors_minimize_the_implicit_feedback_loss(spark, either_plan):
    interactions = sorted(
        {(user, item, 1.0) for user, item, _ in TRAIN[:60]}
        | {(7, item, 0.5) for item in range(60)}
    )
    params = AlsParams(rank=3, iterations=2, penalty=0.1, confidence=5.0)
    trainer = als.AlsTrainer(create_df(spark, interactions, "ratings_train"))
    fitted = trainer.fit(params)

    item_vectors = collect_vectors(fitted.items.table)
    x = np.array(list(item_vectors.values()))
    expected = {}
    for user in {row[0] for row in interactions}:
        user_ratings = {
            item: rating for key, item, rating in interactions if key == user
        }
        strength = np.array([user_ratings.get(item, 0.0) for item in item_vectors])
        weighted = x.T * (1 + params.confidence * strength)
        regularization = params.penalty * len(user_ratings) * np.eye(3)
        expected[user] = np.linalg.solve(
            weighted @ x + regularization, weighted @ (strength > 0)
        )
    assert_vectors_close(collect_vectors(fitted.users.table), expected)


def test_predictions_are_dot_products(model, held_out, users, items, either_plan):
    expected = [
        (
            user,
            item,
            rating,
            (
                float(users[user] @ items[item])
                if user in users and item in items
                else None
            ),
        )
        for user, item, rating in TEST
    ]
    assert_rows_equal(model.predict(held_out), expected)


def test_recommendations_for_selected_users_exclude_seen_items(
    model, train, held_out, users, items
):
    selected_users = {user: users[user] for user, _, _ in TEST if user in users}
    assert_top_k_lists(
        collect_rows(model.recommend(5, held_out, seen=train)),
        selected_users,
        items,
        5,
        {row[:2] for row in TRAIN},
    )


def test_similar_items_are_ranked_by_cosine_similarity(model, items):
    unit_vectors = {
        item: vector / np.linalg.norm(vector) for item, vector in items.items()
    }
    assert_top_k_lists(
        collect_rows(model.similar_items(4)),
        unit_vectors,
        unit_vectors,
        4,
        {(item, item) for item in items},
    )


def test_popularity_prior_is_added_to_every_score(spark, model, users, items):
    interactions = create_df(
        spark,
        [(0, 1), (0, 2), (8, 1), (9, 1), (10, 1)],
        "user_id bigint, item_id bigint",
    )
    pairs = create_df(spark, [(0, 1), (0, 2), (0, 3)], "user_id bigint, item_id bigint")
    expected = [
        (0, item, float(users[0] @ items[item]) + prior)
        for item, prior in [(1, 2.0), (2, 1.0), (3, 0.0)]
    ]
    assert_rows_equal(
        model.favouring_popular(interactions, 2.0).predict(pairs), expected
    )


def test_saved_model_folds_in_new_users(spark, tmp_path, model, held_out, users, items):
    store = ModelStore(spark, str(tmp_path))
    with stopping_at("params", 0):
        store.save(model)
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(model)
    loaded = ModelStore(spark, str(tmp_path)).load()
    assert loaded.params == PARAMS
    assert_rows_equal(loaded.vectors(), collect_rows(model.vectors()))

    new_user_ratings = [
        row
        for row in filter_finite_ratings(TEST)
        if row[0] not in users and row[1] in items
    ]
    assert new_user_ratings
    assert_vectors_close(
        collect_vectors(loaded.fold_in(held_out)),
        solve_least_squares(new_user_ratings, items, PARAMS.penalty),
    )


def test_training_shuffles_less_than_one_vector_per_user_for_popular_items(
    spark, monkeypatch
):
    n_users, rank = 20_000, 8
    ratings = spark.range(10 * n_users).selectExpr(
        "id div 10 AS user_id",
        "pmod(xxhash64(id), 40) AS item_id",
        "double(pmod(xxhash64(1, id), 5)) AS rating",
    )
    trainer = als.AlsTrainer(ratings)
    shuffle_bytes = []
    for iterations in (1, 7):
        with stage_metrics(spark) as stages:
            trainer.fit(AlsParams(rank, iterations, penalty=0.1))
        shuffle_bytes.append(sum(stage.shuffleWriteBytes() for stage in stages))
    assert (shuffle_bytes[1] - shuffle_bytes[0]) / 6 < 4 * rank * n_users


@pytest.mark.parametrize("huge", [1.0, 1e7])
def test_item_vectors_minimize_the_loss_from_listed_and_summed_ratings(spark, huge):
    with settings(spark, {HOT_KEY_SETTING: "1000"}):
        trainer = als.AlsTrainer(create_df(spark, TRAIN_WITH_HOT_USER, "ratings_train"))
        initial_model = trainer.untrained(PARAMS)
        scaled_features = expr(
            f"transform(features, x -> float(if(id = 0, x * {huge}D, x)))"
        )
        initial_model = FactorModel.of(
            initial_model.users.table.withColumn("features", scaled_features),
            initial_model.items.table,
            initial_model.params,
        )
        actual = collect_vectors(trainer.resume(initial_model, 1).items.table)
    user_vectors = collect_vectors(initial_model.users.table)
    expected = {}
    for item in {row[1] for row in filter_finite_ratings(TRAIN_WITH_HOT_USER)}:
        item_ratings = [
            row for row in filter_finite_ratings(TRAIN_WITH_HOT_USER) if row[1] == item
        ]
        x = np.vstack(
            [
                [user_vectors[row[0]] for row in item_ratings],
                np.sqrt(PARAMS.penalty * len(item_ratings)) * np.eye(PARAMS.rank),
            ]
        )
        expected[item] = np.linalg.lstsq(
            x, [row[2] for row in item_ratings] + [0] * PARAMS.rank
        )[0]
    assert_vectors_close(actual, expected)


@pytest.mark.parametrize("budget", ["-1", "20k"])
def test_predict_does_not_shuffle_a_vector_per_row(spark, budget):
    rank, n_rows = 50, 40_000
    users, items = (
        spark.range(n).select(
            "id",
            lit(1).alias("n_ratings"),
            random_vector("id", rank, n).alias("features"),
        )
        for n in (200, 40)
    )
    pairs = spark.range(n_rows).selectExpr(
        "nullif(id % 202, 201) AS user_id", "pmod(xxhash64(id), 41) AS item_id"
    )
    fitted = FactorModel.of(users, items, AlsParams(rank))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": budget}
    ), stage_metrics(spark) as stages:
        actual = collect_rows(fitted.predict(pairs))
    assert Counter(actual) == Counter(collect_rows(fitted.predict(pairs)))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * n_rows
