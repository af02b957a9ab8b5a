"""Tests for the storage and shuffle costs of model training and inference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from shelfwise.functions import bundles, kernels
from shelfwise.functions.vectors import random_vector, normalize_vectors
from shelfwise.operators import als, least_squares, matching
from shelfwise.operators.factor_model import (
    AlsParams,
    FactorModel,
    ModelStore,
    predict_in_blocks,
)
from shelfwise.plans.skew import HOT_KEY_SETTING
from shelfwise.sources.writers import write_split
from tests.linear_algebra import (
    assert_vectors_close,
    make_synthetic_ratings,
    collect_vectors,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
    stage_metrics,
)

TRAIN, TEST = make_synthetic_ratings()


@pytest.mark.parametrize(
    ("penalty", "confidence", "most_bytes"),
    [(1.0, None, 5600), (0.01, None, 5600), (1e-6, None, 10_600), (1.0, 4.0, 5700)],
)
def test_reports_are_compact_without_losing_accuracy(penalty, confidence, most_bytes):
    n_users = 70
    n_items = 120
    rank = 50
    rng = np.random.default_rng(0)
    solver = kernels.RidgeSolver(penalty, confidence)
    reports = []
    users = rng.random((3, n_users, rank), np.float32) / 4
    ratings = rng.integers(1, 6, (3, n_users, n_items)).astype(float)
    # Use a full block, a single-item block and a three-user block so the first item gets reports in every format.
    shapes = [(n_users, n_items), (n_users, 1), (3, n_items)]
    for block, (height, width) in enumerate(shapes):
        common = {
            "block": block,
            "n_ratings": width,
            "partners": list(range(width)),
            "copies": [1] * width,
        }
        rows = pa.Table.from_pylist(
            [{**common, "ratings": row[:width]} for row in ratings[block, :height]]
        )
        reports.append(
            solver.report_block(
                rows, kernels.to_list_array(users[block, :height]), most_listed=0
            )
        )
    assert sum(map(len, reports[0]["content"].to_pylist())) <= most_bytes * n_items

    item_vectors = kernels.to_matrix(
        solver.solve_reports(pa.concat_tables(reports), rank)["features"]
    )
    all_users = np.vstack(
        [users[block, :height] for block, (height, _) in enumerate(shapes)]
    ).astype(float)
    for item, actual in enumerate(item_vectors):
        rater_indices = [
            (block, slice(height))
            for block, (height, width) in enumerate(shapes)
            if item < width
        ]
        x = np.vstack([users[index] for index in rater_indices]).astype(float)
        y = np.concatenate([ratings[index][:, item] for index in rater_indices])
        gram, rhs = x.T @ x, x.T @ y
        if confidence:
            gram = all_users.T @ all_users + (x.T * confidence * y) @ x
            rhs = x.T @ (1 + confidence * y)
        expected = np.linalg.solve(gram + penalty * len(y) * np.eye(rank), rhs)
        assert np.linalg.norm(actual - expected) < 1e-7 * np.linalg.norm(expected)


def test_explain_ranks_reasons_without_a_window_for_typical_users(spark):
    ratings = create_df(spark, TRAIN, "ratings_train")
    model = als.train(ratings, AlsParams(3, 1, 0.1))
    explanations = model.explain(model.recommend(2, seen=ratings), ratings, 3)
    assert "Window" not in get_physical_plan(explanations)
    rows = collect_rows(
        explanations.selectExpr(
            "user_id", "pos", "-contribution", "rated_item_id", "reason_no"
        )
    )
    assert rows and sorted(rows) == sorted(rows, key=lambda row: (*row[:2], row[-1]))


def test_unique_pairs_give_the_same_model_without_a_row_level_shuffle(spark):
    n_pairs = 6000
    params = AlsParams(3, 2, 0.05, confidence=10.0)
    interactions = spark.range(0, n_pairs, 1, 2)
    interactions = interactions.selectExpr(
        "id div 30 AS user_id", "string(id % 47) AS item_id", "1 AS rating"
    )
    with stage_metrics(spark) as stages:
        model = als.train(interactions, params, unique_pairs=True)
    assert max(stage.shuffleWriteRecords() for stage in stages) < n_pairs / 10
    assert_vectors_close(
        collect_vectors(model.items.table),
        collect_vectors(als.train(interactions, params).items.table),
    )


def test_rare_items_share_shuffled_user_vectors(spark):
    n_pairs, rank = 9000, 50
    ratings = spark.range(n_pairs).selectExpr(
        "id div 30 AS user_id",
        "pmod(xxhash64(id), 450) AS item_id",
        "double(pmod(xxhash64(1, id), 5)) AS rating",
    )
    trainer = als.AlsTrainer(ratings)
    shuffle_bytes = []
    for iterations in (1, 3):
        with stage_metrics(spark) as stages:
            trainer.fit(AlsParams(rank, iterations, penalty=0.1))
        shuffle_bytes.append(sum(stage.shuffleWriteBytes() for stage in stages))
    assert (shuffle_bytes[1] - shuffle_bytes[0]) / 2 < 4 * rank * n_pairs / 5


@pytest.fixture
def many_blocks(monkeypatch):
    """Lower the thresholds so that a few hundred users trigger the large-dataset plan."""
    monkeypatch.setattr(least_squares, "BUNDLED_FROM_PAIRS", 0)
    monkeypatch.setattr(least_squares, "IDS_PER_BLOCK", 100)


def build_block_layout(ratings):
    pairs = least_squares.aggregate_duplicate_pairs(
        ratings.selectExpr("user_id", "item_id", "3D AS rating")
    )
    user_blocks = least_squares.RatingBlocks(
        pairs, "user_id", "item_id", for_reports=True
    )
    item_solver = least_squares.PartnerSolver(pairs, "item_id", user_blocks)
    initial_vectors = user_blocks.ids.withColumn("features", random_vector("id", 50, 0))
    return item_solver, user_blocks.reports(initial_vectors, item_solver.n_homes, 0.1)


def test_initial_vectors_are_not_shuffled(spark):
    n_users, rank = 5000, 50
    trainer = als.AlsTrainer(
        spark.range(n_users).selectExpr(
            "id AS user_id", "id % 3 AS item_id", "4D AS rating"
        )
    )
    with stage_metrics(spark) as stages:
        trainer.fit(AlsParams(rank, iterations=1))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 4 * rank * n_users / 10


def test_raters_of_a_rare_item_are_colocated_in_one_block(spark, many_blocks):
    item_solver, reports = build_block_layout(
        spark.range(400).selectExpr(
            "id AS user_id", "explode(array(-1, id div 5)) AS item_id"
        )
    )
    blocks_per_item = dict(
        collect_rows(
            item_solver.solve(reports, 50, 0.1).selectExpr("id", "size(feeds)")
        )
    )
    assert blocks_per_item.pop(-1) > 1
    assert blocks_per_item == dict.fromkeys(range(80), 1)


def test_heavy_raters_of_the_same_items_span_multiple_blocks(spark, many_blocks):
    heavy_user_pairs = spark.range(40 * 600).selectExpr(
        "id % 40 AS user_id", "id div 40 AS item_id"
    )
    _, reports = build_block_layout(
        heavy_user_pairs.union(spark.range(40, 400).selectExpr("id", "-1"))
    )
    assert reports.where("id = 0").count() > 1


def test_bundled_vectors_per_task_stay_near_the_target(spark, many_blocks, monkeypatch):
    n_users, n_rated, vectors_per_task = 400, 20, 250
    monkeypatch.setattr(least_squares, "REPORTED_VECTORS_PER_TASK", vectors_per_task)
    ratings = spark.range(n_users * n_rated)
    item_solver, reports = build_block_layout(
        ratings.selectExpr(
            f"id div {n_rated} AS user_id", "pmod(xxhash64(id), 2000) AS item_id"
        )
    )
    vector_counts = Counter()
    for partition, content in collect_rows(
        reports.where(f"form = {kernels.BUNDLED}").select("home", "content")
    ):
        vector_counts[partition] += len(
            bundles.deserialize_vectors([pa.py_buffer(content)])[0]
        )
    assert (
        0.9 * vectors_per_task
        < vector_counts.total() / item_solver.n_homes
        < 1.05 * vectors_per_task
    )


@pytest.mark.parametrize("is_resumed", [False, True])
def test_partitioning_users_by_rated_items_gives_the_same_model(
    spark, request, is_resumed
):
    ratings = spark.range(4000).selectExpr(
        "id div 10 AS user_id",
        "pmod(xxhash64(id), if(id % 2 = 0, 5, 500)) AS item_id",
        "id % 7 / 2 AS rating",
    )
    params = AlsParams(6, 2, 0.1)
    expected = als.train(ratings, params)
    request.getfixturevalue("many_blocks")
    trainer = als.AlsTrainer(ratings)
    actual = (
        trainer.resume(trainer.untrained(params), params.iterations)
        if is_resumed
        else trainer.fit(params)
    )
    assert_rows_equal(
        actual.vectors().drop("features"),
        collect_rows(expected.vectors().drop("features")),
    )
    assert_vectors_close(
        collect_vectors(actual.users.table), collect_vectors(expected.users.table)
    )
    assert_vectors_close(
        collect_vectors(actual.items.table), collect_vectors(expected.items.table)
    )


@pytest.mark.parametrize("width", [4, 8])
def test_vector_serialization_round_trip_is_lossless(width):
    vectors = np.frombuffer(
        np.random.default_rng(0).bytes(7000 * width), f"f{width}"
    ).reshape(1000, 7)
    actual, offsets = bundles.deserialize_vectors(
        [
            pa.py_buffer(bundles.serialize_vectors(part))
            for part in np.split(vectors, [1, 600])
        ]
    )
    assert (actual.shape, actual.tobytes(), offsets.tolist()) == (
        vectors.shape,
        vectors.tobytes(),
        [0, 1, 600],
    )


@pytest.mark.parametrize("confidence", [None, 4.0])
def test_large_dataset_plan_gives_the_same_model(spark, monkeypatch, confidence):
    hot_user_rows = [(7, n, n % 4 + 1.0) for n in range(130)]
    ratings = create_df(spark, TRAIN + hot_user_rows, "ratings_train")
    ratings = ratings.selectExpr(
        "user_id", "string(item_id) AS item_id", "abs(rating) AS rating"
    )
    params = AlsParams(6, 2, 0.1, confidence)
    expected = als.train(ratings, params)
    for name, value in {
        "BUNDLED_FROM_PAIRS": 0,
        "REPORTED_VECTORS_PER_TASK": 200,
        "IDS_PER_BLOCK": 4,
    }.items():
        monkeypatch.setattr(least_squares, name, value)
    monkeypatch.setattr(kernels, "BUNDLE_BYTES", 200)
    with settings(spark, {HOT_KEY_SETTING: "50"}):
        actual = als.train(ratings, params)
    assert_vectors_close(
        collect_vectors(actual.users.table), collect_vectors(expected.users.table)
    )
    assert_vectors_close(
        collect_vectors(actual.items.table), collect_vectors(expected.items.table)
    )


@pytest.mark.parametrize(("id_type", "most_moves"), [("bigint", 1.7), ("int", 3)])
def test_predicting_for_all_users_shuffles_user_vectors_once(
    spark, id_type, most_moves
):
    n_users, rank = 10_000, 50
    users, items = (
        spark.range(n)
        .selectExpr("id", "1 AS n_ratings")
        .withColumn("features", random_vector("id", rank, n))
        for n in (n_users, 10)
    )
    model = FactorModel.of(users, items, AlsParams(rank))
    pairs = spark.range(5, n_users + 5).selectExpr(
        f"{id_type}(nullif(id, 9)) AS user_id", "id % 11 AS item_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stage_metrics(
        spark
    ) as stages:
        actual = collect_rows(
            predict_in_blocks(pairs, {"prediction": model}, for_all_users=True)
        )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < most_moves * 4 * rank * n_users
    )
    assert Counter(actual) == Counter(collect_rows(model.predict(pairs)))


def make_rare_item_block(n_users, n_items, n_rated):
    rng = np.random.default_rng(0)
    rated_items = np.array(
        [rng.choice(n_items, n_rated, replace=False) for _ in range(n_users)]
    )
    ratings = rng.integers(1, 6, rated_items.shape).astype(float)
    matrices = {
        "partners": rated_items,
        "ratings": ratings,
        "copies": np.ones_like(rated_items),
    }
    columns = {name: kernels.to_list_array(matrix) for name, matrix in matrices.items()}
    rows = pa.table(
        {"block": [0] * n_users, "n_ratings": [n_rated] * n_users, **columns}
    )
    return rows, rng.random((n_users, 50), np.float32), rated_items, ratings


def test_multi_bundle_report_contains_each_vector_once(monkeypatch):
    monkeypatch.setattr(kernels, "BUNDLE_BYTES", 10_000)
    solver, (rows, users, rated_items, ratings) = kernels.RidgeSolver(
        0.1
    ), make_rare_item_block(400, 500, 20)
    halves = [
        (rows[part], kernels.to_list_array(users[part]))
        for part in (slice(200), slice(200, None))
    ]
    reports = pa.concat_tables(
        solver.report_block(*half, 0, is_rest=bool(n)) for n, half in enumerate(halves)
    )
    buffers = [
        content.as_buffer()
        for content in reports.filter(reports["form"].to_numpy() == kernels.BUNDLED)[
            "content"
        ]
    ]
    assert len(bundles.deserialize_vectors(buffers)[0]) == len(users)
    assert max(map(len, buffers)) <= kernels.BUNDLE_BYTES

    permuted_reports = reports.take(
        np.random.default_rng(1).permutation(reports.num_rows)
    )
    for item, actual in enumerate(
        kernels.to_matrix(solver.solve_reports(permuted_reports, 50)["features"])
    ):
        x = users[(rated_items == item).any(axis=1)].astype(float)
        y = ratings[rated_items == item]
        expected = np.linalg.solve(
            x.T @ x + solver.penalty * len(y) * np.eye(50), x.T @ y
        )
        assert np.linalg.norm(actual - expected) < 1e-7 * np.linalg.norm(expected)


def test_listed_ratings_compress_to_under_three_bytes_each():
    rows, users, rated_items, _ = make_rare_item_block(3000, 2000, 20)
    reports = kernels.RidgeSolver(0.1).report_block(
        rows, kernels.to_list_array(users), most_listed=0
    )
    is_rating_list = ~np.isin(
        reports["form"].to_numpy(), (kernels.BUNDLED, kernels.SUMMED, kernels.PACKED)
    )
    compressed = pa.compress(
        b"".join(reports["content"].filter(is_rating_list).to_pylist()), "lz4"
    )
    assert len(compressed) < 3 * rated_items.size


def make_random_model(spark, n_users, n_items, rank=50):
    users, items = (
        spark.range(n)
        .selectExpr("id", "1L AS n_ratings")
        .withColumn("features", random_vector("id", rank, n))
        for n in (n_users, n_items)
    )
    return FactorModel.of(users, items, AlsParams(rank))


def sum_shuffle_write_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_similar_items_shuffles_vectors_in_single_precision(spark):
    model = make_random_model(spark, 1, 2000)
    unit_vectors = normalize_vectors(model.items.table)
    with stage_metrics(spark) as double_precision_stages:
        expected = collect_rows(
            matching.top_k_matches(
                unit_vectors, unit_vectors, 3, skip=unit_vectors.select("id", "id")
            )
        )
    with stage_metrics(spark) as stages:
        actual = collect_rows(model.similar_items(3))
    assert sum_shuffle_write_bytes(stages) < 0.6 * sum_shuffle_write_bytes(
        double_precision_stages
    )
    assert sorted(actual) == sorted(expected)


def test_divisor_column_matches_prescaled_vectors_across_blocks(spark):
    items = make_random_model(spark, 1, 60, rank=3).items.table.withColumn(
        "divisor", expr("0.1D + id % 4 / 5")
    )
    scaled_items = items.selectExpr(
        "id", "transform(features, x -> x / divisor) AS features"
    )
    expected = collect_rows(matching.top_k_matches(scaled_items, scaled_items, 25))
    assert_rows_equal(matching.top_k_matches(items, items, 25, block_size=20), expected)


def test_approximate_recommendations_shuffle_user_vectors_twice(spark):
    n_users = 20_000
    model = make_random_model(spark, n_users, 4)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), stage_metrics(spark) as stages:
        actual = collect_rows(model.recommend_approximately(4))
    assert sum_shuffle_write_bytes(stages) < 3.5 * 4 * model.params.rank * n_users
    assert_rows_equal(actual, collect_rows(model.recommend(4)))


def test_fold_in_does_not_shuffle_known_user_ratings_when_ids_fit_a_broadcast(
    spark, tmp_path
):
    n_ratings = 30_000
    store = ModelStore(spark, str(tmp_path))
    model = store.load(store.save(make_random_model(spark, 1000, 900)))
    ratings = spark.range(n_ratings).selectExpr(
        "id % 1002 AS user_id", "id % 899 AS item_id", "4D AS rating"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    ), stage_metrics(spark) as stages:
        actual = collect_rows(model.fold_in(ratings).drop("features"))
    assert max(stage.shuffleWriteRecords() for stage in stages) < n_ratings / 10
    assert sorted(actual) == [(1000, 29), (1001, 29)]


def test_predicting_for_most_users_shuffles_user_vectors_once(spark):
    n_users = 10_000
    model = make_random_model(spark, n_users, 10)
    pairs = spark.range(1000, n_users + 5).selectExpr(
        "nullif(id, 2000) AS user_id", "id % 11 AS item_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stage_metrics(
        spark
    ) as stages:
        actual = collect_rows(model.predict(pairs))
    assert sum_shuffle_write_bytes(stages) < 1.7 * 4 * model.params.rank * n_users
    assert Counter(actual) == Counter(collect_rows(model.predict(pairs)))


def test_unclustered_ratings_need_only_one_row_level_shuffle(spark):
    n_ratings, n_users = 80_000, 10_000
    ratings = spark.range(0, n_ratings, 1, 8)
    ratings = ratings.selectExpr(
        f"id % {n_users} AS user_id", f"id div {n_users} AS item_id", "4D AS rating"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), stage_metrics(spark) as stages:
        als.AlsTrainer(ratings)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * (
        n_ratings + n_users
    )
