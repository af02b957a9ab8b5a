"""Tests for the recommender jobs, from input files to reports."""

from __future__ import annotations

import pytest
from shelfwise.operators import evaluation
from shelfwise.operators.factor_model import AlsParams
from shelfwise.queries.evaluation import saved_recs_pack
from shelfwise.queries.preparation import user_item_sets
from tests.linear_algebra import make_synthetic_ratings
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
    stage_metrics,
    write_lines,
)

TRAIN, TEST = make_synthetic_ratings()
PARAMS = AlsParams(rank=3, iterations=3, penalty=0.05)


def write_split_csv(path, rows):
    csv_literals = {"None": "", "nan": "NaN", "inf": "Inf"}
    lines = [
        f"{user},{item},{csv_literals.get(str(rating), rating)}"
        for user, item, rating in rows
    ]
    return write_lines(path, ["userId,itemId,rating", *lines])


@pytest.fixture
def files(tmp_path):
    return write_split_csv(tmp_path / "train.csv", TRAIN), write_split_csv(
        tmp_path / "test.csv", TEST
    )


def test_user_semi_join_runs_before_collect_list(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("shelfwise.queries.evaluation.write_table", lambda df, path: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for query in (user_item_sets, saved_recs_pack):
            above_agg, _, below_agg = get_physical_plan(
                query(spark, odd_dir)
            ).rpartition("collect_list")
            assert "LeftSemi" in below_agg and "LeftSemi" not in above_agg


def test_long_lists_are_evaluated_without_shuffling_every_entry(spark):
    """User 0 has seen all but the last of 500 recommended items and converts on the last one."""
    recs = spark.range(100 * 500).selectExpr(
        "id div 500 AS user_id", "int(id % 500 + 1) AS list_pos"
    )
    recs = recs.selectExpr("*", "bigint(list_pos) AS item_id")
    train = create_df(
        spark,
        [(0, item, 5.0) for item in range(1, 500)] + [(1, 1, None)],
        "ratings_train",
    )
    test = create_df(
        spark,
        [(0, 500, 5.0), (1, 3, 5.0), *[(user, 3, 5.0) for user in range(2, 100)]],
        "ratings_test",
    )
    with stage_metrics(spark) as stages:
        assert_rows_equal(
            evaluation.conversion_rates(recs, train, test, 2, 500),
            [(1, 1, 100, 0.01), (2, 2, 100, 0.02)],
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100 * 500 / 5
