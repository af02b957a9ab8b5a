"""Tests that results stay correct when shuffle output and cached blocks are lost between the steps of a job."""

from __future__ import annotations

import threading

import pytest

from shelfwise.operators import als
from shelfwise.operators.factor_model import AlsParams
from shelfwise.queries import preparation, search
from tests.linear_algebra import (
    assert_vectors_close,
    solve_least_squares,
    filter_finite_ratings,
    make_synthetic_ratings,
    collect_vectors,
)
from tests.support import assert_matches_sql, create_df


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does for a lost executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def losses(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        if threading.current_thread() is threading.main_thread():
            simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (preparation.encode_ratings, preparation.ENCODE_RATINGS_SQL),
        (search.posting_lists, search.POSTING_LISTS_SQL),
    ],
    ids=["encoding", "postings"],
)
def test_row_numbering_is_stable_after_executor_loss(
    spark, cramped, losses, odd_dir, query, statement
):
    result_df = query(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, odd_dir, statement)


def test_user_and_item_factors_are_consistent_after_executor_loss(spark, losses):
    train, _ = make_synthetic_ratings()
    model = als.train(
        create_df(spark, train, "ratings_train"),
        AlsParams(rank=3, iterations=2, penalty=0.1),
    )
    item_factors = collect_vectors(model.items.table)
    simulate_executor_loss(spark)
    assert_vectors_close(
        collect_vectors(model.users.table),
        solve_least_squares(filter_finite_ratings(train), item_factors, 0.1),
    )
