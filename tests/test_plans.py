"""Tests for the correctness and skew handling of checkpoints, joins and ordering."""

from __future__ import annotations

import itertools
import random
import threading
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from shelfwise.plans import workspace
from shelfwise.plans.lookup import (
    Lookup,
    IterativeJoin,
    get_broadcast_threshold,
    build_key_count_lookup,
    estimate_row_bytes,
)
from shelfwise.plans.ordering import (
    add_row_numbers,
    add_row_numbers_by_range,
    get_top_k_per_group,
)
from shelfwise.plans.parallel import run_concurrently
from shelfwise.plans.skew import KeyDistribution, salted_join
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    list_scratch_folders,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    return [("hot", 1)] * 400 + [
        (f"k{rng.randrange(150)}", rng.randrange(20)) for _ in range(800)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return workspace.materialize(
        create_df(spark, skewed_rows, "key string, value int").repartition(16)
    )


def max_partition_fraction(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(
            workspace.materialize(df).select(spark_partition_id())
        )
    )
    return max(sizes.values()) / sizes.total()


def test_intermediates_are_written_to_the_configured_checkpoint_dir(spark, tmp_path):
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}),
    ):
        assert workspace.materialize(spark.range(3)).count() == 3
        assert workspace.stage(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*")) and list(
        tmp_path.glob("*/stage-*/part-*")
    )


@pytest.mark.parametrize("store", [workspace.materialize, workspace.stage])
def test_scratch_scope_bounds_folder_count_and_deletes_only_its_own(spark, store):
    initial_df = store(spark.range(3))
    initial_folders = list_scratch_folders(spark)
    with workspace.ScratchScope():
        with workspace.ScratchScope() as scratch:
            df = initial_df
            for _ in range(12):
                [df] = run_concurrently(spark, store, [df.selectExpr("id + 1 AS id")])
                scratch.sweep(df)
                assert len(list_scratch_folders(spark) - initial_folders) == 1
            scratch.keep(df)
            store(df)
        assert_rows_equal(df, [(12,), (13,), (14,)])
        assert len(list_scratch_folders(spark) - initial_folders) == 1
    assert list_scratch_folders(spark) <= initial_folders and initial_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_a_checkpoint_dir_raises(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)


def test_metrics_are_recomputed_when_the_observation_times_out(spark):
    unblock_event = threading.Event()
    with (
        mock.patch.object(workspace, "OBSERVATION_WAIT_SECONDS", 0.01),
        mock.patch.object(Observation, "get", property(lambda _: unblock_event.wait())),
    ):
        filtered_df, metrics = workspace.materialize_with_metrics(
            spark.range(10), keep=col("id") < 3, total=F.sum("id")
        )
    unblock_event.set()
    assert (filtered_df.count(), metrics) == (3, {"total": 45})


@pytest.mark.parametrize(
    ("setting", "budget"),
    [("-1", 0), ("300", 300), ("10485760b", 10 << 20), ("2MB", 2 << 20)],
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, setting, budget):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == budget


def test_row_size_estimate_includes_nested_fields(spark):
    schema = "a string, b array<struct<s string, v array<double>>>"
    df = create_df(
        spark, [(None, None), ("abc", [{"s": "x" * 100, "v": [1.0, 2.0]}])], schema
    )
    assert collect_rows(df.select(estimate_row_bytes(df.schema))) == [
        (24,),
        (24 + 3 + 8 + 108 + 24,),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("load", ["n", None])
def test_every_lookup_strategy_matches_a_plain_join(skewed, either_plan, how, load):
    table = skewed.groupBy("key").agg(count("*").alias("n")).where("n != 5")
    lookup = Lookup(table, "key", load)
    assert lookup.fits_broadcast == (either_plan == "roomy")
    assert_rows_equal(
        lookup.join(skewed, "n", how=how), collect_rows(skewed.join(table, "key", how))
    )


def test_partial_broadcast_of_a_large_lookup_stays_within_the_threshold(spark):
    table = create_df(
        spark, [(f"k{n}", 10_000 // n) for n in range(1, 2000)], "key string, n bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4000"}):
        broadcast_df = Lookup(table, "key", "n")._busiest()
    assert (
        0
        < broadcast_df.select(F.sum(estimate_row_bytes(broadcast_df.schema))).first()[0]
        <= 4000
    )


def test_key_distribution_detects_only_the_hot_key(skewed, cramped):
    distribution = KeyDistribution.take(skewed, ["key"])
    assert distribution.n_rows == 1200
    assert [key for key, _ in collect_rows(distribution.hot)] == ["hot"]


def test_sampled_key_distribution_detects_the_hot_key_of_a_large_table(spark):
    distribution = KeyDistribution.take(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key"), ["key"]
    )
    assert distribution.n_rows == pytest.approx(300_000, rel=0.1)
    assert [key for key, _ in collect_rows(distribution.hot)] == [-1]


def test_joins_spread_a_hot_key_across_partitions(spark, skewed, cramped):
    with settings(spark, NO_COALESCE_CONF):
        key_counts = build_key_count_lookup(skewed, "key")
        assert max_partition_fraction(skewed.join(key_counts.table, "key")) > 1 / 3
        assert (
            max_partition_fraction(salted_join(skewed, key_counts.table, ["key"]))
            < 1 / 4
        )
        assert max_partition_fraction(key_counts.join(skewed, "_size")) < 1 / 4


@pytest.mark.parametrize("condition", ["true", "key != 'hot'"])
def test_iterative_join_shuffles_only_the_lookup(skewed, cramped, condition):
    df = skewed.where(condition)
    key_counts = build_key_count_lookup(df, "key")
    with IterativeJoin(df) as iterative_join:
        joined = iterative_join.attach(key_counts, "_size")
        above_cache, cache_scan, _ = get_physical_plan(joined).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in above_cache
        assert max_partition_fraction(joined) < 1 / 3
        assert_rows_equal(joined, collect_rows(df.join(key_counts.table, "key")))


def test_row_numbering_spreads_a_hot_key_across_partitions(spark, skewed, cramped):
    with settings(spark, NO_COALESCE_CONF):
        assert (
            max_partition_fraction(add_row_numbers(skewed, ["key"], ["value"])) < 1 / 5
        )


def test_row_numbers_match_a_local_sort(skewed, skewed_rows, either_plan):
    expected = []
    for _, group in itertools.groupby(
        sorted(skewed_rows, reverse=True), key=lambda row: row[0]
    ):
        group_rows = list(group)
        expected += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, 1)
        ]
    assert_rows_equal(add_row_numbers(skewed, ["key"], [desc("value")]), expected)


def test_running_totals_carry_across_range_partitions(spark):
    rows = [(value, value % 7 + 1) for value in range(300)]
    totals = list(itertools.accumulate(weight for _, weight in rows))
    with settings(spark, NO_COALESCE_CONF):
        numbered = add_row_numbers_by_range(
            create_df(spark, rows[::-1], "value int, n bigint"),
            [],
            ["value"],
            weight="n",
        )
    assert_rows_equal(
        numbered, [(*row, total, totals[-1]) for row, total in zip(rows, totals)]
    )


def test_top_k_per_group_applies_a_partial_limit_before_the_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(
            get_top_k_per_group(skewed, ["key"], ["value"], 3)
        ).partition("Exchange")[2]
    )


def test_top_k_is_unchanged_above_the_window_group_limit_threshold(
    spark, skewed, cramped
):
    expected = collect_rows(get_top_k_per_group(skewed, ["key"], ["value"], 3))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_rows_equal(get_top_k_per_group(skewed, ["key"], ["value"], 3), expected)
