"""Parallelism helpers: task counts from data sizes, block partitioning and concurrent Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.plans.workspace import materialize_chain, get_checkpoint_dir

T = TypeVar("T")
R = TypeVar("R")

# The smallest fraction of a full task's workload that justifies launching a task.
MIN_TASK_FRACTION = 0.002


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return a task count that respects ``work_per_task`` and uses all cores if there is enough work.

    Intended for steps that cost far more than their input size suggests, which adaptive query
    execution (AQE) would coalesce into too few tasks.
    """
    max_useful_tasks = math.ceil(total_work / (work_per_task * MIN_TASK_FRACTION))
    return max(
        1,
        math.ceil(total_work / work_per_task),
        min(spark.sparkContext.defaultParallelism, max_useful_tasks),
    )


def get_input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, without scanning them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        leaf.relation().sizeInBytes()
        for leaf in relations
        if "HadoopFs" in leaf.relation().getClass().getName()
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[T], R],
    inputs: Iterable[T],
    max_workers: int = 4,
) -> list[R]:
    """Call ``func`` on each input, submitting Spark jobs from up to ``max_workers`` threads at once."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), value
            )
            for value in inputs
        ]
        return [future.result() for future in futures]


def group_by_block(df: DataFrame, block_col: str, n_blocks: int) -> GroupedData:
    """Group rows by block id, distributing the blocks evenly across partitions."""
    return _repartition_by_block(df, block_col, n_blocks).groupBy(block_col)


def materialize_by_block(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    """Materialize ``df`` partitioned as in ``group_by_block``, so grouping by block needs no further shuffle."""
    return materialize_chain(
        _repartition_by_block(df, block_col, n_blocks).sortWithinPartitions(block_col)
    )


def _repartition_by_block(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    spark = df.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    # Use at least two partitions: Spark would reshuffle a single partition of unknown size.
    return df.repartitionById(max(2, min(n_blocks, max_partitions)), block_col)


def cogroup_by_block(
    left: DataFrame, right: DataFrame, block_col: str, n_blocks: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by block id."""
    # toDF assigns new expression ids, avoiding ambiguous columns when both sides derive from one DataFrame.
    left_grouped, right_grouped = (
        group_by_block(df.toDF(*df.columns), block_col, n_blocks)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def apply_to_nonempty_blocks(
    blocks: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each cogrouped block whose left side is non-empty."""
    empty_table = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).empty_table()
    return blocks.applyInArrow(
        lambda left, right: func(left, right) if left.num_rows else empty_table, schema
    )
