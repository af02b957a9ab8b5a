"""Materialization of intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import gc
import queue
import re
import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfwise.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
ONE_MACHINE = re.compile(r"local(\[.*\])?")
OBSERVATION_WAIT_SECONDS = 30

Materializer = Callable[[DataFrame], DataFrame]

_local_default: str | None = None
_planning_lock = threading.Lock()
_current_scratch: ContextVar[ScratchScope | None] = ContextVar("scratch", default=None)


def set_default_checkpoint_dir(path: str | None) -> None:
    """Name the folder for sessions on one machine that have no ``spark.checkpoint.dir``."""
    global _local_default
    _local_default = path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name one, since its executors cannot see each other's disks. A session on one
    machine may leave it to ``set_local_default``, or else to its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir and _is_child_path(spark, current_dir, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not ONE_MACHINE.fullmatch(sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            _local_default or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
        # Spark has just created an application-specific subdirectory, so it is safe to delete on exit.
        Folder(spark, sc.getCheckpointDir()).remove_at_exit()
    return sc.getCheckpointDir()


def _is_child_path(spark: SparkSession, child: str, parent: str) -> bool:
    actual_parent = child.rpartition("/")[0]
    return actual_parent in (parent, f"file:{parent}") or actual_parent == str(
        Folder(spark, parent)
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class ScratchScope:
    """Context manager that deletes the data written by ``materialize`` and ``stage`` within its scope.

    Streaming jobs wrap each micro-batch in a scope and loops call ``sweep`` after each iteration, so
    intermediate data does not accumulate. DataFrames needed after the scope must be passed to ``keep``.
    """

    def __init__(self) -> None:
        self._made: list[Folder] = []
        self._kept: set[str] = set()

    def __enter__(self) -> ScratchScope:
        self._outer = _current_scratch.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _current_scratch.reset(self._outer)
        self.sweep()
        for folder in self._made:
            _track_folder(folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Retain the data that ``rows`` depends on, passing ownership to the enclosing scope or the application."""
        self._kept |= _get_input_folders(rows)
        return rows

    def sweep(self, *live_dfs: DataFrame) -> None:
        """Delete the data written so far, except what was passed to ``keep`` or ``live_dfs`` depend on."""
        retained_names = self._kept.union(*map(_get_input_folders, live_dfs))
        for folder in [
            folder for folder in self._made if folder.name not in retained_names
        ]:
            folder.remove()
            self._made.remove(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes the shuffle files of finished stages promptly."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _track_folder(folder: Folder) -> None:
    if scratch := _current_scratch.get():
        scratch._made.append(folder)


def _get_input_folders(rows: DataFrame) -> set[str]:
    """Return the names of the Parquet and checkpoint directories read by the plan's leaf nodes."""
    names = {file.split("/")[-2] for file in rows.inputFiles()}
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and (file := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            names.add(file.get().rpartition("/")[2])
    return names


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, truncating the lineage."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    materialized = rows.checkpoint()
    if _current_scratch.get():
        for name in _get_input_folders(materialized):
            _track_folder(Folder(spark, f"{checkpoint_dir}/{name}"))
    return materialized


def plan_without_aqe(rows: DataFrame) -> DataFrame:
    """Build the physical plan of ``rows`` with adaptive query execution disabled, then restore the setting.

    Intended for long chains of shuffles with fixed partitioning, where replanning after each shuffle
    would change nothing and cost more than a small stage.
    """
    conf = rows.sparkSession.conf
    rows._jdf.queryExecution().sparkPlan()
    with _planning_lock:
        previous_setting = conf.get(ADAPTIVE_SETTING)
        conf.set(ADAPTIVE_SETTING, "false")
        try:
            rows._jdf.queryExecution().executedPlan()
        finally:
            conf.set(ADAPTIVE_SETTING, previous_setting)
    return rows


def materialize_chain(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` via ``plan_without_aqe``, preserving partitioning, and delete upstream shuffle files."""
    materialized = materialize(plan_without_aqe(rows))
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet to a new directory that is deleted by application exit.

    Use it for large tables that benefit from column pruning, and once per iteration of a loop with a
    self-join: a checkpoint inherits Spark's size estimate, whose digit count would multiply with every
    iteration until planning stalls. Pass ``reader`` to read the result in another session.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    folder = Folder(spark, path)
    folder.remove_at_exit()
    _track_folder(folder)
    return spark.read.schema(rows.schema).parquet(path)


def compute_metrics(rows: DataFrame, /, **measures: Column) -> dict[str, Any]:
    """Compute the named aggregates over all rows and return them as a dict."""
    return rows.agg(*_alias_metrics(measures)).first().asDict()


def materialize_with_metrics(
    rows: DataFrame,
    /,
    store: Materializer = materialize,
    keep: Column | None = None,
    **measures: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass.

    With ``keep``, the metrics cover all rows but only rows matching the condition are materialized.
    """
    observation = Observation()
    observed = rows.observe(observation, *_alias_metrics(measures))
    materialized = store(observed if keep is None else observed.where(keep))

    # Observed metrics are delivered as listener events, which an overloaded application may drop.
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return materialized, metrics_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except queue.Empty:
        return materialized, compute_metrics(
            materialized if keep is None else rows, **measures
        )


def materialize_with_count(
    rows: DataFrame, store: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, store, n=count("*"))
    return materialized, metrics["n"]


def _alias_metrics(measures: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in measures.items()]
