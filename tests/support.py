"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.plans.frames import create_small_df
from shelfwise.plans.skew import HOT_KEY_SETTING
from shelfwise.plans.workspace import get_checkpoint_dir
from shelfwise.sources.filesystem import Folder
from shelfwise.sources.schemas import TABLE_SCHEMAS

# Lower the broadcast and hot-key thresholds so that small tables use the query plans meant for large ones.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "300",
    HOT_KEY_SETTING: "3",
}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
}


def get_dataset_path(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def run_ahead(request: pytest.FixtureRequest, compute: Callable) -> Iterator[Callable]:
    """Submit ``compute(**parameters)`` to a thread pool for each selected test in the module that uses this fixture.

    Scheduling overhead dominates Spark queries on tiny tables, so running them concurrently is much faster.
    Yields a function that takes a test's request and returns its result.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {
            item: pool.submit(compute, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
        yield lambda test_request: futures[test_request.node].result()
        pool.shutdown(cancel_futures=True)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a dataset table."""
    return create_small_df(spark, rows, TABLE_SCHEMAS.get(schema, schema))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@contextmanager
def stopping_at(table: str, version: int) -> Iterator[None]:
    """Inject a failure just before the given table version is committed, and assert that the enclosed job raises it."""
    original_rename = Folder.rename_to

    def rename_or_fail(source: Folder, target: Folder) -> None:
        if str(target).endswith(f"{table}/version={version}"):
            raise RuntimeError("stopped on purpose")
        original_rename(source, target)

    with mock.patch.object(Folder, "rename_to", rename_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the Spark stages that ran inside the block."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    stages = []
    yield stages
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_sc.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    stages += map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


def list_scratch_folders(spark: SparkSession) -> set[str]:
    return set(Folder(spark, get_checkpoint_dir(spark)).names())


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        ),
        path,
    )


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset directory with the given rows per table. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table)).create_view(table.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in an output directory, in filename order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floating-point values within ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the column names, types and rows match the result of running the statement in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        actual_schema = [(name, _to_duckdb_type(dtype)) for name, dtype in df.dtypes]
        expected_schema = [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual_schema == expected_schema
        ), f"got {actual_schema}, expected {expected_schema}"
        assert_rows_equal(df, expected.fetchall())


def _to_duckdb_type(spark_type: str) -> str:
    return (
        f"{DUCKDB_TYPES[spark_type[6:-1]]}[]"
        if spark_type.startswith("array<")
        else DUCKDB_TYPES[spark_type]
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
