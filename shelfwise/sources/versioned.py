"""Versioned Parquet tables with atomic, idempotent writes, so that interrupted jobs can be rerun.

Each version is written to a hidden staging directory and then renamed to ``version=N``. Readers never
see a partial version, rewriting an existing version is a no-op, and nothing is ever deleted. Like
Structured Streaming checkpoints, this requires a single writer and a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from shelfwise.sources.filesystem import Folder

VERSION_PREFIX = "version="


class VersionedTable:
    """A Parquet table partitioned by version number."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    def numbers(self, max_version: int | None = None) -> list[int]:
        versions = (
            int(name.removeprefix(VERSION_PREFIX))
            for name in self._folder.names()
            if name.startswith(VERSION_PREFIX)
        )
        return sorted(
            version
            for version in versions
            if max_version is None or version <= max_version
        )

    def latest(self, max_version: int | None = None) -> int | None:
        return max(self.numbers(max_version), default=None)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, version: int) -> bool:
        return (self._folder / f"{VERSION_PREFIX}{version}").exists()

    def write(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``, unless that version already exists."""
        self._schema = self._schema or df.schema
        if not self.has(version):
            staging_dir = self._folder / f"_pending-{uuid.uuid4().hex}"
            df.write.parquet(str(staging_dir))
            staging_dir.rename_to(self._folder / f"{VERSION_PREFIX}{version}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version, defaulting to the latest."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return self.read_many([version]).drop("version")

    def read_many(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        if not versions:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return (
                self.spark.range(0)
                .select(*null_columns, lit(0).alias("version"))
                .limit(0)
            )
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(
            *(f"{self.path}/{VERSION_PREFIX}{version}" for version in versions)
        )

    def read_all(self, max_version: int | None = None) -> DataFrame:
        """Read all versions of an append-only table, optionally up to ``max_version``."""
        return self.read_many(self.numbers(max_version)).drop("version")


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    Reads merge the deltas: each column takes its latest value unless ``combine`` specifies another
    aggregate function for it. A snapshot of the merged table is saved every ``snapshot_every`` deltas
    to keep reads fast; older versions are then needed only for time travel.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        snapshot_every: int = 16,
    ):
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.changes = VersionedTable(spark, f"{path}/changes", self.schema)
        self.snapshots = VersionedTable(spark, f"{path}/snapshots", self.schema)
        self._combine = combine or {}
        self._snapshot_every = snapshot_every

    def upsert(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` (one row per key) as ``version``, unless that version already exists."""
        self.changes.write(
            version, df.select(*(col(f.name).cast(f.dataType) for f in self.schema))
        )
        if len(self._since_snapshot(version)[1]) >= self._snapshot_every:
            self.snapshots.write(version, self.read(version))

    def read(
        self,
        max_version: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``max_version``. ``only`` is a key filter applied before any shuffle."""
        snapshot_versions, delta_versions = self._since_snapshot(max_version)
        base_df = (
            self.snapshots.read_many(snapshot_versions)
            if snapshot_versions
            else self.changes.read_many(delta_versions[:1])
        )
        versions_to_merge = delta_versions if snapshot_versions else delta_versions[1:]
        if not versions_to_merge:
            return (only(base_df) if only else base_df).select(*self.schema.names)

        delta_df = self.changes.read_many(versions_to_merge)
        if only or self._combine:
            combined_df = base_df.unionByName(delta_df)
            return self._fold(only(combined_df) if only else combined_df)
        # The anti join avoids shuffling the base table as long as the deltas are small.
        return self._fold(delta_df).unionByName(
            base_df.join(delta_df, self.keys, "left_anti").drop("version")
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            return (
                self._combine[name](name)
                if name in self._combine
                else max_by(name, "version")
            )

        agg_exprs = [
            merge_column(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*self.schema.names)

    def _since_snapshot(self, max_version: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version (as a list of at most one) and the delta versions after it."""
        snapshot_versions = self.snapshots.numbers(max_version)[-1:]
        return snapshot_versions, [
            v
            for v in self.changes.numbers(max_version)
            if v > max(snapshot_versions, default=-1)
        ]
