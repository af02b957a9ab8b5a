"""Joins to a lookup table of unknown size, with the join strategy chosen from its measured size."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from shelfwise.plans.parallel import get_shuffle_partitions
from shelfwise.plans.skew import (
    SALT_COLUMN,
    KeyDistribution,
    compute_hot_key_threshold,
    salted_join,
)
from shelfwise.plans.workspace import materialize_with_metrics, compute_metrics

SLOT_BYTES = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Bytes that may be broadcast, from ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return max(0, int(amount)) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in memory: one slot per value plus its variable-length content."""
    field_sizes = [
        _build_size_sql(f"`{field.name}`", field.dataType) for field in schema
    ]
    return expr(" + ".join([f"{SLOT_BYTES}L", *field_sizes]))


def _build_size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        content_size = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        content_size = " + ".join(
            _build_size_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_size = f"array_size({value_sql}) * {SLOT_BYTES}L"
    elif isinstance(data_type, ArrayType):
        content_size = f"aggregate({value_sql}, 0L, (total, e) -> total + {_build_size_sql('e', data_type.elementType)})"
    else:
        return f"{SLOT_BYTES}L"
    return f"{SLOT_BYTES}L + coalesce({content_size}, 0)"


class Lookup:
    """A materialized lookup table with size statistics, for joining to larger DataFrames.

    ``join`` picks the cheapest safe strategy:

    * If the table fits within the broadcast threshold, it is broadcast.
    * If ``load`` names a column with the number of probe-side rows for each (unique) key, the most
      frequent keys are broadcast, up to the threshold, and only the long tail is shuffled.
    * Otherwise, it uses a shuffle join with the hot keys salted.

    Set ``is_stored`` if the table is already materialized, to only collect its statistics.
    ``measures`` are additional aggregates to compute in the same pass.
    """

    def __init__(
        self,
        table: DataFrame,
        on: str | Sequence[str],
        load: str | None = None,
        is_stored: bool = False,
        measures: Mapping[str, Column] | None = None,
    ):
        self.on = [on] if isinstance(on, str) else list(on)
        self._load = load
        aggregates = {
            "_rows": count("*"),
            "_bytes": F.sum(estimate_row_bytes(table.schema)),
            **(measures or {}),
        }
        if load:
            aggregates.update(_total_load=F.sum(load), _top_load=F.max(load))
        if is_stored:
            self.table = table
            self.measures = compute_metrics(table, **aggregates)
        else:
            self.table, self.measures = materialize_with_metrics(table, **aggregates)

    @property
    def n_rows(self) -> int:
        return self.measures["_rows"]

    @property
    def total_load(self) -> int:
        return self.measures["_total_load"] or 0

    @property
    def top_load(self) -> int:
        return self.measures["_top_load"] or 0

    @property
    def has_hot_key(self) -> bool:
        return self.top_load > compute_hot_key_threshold(
            self.table.sparkSession, self.total_load
        )

    @property
    def fits_broadcast(self) -> bool:
        return (self.measures["_bytes"] or 0) <= get_broadcast_threshold(
            self.table.sparkSession
        )

    def join(
        self,
        rows: DataFrame,
        *columns: str | Column,
        how: str = "inner",
        by: str | None = None,
    ) -> DataFrame:
        """Join the given lookup columns to ``rows``; ``how`` is inner, left, left_semi or left_anti.

        ``by`` names the join key in ``rows`` when a single-column key has a different name there.
        """
        on = [by] if by else self.on
        projection = [col(self.on[0]).alias(by), *columns] if by else [*on, *columns]
        table = self.table.select(*projection)
        if self.fits_broadcast:
            return rows.join(broadcast(table), on, how)
        if not self._load:
            return salted_join(rows, table, on, how)
        if not self.has_hot_key:
            return rows.join(table, on, how)

        broadcast_table = broadcast(self._busiest().select(*projection))
        tail_rows = rows.join(broadcast_table, on, "left_anti").join(table, on, how)
        if how == "left_anti":
            return tail_rows
        return rows.join(
            broadcast_table, on, "inner" if how == "left" else how
        ).unionByName(tail_rows)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self.join(rows, how="left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self.join(rows, how="left_anti") if self.n_rows else rows

    def _busiest(self) -> DataFrame:
        """Select the hot keys, plus keys whose share of the load exceeds their share of the broadcast threshold.

        Load shares sum to 1, so the total size of the latter stays below the broadcast threshold.
        """
        spark = self.table.sparkSession
        load = col(self._load)
        is_worth_broadcasting = load / self.total_load * get_broadcast_threshold(
            spark
        ) > estimate_row_bytes(self.table.schema)
        return self.table.where(
            is_worth_broadcasting
            | (load > compute_hot_key_threshold(spark, self.total_load))
        )


class IterativeJoin:
    """Context manager for joining the same rows to a new ``Lookup`` on the same key in each iteration.

    If the lookups are too large to broadcast, the rows are salted, partitioned and cached once, so
    that each iteration shuffles only the lookup.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._census = None
        self._cached = None

    def __enter__(self) -> IterativeJoin:
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    @property
    def rows(self) -> DataFrame:
        """The DataFrame that subsequent iterations will read."""
        return self._rows if self._cached is None else self._cached

    def attach(self, lookup: Lookup, *columns: str, how: str = "inner") -> DataFrame:
        """Join the given lookup columns to the rows."""
        if lookup.fits_broadcast:
            return lookup.join(self._rows, *columns, how=how)
        if self._cached is None:
            self._census = KeyDistribution.take(self._rows, lookup.on)
            self._cached = self._partition(self._census.salt(self._rows)).persist()
            # Populate the cache now; the planner does not know its partitioning until then.
            self._cached.count()
        table = self._partition(
            self._census.replicate(lookup.table.select(*lookup.on, *columns))
        )
        return self._cached.join(table, self._census.salted_keys, how).drop(SALT_COLUMN)

    def _partition(self, rows: DataFrame) -> DataFrame:
        keys = self._census.salted_keys
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys
        ).sortWithinPartitions(*keys)


def build_key_count_lookup(
    rows: DataFrame, on: str | Sequence[str], count_col: str = "_size"
) -> Lookup:
    """Build a lookup of row counts per key, for joining back to ``rows``."""
    return Lookup(rows.groupBy(on).agg(count("*").alias(count_col)), on, load=count_col)


def build_distinct_key_lookup(rows: DataFrame, *on: str) -> Lookup:
    """Build a lookup of the distinct keys in ``rows``, for filtering other tables."""
    return Lookup(rows.select(*on).distinct(), on)
