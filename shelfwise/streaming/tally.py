"""An incrementally maintained histogram of per-user values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfwise.plans.lookup import Lookup
from shelfwise.plans.workspace import materialize
from shelfwise.sources.versioned import KeyedTable, VersionedTable


class UserHistogram:
    """Count users per value. ``merge_fn`` combines a user's stored value with their batch value.

    Only users in the batch are shuffled: each change decrements the old bucket and increments the new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[Column, Column], Column],
    ):
        self._merge = merge_fn
        self._users = KeyedTable(
            spark, f"{path}/users", "user_id string, value bigint", ["user_id"]
        )
        self._counts = VersionedTable(
            spark, f"{path}/counts", "value bigint, count bigint"
        )

    def update(self, user_values: DataFrame, batch_id: int) -> None:
        """Update the histogram from a batch with one ``user_id, value`` row per user."""
        incoming = Lookup(
            user_values.select(
                col("user_id").cast("string"), col("value").alias("new")
            ),
            "user_id",
        )
        existing = self._users.read(batch_id - 1, only=incoming.keep).toDF(
            "user_id", "old"
        )
        old, new = col("old"), col("new")
        updates = materialize(
            incoming.table.join(existing, "user_id", "left")
            .select(
                "user_id",
                "old",
                when(old.isNull(), new).otherwise(self._merge(old, new)).alias("value"),
            )
            .where(~old.eqNullSafe(col("value")))
        )
        self._users.upsert(batch_id, updates)
        deltas = updates.select("value", lit(1)).union(
            updates.where(old.isNotNull()).select("old", lit(-1))
        )
        counts = (
            self.read(batch_id - 1)
            .union(deltas)
            .groupBy("value")
            .agg(F.sum("count").alias("count"))
        )
        self._counts.write(batch_id, counts.where(col("count") > 0))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return ``value, count`` as of ``batch_id``, defaulting to the latest batch."""
        return self._counts.read_many(self._counts.numbers(batch_id)[-1:]).drop(
            "version"
        )
