"""Versioned table holding the latest rating for each user-item pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shelfwise.operators.ratings import PAIR_KEY, get_latest_ratings
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.workspace import materialize_with_count
from shelfwise.sources.versioned import KeyedTable


class CurrentRatings:
    """Latest rating per user-item pair. A merge writes only the changed pairs, as a single table version."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            "user_id string, item_id string, rating double, ts bigint",
            PAIR_KEY,
        )

    def merge(self, ratings: DataFrame) -> int:
        """Upsert typed ratings that are newer than the stored ones and return the resulting version."""
        latest_version = self.table.changes.latest()
        if latest_version is None:
            self.table.upsert(0, get_latest_ratings(ratings))
            return 0
        changes, n_changes = materialize_with_count(self.newer(ratings, latest_version))
        if not n_changes:
            return latest_version
        self.table.upsert(latest_version + 1, changes)
        return latest_version + 1

    def newer(self, ratings: DataFrame, version: int) -> DataFrame:
        """Return the latest rating for each pair, if it is new or supersedes the one stored at ``version``."""
        incoming = Lookup(get_latest_ratings(ratings), PAIR_KEY)
        existing = self.table.read(version, only=incoming.keep)
        return (
            _classify_changes(incoming.table, existing)
            .where(col("change") != "kept")
            .drop("change")
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the full table with each row labelled 'inserted', 'updated' or 'kept' relative to ``version``."""
        later_versions = [v for v in self.table.changes.numbers() if v > version]
        changed_keys = build_distinct_key_lookup(
            self.table.changes.read_many(later_versions), *PAIR_KEY
        )
        unchanged = changed_keys.drop(self.table.read(version)).withColumn(
            "change", lit("kept")
        )
        return _classify_changes(
            self.table.read(only=changed_keys.keep),
            self.table.read(version, changed_keys.keep),
        ).unionByName(unchanged)


def _classify_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    state = struct("ts", "rating")
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(state > col("old"), "updated")
        .otherwise("kept")
    )
    return new_df.join(
        old_df.select(*PAIR_KEY, state.alias("old")), PAIR_KEY, "left"
    ).select(*new_df.columns, change_type.alias("change"))
