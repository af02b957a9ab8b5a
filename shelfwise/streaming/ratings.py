"""Streaming jobs for incoming ratings."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.records import is_valid_id
from shelfwise.operators import ratings
from shelfwise.operators.dictionaries import StoredDictionaries
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.ordering import get_top_k_per_group
from shelfwise.plans.workspace import materialize, stage
from shelfwise.sources.versioned import KeyedTable, VersionedTable
from shelfwise.streaming.base import AggregateJob, StreamJob, compute_running_counts
from shelfwise.streaming.tally import UserHistogram

WEEK_SECONDS = 7 * 24 * 3600
RATING_SCHEMA = "user_id string, item_id string, rating double, ts bigint"
RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
HISTORY_ENTRIES_TYPE = "array<struct<ts: bigint, item_id: string, rating: double>>"
HISTORY_ENTRY_COLUMNS = ["ts", "item_id", "rating"]


class EncodedRatings(StreamJob):
    """Append deduplicated ratings from CSV lines with stable ID encodings, and quarantine invalid lines."""

    source = "rating_csv_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")
        self.dictionaries = StoredDictionaries(spark, f"{path}/dictionaries")
        self._ratings = VersionedTable(
            spark, f"{path}/ratings", f"{RATING_SCHEMA}, user_code int, item_code int"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected = when(col("status") != "ok", struct(*stream.columns, "status")).alias(
            "rejected"
        )
        return compute_running_counts(
            ratings.parse_rating_lines(stream), *RATING_COLUMNS, rejected
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Read back through the job's session, since a stateful query's session has AQE disabled.
        new_records = stage(batch.where("is_new"), reader=self.spark)
        self.quarantine.write(
            batch_id, new_records.where("rejected IS NOT NULL").select("rejected.*")
        )
        self._ratings.write(
            batch_id,
            self.dictionaries.encode(
                new_records.where("rejected IS NULL").select(*RATING_COLUMNS)
            ),
        )

    def read(self) -> DataFrame:
        return self._ratings.read_all()


class ActiveUserRatings(StreamJob):
    """Buffer each user's valid ratings until the user is active, then emit them and all subsequent ones."""

    source = "ratings_raw"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        active_from: int = ratings.MIN_ACTIVE_RATINGS,
    ):
        super().__init__(spark, path)
        self._active_from = active_from
        schema = f"user_id string, is_active boolean, held {HISTORY_ENTRIES_TYPE}"
        self._users = KeyedTable(spark, f"{path}/users", schema, ["user_id"])
        self.passed = VersionedTable(spark, f"{path}/ratings", RATING_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ratings.filter_valid_ratings(stream).select(*RATING_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        batch_counts = Lookup(
            batch.groupBy("user_id").agg(count("*").alias("n_new")), "user_id"
        )
        was_active = coalesce("is_active", lit(False))
        buffered = coalesce("held", array())
        user_state = batch_counts.table.join(
            self._users.read(batch_id - 1, only=batch_counts.keep), "user_id", "left"
        ).select(
            "user_id",
            "n_new",
            buffered.alias("held"),
            was_active.alias("was_active"),
            (was_active | (size(buffered) + col("n_new") >= self._active_from)).alias(
                "is_active"
            ),
        )
        user_state = Lookup(user_state, "user_id", load="n_new")
        flagged_ratings = user_state.join(batch, "is_active")

        flushed_ratings = user_state.table.where("is_active").select(
            "user_id", inline("held")
        )
        self.passed.write(
            batch_id,
            flagged_ratings.where("is_active")
            .select(*RATING_COLUMNS)
            .unionByName(flushed_ratings),
        )

        # Only users below the activity threshold are buffered, so the threshold bounds the array size.
        new_entries = collect_list(struct(*HISTORY_ENTRY_COLUMNS)).alias("more")
        pending_ratings = (
            flagged_ratings.where("NOT is_active").groupBy("user_id").agg(new_entries)
        )
        updates = user_state.table.where("NOT was_active").join(
            pending_ratings, "user_id", "left"
        )
        self._users.upsert(
            batch_id,
            updates.withColumn("held", coalesce(concat("held", "more"), array())),
        )

    def read(self) -> DataFrame:
        return self.passed.read_all()


class ActivityDistribution(StreamJob):
    """Maintain an ``n_ratings, n_users`` histogram over a stream of raw ratings."""

    source = "ratings_raw"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._tally = UserHistogram(spark, path, operator.add)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("user_id").where(is_valid_id("user_id"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._tally.update(
            batch.groupBy("user_id").agg(count("*").alias("value")), batch_id
        )

    def read(self) -> DataFrame:
        return self._tally.read().toDF("n_ratings", "n_users")


class WeeklyItemRatings(AggregateJob):
    """Maintain each item's weekly count and mean of valid ratings; late data updates its event-time week.

    ``n_late`` counts the ratings that were loaded more than a week after their event time.
    """

    source = "ratings_raw"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "item_id string, week_start bigint, n_ratings bigint, mean_rating double, n_late bigint"
        self.table = KeyedTable(
            spark, f"{path}/weeks", schema, ["item_id", "week_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Derive epoch seconds from the date and time fields to be independent of the session time zone.
        loaded_ts = expr(
            "unix_date(date(loaded_at)) * 86400L + hour(loaded_at) * 3600 + minute(loaded_at) * 60 + second(loaded_at)"
        )
        return (
            ratings.filter_valid_ratings(stream)
            .groupBy(
                "item_id", (col("ts") - pmod("ts", WEEK_SECONDS)).alias("week_start")
            )
            .agg(
                count("*").alias("n_ratings"),
                avg("rating").alias("mean_rating"),
                count_if(loaded_ts - col("ts") > WEEK_SECONDS).alias("n_late"),
            )
        )


class RecentHistory(StreamJob):
    """Maintain each user's ``k`` most recently rated items, ordered by event time."""

    source = "ratings_raw"

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        super().__init__(spark, path)
        self._k = k
        self.table = KeyedTable(
            spark,
            f"{path}/histories",
            f"user_id string, recent {HISTORY_ENTRIES_TYPE}",
            ["user_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ratings.filter_valid_ratings(stream).select(*RATING_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        history = self.table.read(
            batch_id - 1, only=build_distinct_key_lookup(batch, "user_id").keep
        )
        latest_ratings = ratings.get_latest_ratings(
            batch.unionByName(history.select("user_id", inline("recent")))
        )
        recent_entries = sort_array(
            collect_list(struct(*HISTORY_ENTRY_COLUMNS)), asc=False
        ).alias("recent")
        top_k = get_top_k_per_group(
            latest_ratings, ["user_id"], ratings.latest_first_order(), self._k
        )
        self.table.upsert(batch_id, top_k.groupBy("user_id").agg(recent_entries))

    def read(self) -> DataFrame:
        entries = self.table.read().select(
            "user_id", posexplode("recent").alias("index", "entry")
        )
        return entries.selectExpr(
            "user_id", "index + 1 AS pos", "entry.item_id", "entry.rating", "entry.ts"
        )
