"""Streaming jobs for recommender evaluation, rating prediction and incremental model updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit

from shelfwise.functions import vectors
from shelfwise.operators import als, evaluation, lists
from shelfwise.operators.current_ratings import CurrentRatings
from shelfwise.operators.factor_model import AlsParams, FactorModel
from shelfwise.operators.least_squares import fit_vectors
from shelfwise.operators.matching import top_k_match_lists, top_k_matches
from shelfwise.operators.ratings import PAIR_KEY, parse_rating_lines
from shelfwise.plans.lookup import build_distinct_key_lookup
from shelfwise.plans.workspace import materialize, compute_metrics, stage
from shelfwise.sources.versioned import KeyedTable, VersionedTable
from shelfwise.streaming.base import StreamJob
from shelfwise.streaming.tally import UserHistogram

REFRESH_PARAMS = AlsParams(rank=10, iterations=10, penalty=0.1)


class ConversionTracker(StreamJob):
    """Publish conversion rates for saved recommendations after each batch of newly rated user-item pairs."""

    source = "ratings_test"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        recs: DataFrame,
        train: DataFrame,
        max_k: int = 10,
    ):
        super().__init__(spark, path)
        self._max_k = max_k
        unseen_recs = lists.top_k_unseen(
            lists.flag_rated_pairs(recs, train, test=train.limit(0)), max_k
        )
        self._offers = stage(unseen_recs.select(*PAIR_KEY, "pos"))
        self._tally = UserHistogram(spark, path, least)
        self.rates = VersionedTable(spark, f"{path}/rates")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*PAIR_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rated_pairs = build_distinct_key_lookup(batch, *PAIR_KEY)
        misses = rated_pairs.table.withColumn("pos", lit(self._max_k + 1))
        first_hits = (
            misses.unionByName(rated_pairs.keep(self._offers))
            .groupBy("user_id")
            .agg(F.min("pos").alias("value"))
        )
        self._tally.update(first_hits, batch_id)
        self.rates.write(batch_id, self._rates(batch_id))

    def read(self) -> DataFrame:
        return self._rates(None) if self.rates.latest() is None else self.rates.read()

    def _rates(self, batch_id: int | None) -> DataFrame:
        return evaluation.conversion_from_counts(
            self._tally.read(batch_id).toDF("first_hit", "count"), self._max_k
        )


class RatingPredictions(StreamJob):
    """Append each user-item pair with its ``prediction`` from a fixed model, flagging cold starts as ``is_cold``."""

    source = "ratings_test"

    def __init__(self, spark: SparkSession, path: str, model: FactorModel):
        super().__init__(spark, path)
        self._model = model
        user_type, item_type = (
            factors.table.schema["id"].dataType.simpleString()
            for factors in (model.users, model.items)
        )
        schema = f"user_id {user_type}, item_id {item_type}, rating double, is_cold boolean, prediction double"
        self._predictions = VersionedTable(spark, f"{path}/predictions", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*PAIR_KEY, "rating")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_cold = col("prediction").isNull().alias("is_cold")
        self._predictions.write(
            batch_id,
            self._model.predict(batch).select(*batch.columns, is_cold, "prediction"),
        )

    def read(self) -> DataFrame:
        return self._predictions.read_all()


class RecommenderRefresh(StreamJob):
    """Incrementally update model factors and each user's top ``k`` unseen items from incoming CSV lines.

    ``initialize`` trains once and stores version 0. Each batch then upserts its ratings, refits the
    affected users and items on all their ratings, and recomputes any recommendations that could change.
    After each batch, every user's list therefore holds the top unseen items under the stored factors.
    """

    source = "rating_csv_lines"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        params: AlsParams = REFRESH_PARAMS,
        k: int = 10,
    ):
        if params.confidence is not None:
            raise ValueError("only models of explicit ratings can be refreshed")
        super().__init__(spark, path)
        self._params = params
        self._k = k
        self.ratings = CurrentRatings(spark, f"{path}/ratings")
        self.users, self.items = (
            KeyedTable(
                spark,
                f"{path}/{name}",
                "id string, n_ratings bigint, features array<float>",
                ["id"],
            )
            for name in ("users", "items")
        )
        recs_type = "array<struct<user_id: string, item_id: string, score: double>>"
        self.lists = KeyedTable(
            spark,
            f"{path}/lists",
            f"user_id string, recommendations {recs_type}",
            ["user_id"],
        )

    def initialize(self, ratings: DataFrame) -> None:
        """Train on typed ratings and publish the initial recommendations, unless they already exist."""
        if self.lists.changes.has(0):
            return
        if not self.ratings.table.changes.has(0):
            self.ratings.merge(ratings)
        initial_ratings = self.ratings.table.read(0)
        if not self.users.changes.has(0):
            model = als.train(initial_ratings, self._params)
            self.users.upsert(0, model.users.table)
            self.items.upsert(0, model.items.table)
        elif not self.items.changes.has(0):
            # A previous run wrote only the user factors. Retraining would give item factors inconsistent with them.
            self.items.upsert(
                0,
                fit_vectors(
                    initial_ratings,
                    "item_id",
                    "user_id",
                    self.users.read(0),
                    self._params.penalty,
                ),
            )
        self._renew_lists(0, self.users.read(0), initial_ratings)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.lists.changes.has(0):
            raise RuntimeError("initialize the recommender before starting the stream")
        return (
            parse_rating_lines(stream)
            .where(col("status") == "ok")
            .select(*PAIR_KEY, "rating", "ts")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates = materialize(self.ratings.newer(batch, batch_id))
        self.ratings.table.upsert(version, updates)

        user_ratings = materialize(
            self.ratings.table.read(
                version, only=build_distinct_key_lookup(updates, "user_id").keep
            )
        )
        known_items = materialize(
            self._vectors(self.items, batch_id, user_ratings, "item_id")
        )
        item_factors = self._with_newcomers(known_items, updates)
        self.users.upsert(
            version,
            fit_vectors(
                user_ratings, "user_id", "item_id", item_factors, self._params.penalty
            ),
        )

        item_ratings = materialize(
            self.ratings.table.read(
                version, only=build_distinct_key_lookup(updates, "item_id").keep
            )
        )
        user_factors = self._vectors(self.users, version, item_ratings, "user_id")
        self.items.upsert(
            version,
            fit_vectors(
                item_ratings, "item_id", "user_id", user_factors, self._params.penalty
            ),
        )

        users_to_refresh = build_distinct_key_lookup(
            self._outdated_lists(version, item_ratings), "user_id"
        )
        refresh_factors = materialize(
            self._vectors(self.users, version, users_to_refresh.table, "user_id")
        )
        self._renew_lists(
            version,
            refresh_factors,
            self.ratings.table.read(version, only=users_to_refresh.keep),
        )

    def read(self) -> DataFrame:
        return lists.explode_recommendations(self.lists.read(), "pos")

    @staticmethod
    def _vectors(
        table: KeyedTable, version: int, ratings: DataFrame, id_col: str
    ) -> DataFrame:
        return table.read(
            version,
            only=build_distinct_key_lookup(
                ratings.select(col(id_col).alias("id")), "id"
            ).keep,
        )

    def _outdated_lists(self, version: int, item_ratings: DataFrame) -> DataFrame:
        """Return users whose factors changed, or whose top k contains or could now include an updated item."""
        updated_items = self.items.changes.read(version)
        kth_score_expr = f"get(recommendations, {self._k - 1}).score AS floor"
        recs = stage(
            self.lists.read(version - 1).selectExpr(
                "user_id AS id", "recommendations.item_id", kth_score_expr
            )
        )
        rec_pairs = recs.select("id", explode("item_id").alias("item_id"))
        stale_pairs = build_distinct_key_lookup(
            updated_items.select(col("id").alias("item_id")), "item_id"
        ).keep(rec_pairs)
        affected_users = build_distinct_key_lookup(
            stale_pairs.select("id").union(
                self.users.changes.read(version).select("id")
            ),
            "id",
        )
        remaining_users = stage(
            affected_users.drop(recs.select("id", "floor")).join(
                self.users.read(version), "id"
            )
        )
        new_matches = top_k_matches(
            remaining_users, updated_items, 1, item_ratings.select(*PAIR_KEY)
        )
        return affected_users.table.union(new_matches.select("id")).toDF("user_id")

    def _with_newcomers(self, known_items: DataFrame, updates: DataFrame) -> DataFrame:
        """Add factors for new items, initialized to the mean of ``known_items``, or randomly if it is empty."""
        metrics = compute_metrics(
            known_items,
            n=count("*"),
            mean=vectors.mean_vector("features", self._params.rank),
        )
        if metrics["n"]:
            initial_vector = lit(metrics["mean"]).cast("array<float>")
        else:
            initial_vector = vectors.random_vector(
                "id", self._params.rank, self._params.seed
            )
        new_items = (
            updates.select(col("item_id").alias("id"))
            .distinct()
            .join(known_items, "id", "left_anti")
        )
        return known_items.select("id", "features").union(
            new_items.withColumn("features", initial_vector)
        )

    def _renew_lists(
        self, version: int, user_factors: DataFrame, seen_pairs: DataFrame
    ) -> None:
        item_factors = materialize(self.items.read(version))
        top_k = top_k_match_lists(
            user_factors, item_factors, self._k, seen_pairs.select(*PAIR_KEY)
        )
        # The left join gives users with no unseen items a null list, which overwrites their previous one.
        self.lists.upsert(
            version,
            lists.nest_matches(user_factors.select("id").join(top_k, "id", "left")),
        )
