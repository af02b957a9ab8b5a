"""Matrix factorization model that scores a user-item pair as the dot product of their factor vectors."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.functions import kernels, vectors
from shelfwise.functions.records import is_finite
from shelfwise.operators.least_squares import (
    IDS_PER_BLOCK,
    PAIRS_PER_BLOCK,
    RatingBlocks,
    fit_vectors,
    aggregate_duplicate_pairs,
)
from shelfwise.operators.lists import nest_matches
from shelfwise.operators.matching import (
    approximate_matches,
    top_k_match_lists,
    top_k_matches,
)
from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.frames import create_small_df, union_all
from shelfwise.plans.lookup import Lookup, build_distinct_key_lookup
from shelfwise.plans.parallel import (
    apply_to_nonempty_blocks,
    cogroup_by_block,
    run_concurrently,
    estimate_task_count,
)
from shelfwise.plans.skew import KeyDistribution
from shelfwise.plans.workspace import materialize, stage
from shelfwise.sources.versioned import VersionedTable

FACTOR_COLUMNS = ["id", "n_ratings", "features"]
RECOMMENDATION_COLUMNS = ["user_id", "pos", "item_id", "score"]
PARAMS_SCHEMA = (
    "rank int, iterations int, penalty double, confidence double, seed bigint"
)

# Blocks that need at least this fraction of all users can also hold the remaining users' factors.
MANY_USERS_SHARE = 0.25


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. The loss per rating is ``(rating - u.v)^2 + penalty * (|u|^2 + |v|^2)``.

    If ``confidence`` is set, ratings are treated as implicit feedback: the target is 1 for rated pairs
    and 0 for all others, and a rated pair has weight ``1 + confidence * rating``.
    """

    rank: int = 50
    iterations: int = 20
    penalty: float = 1.0
    confidence: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 0 or self.penalty <= 0:
            raise ValueError(
                f"rank and penalty must be positive, and iterations not negative: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Trained factors. ``users`` and ``items`` hold ``id, n_ratings, features``, keyed by the training data's IDs."""

    users: Lookup
    items: Lookup
    params: AlsParams

    @classmethod
    def of(
        cls,
        users: DataFrame,
        items: DataFrame,
        params: AlsParams,
        is_stored: bool = False,
    ) -> FactorModel:
        def build_lookup(factors: DataFrame) -> Lookup:
            return Lookup(factors.select(*FACTOR_COLUMNS), "id", is_stored=is_stored)

        return cls(
            *run_concurrently(users.sparkSession, build_lookup, (users, items)), params
        )

    def vectors(self) -> DataFrame:
        """Return the union of user and item factors as ``side, id, n_ratings, features``."""
        return union_user_item_factors(self.users.table, self.items.table)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each user-item pair; null if the user or the item is unknown."""
        if not (self.users.fits_broadcast or self.items.fits_broadcast):
            return predict_in_blocks(pairs, {"prediction": self})
        # Join the broadcast side last so that no row is shuffled with a vector attached.
        joined = pairs
        lookups = {"item": self.items, "user": self.users}
        for kind in sorted(lookups, key=lambda kind: lookups[kind].fits_broadcast):
            joined = lookups[kind].join(
                joined, col("features").alias(f"_{kind}"), how="left", by=f"{kind}_id"
            )
        return joined.select(
            *pairs.columns, vectors.dot("_user", "_item").alias("prediction")
        )

    def recommend(
        self,
        k: int,
        users: DataFrame | None = None,
        seen: DataFrame | None = None,
        nested: bool = False,
    ) -> DataFrame:
        """Return the top ``k`` items for each known user as ``user_id, pos, item_id, score``.

        ``users`` restricts the output to the IDs in its ``user_id`` column. Pairs in ``seen`` are excluded
        before taking the top ``k``, so they do not use up list positions. ``nested`` returns the format
        of ``lists.nest_recommendations`` instead, without shuffling individual entries.
        """
        queries = self.users.table
        if users is not None:
            requested_ids = users.select(col("user_id").alias("id")).distinct()
            queries = materialize(queries.join(requested_ids, "id", "left_semi"))
        excluded_pairs = None if seen is None else seen.select(*PAIR_KEY)
        if nested:
            return nest_matches(
                top_k_match_lists(queries, self.items.table, k, excluded_pairs)
            )
        return top_k_matches(queries, self.items.table, k, excluded_pairs).toDF(
            *RECOMMENDATION_COLUMNS
        )

    def explain(self, recs: DataFrame, ratings: DataFrame, n_reasons: int) -> DataFrame:
        """Add ``reason_no, rated_item_id, contribution`` to the output of ``recommend``, one row per reason.

        The reasons are the items in the user's training ``ratings`` that contribute most to the score.
        """
        if self.params.confidence is not None:
            raise ValueError("only models of explicit ratings can be explained")
        recs = materialize(recs)
        user_blocks = RatingBlocks(
            aggregate_duplicate_pairs(
                ratings.where(is_finite("rating")).dropna(subset=PAIR_KEY)
            ),
            *PAIR_KEY,
        )
        targets = recs.select(*PAIR_KEY).toDF("id", "target")
        reasons = user_blocks.explain(
            self.items.table, targets, self.params.penalty, n_reasons
        )
        explained = recs.join(
            reasons.toDF(*PAIR_KEY, "rated_item_id", "contribution", "reason_no"),
            PAIR_KEY,
        )
        return explained.select(
            *RECOMMENDATION_COLUMNS, "reason_no", "rated_item_id", "contribution"
        )

    def recommend_approximately(self, k: int) -> DataFrame:
        """Approximate ``recommend`` by scoring only a set of candidate items for each user."""
        return approximate_matches(
            self.users.table, self.items.table, k, self.params.rank
        ).toDF(*RECOMMENDATION_COLUMNS)

    def similar_items(self, k: int) -> DataFrame:
        """Return the ``k`` nearest other items by cosine similarity as ``item_id, pos, neighbour_id, similarity``."""
        norm = vectors.l2_norm("features")
        items_with_norm = materialize(
            self.items.table.withColumn("divisor", when(norm > 0, norm).otherwise(1.0))
        )
        neighbours = top_k_matches(
            items_with_norm, items_with_norm, k, skip=items_with_norm.select("id", "id")
        )
        cosine = greatest(lit(-1.0), least(lit(1.0), col("score")))
        return neighbours.withColumn("score", cosine).toDF(
            "item_id", "pos", "neighbour_id", "similarity"
        )

    def favouring_popular(self, interactions: DataFrame, weight: float) -> FactorModel:
        """Return a model with an extra dimension that adds a popularity prior to every score.

        The prior is ``weight`` times the square root of the fraction of users who have the item in the
        deduplicated ``interactions``. It acts as a fallback for users with little history.
        """
        n_users = max(1, interactions.select("user_id").distinct().count())
        priors = interactions.groupBy(col("item_id").alias("id")).agg(
            sqrt(count("*") / n_users).alias("prior")
        )
        extended_features = array_append(
            "features", coalesce("prior", lit(0.0)).cast("float")
        )
        return FactorModel.of(
            self.users.table.withColumn("prior", lit(weight)).withColumn(
                "features", extended_features
            ),
            self.items.table.join(priors, "id", "left").withColumn(
                "features", extended_features
            ),
            dataclasses.replace(self.params, rank=self.params.rank + 1),
        )

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute ``id, n_ratings, features`` for new users who rated known items, without retraining."""
        if self.params.confidence is not None:
            raise ValueError("users can be folded only into models of explicit ratings")
        # The IDs alone may be small enough to broadcast even when the vectors are not.
        user_ids, item_ids = (
            Lookup(side.table.select("id"), "id", is_stored=True)
            for side in (self.users, self.items)
        )
        known_item_ratings = item_ids.join(
            ratings.where(is_finite("rating")), how="left_semi", by="item_id"
        )
        new_user_ratings = materialize(
            user_ids.join(known_item_ratings, how="left_anti", by="user_id")
        )
        return fit_vectors(
            new_user_ratings,
            "user_id",
            "item_id",
            self.items.table,
            self.params.penalty,
        )


def predict_in_blocks(
    pairs: DataFrame, models: Mapping[str, FactorModel], for_all_users: bool = False
) -> DataFrame:
    """Score the pairs with a few models in a single pass, adding one column named after each model.

    Rows are hash-partitioned into blocks by user, and each vector is sent once to every block that needs it.
    User vectors go to their blocks unfiltered if ``for_all_users`` is set, or if so many users are requested
    that filtering would shuffle all the vectors anyway.
    """
    key_distribution = KeyDistribution.take(pairs, ["user_id"])
    sides = [model.users for model in models.values()], [
        model.items for model in models.values()
    ]
    n_users, n_items = (max(lookup.n_rows for lookup in lookups) for lookups in sides)
    n_models = len(models)
    n_ids = (
        n_users + n_items
        if for_all_users
        else min(key_distribution.n_rows, n_users + n_items)
    )
    n_blocks = max(
        estimate_task_count(
            pairs.sparkSession, key_distribution.n_rows, PAIRS_PER_BLOCK
        ),
        n_ids // IDS_PER_BLOCK,
    )
    block_id = pmod(F.hash(*key_distribution.salted_keys), n_blocks).alias("_block")
    blocked_pairs = stage(key_distribution.salt(pairs).select(*pairs.columns, block_id))

    def route_to_blocks(factors: DataFrame, key: str) -> DataFrame:
        return blocked_pairs.select("_block", key).distinct().join(factors, key)

    users, items = map(_union_model_factors, sides, PAIR_KEY)
    key_types_match = (
        users.schema["user_id"].dataType == pairs.schema["user_id"].dataType
    )
    can_route_by_hash = key_distribution.hot is None and key_types_match
    if can_route_by_hash and not for_all_users:
        requested_users = build_distinct_key_lookup(blocked_pairs, "user_id")
        if (
            requested_users.fits_broadcast
            or requested_users.n_rows < MANY_USERS_SHARE * n_users
        ):
            users = requested_users.keep(users)
    users = (
        users.select(block_id, "*")
        if can_route_by_hash
        else route_to_blocks(users, "user_id")
    )
    schema = StructType(
        [
            *blocked_pairs.drop("_block").schema,
            *(StructField(name, DoubleType()) for name in models),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def score_block(pair_block: pa.Table, factor_block: pa.Table) -> pa.Table:
        model_indices = factor_block["model"].to_numpy()
        predictions = (
            kernels.predict_block(pair_block, factor_block.filter(model_indices == i))
            for i in range(n_models)
        )
        return pa.table(
            [*pair_block.drop_columns("_block").columns, *predictions],
            schema=arrow_schema,
        )

    blocked_factors = users.unionByName(
        route_to_blocks(items, "item_id"), allowMissingColumns=True
    )
    return apply_to_nonempty_blocks(
        cogroup_by_block(blocked_pairs, blocked_factors, "_block", n_blocks),
        score_block,
        schema,
    )


def _union_model_factors(sides: Sequence[Lookup], key: str) -> DataFrame:
    return union_all(
        side.table.selectExpr(f"id AS {key}", f"{n} AS model", "features")
        for n, side in enumerate(sides)
    )


def union_user_item_factors(users: DataFrame, items: DataFrame) -> DataFrame:
    labelled_users = users.select(lit("user").alias("side"), *FACTOR_COLUMNS)
    return labelled_users.union(items.select(lit("item"), *FACTOR_COLUMNS))


class ModelStore:
    """Versioned model storage under one path. Parameters are written last and act as the commit marker."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._users = VersionedTable(spark, f"{path}/users")
        self._items = VersionedTable(spark, f"{path}/items")
        self._params = VersionedTable(spark, f"{path}/params", PARAMS_SCHEMA)

    def numbers(self) -> list[int]:
        return self._params.numbers()

    def save(self, model: FactorModel) -> int:
        """Save the model as a new version and return the version number."""
        version = self._users.next_number()
        self._users.write(version, model.users.table)
        self._items.write(version, model.items.table)
        self._params.write(
            version,
            create_small_df(
                self._spark, [dataclasses.astuple(model.params)], PARAMS_SCHEMA
            ),
        )
        return version

    def load(self, version: int | None = None) -> FactorModel:
        """Load a saved model, defaulting to the latest version."""
        version = self._params.latest() if version is None else version
        params = AlsParams(**self._params.read(version).first().asDict())
        return FactorModel.of(
            self._users.read(version), self._items.read(version), params, is_stored=True
        )
