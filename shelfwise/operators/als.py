"""Train matrix factorization models with alternating least squares (ALS)."""

from __future__ import annotations

import dataclasses
import weakref
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfwise.functions import vectors
from shelfwise.functions.records import is_finite
from shelfwise.operators.factor_model import AlsParams, FactorModel
from shelfwise.operators.least_squares import (
    PartnerSolver,
    RatingBlocks,
    aggregate_duplicate_pairs,
)
from shelfwise.operators.ratings import PAIR_KEY
from shelfwise.plans.parallel import run_concurrently
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize,
    materialize_chain,
    release_shuffles,
    stage,
)

T = TypeVar("T")

# Shuffle files stay on disk until the next checkpoint, which is triggered when either limit is reached.
ITERATIONS_PER_CHECKPOINT = 5
REPORTED_CELLS_PER_CHECKPOINT = 50_000_000
MAX_MODELS_PER_BATCH = 5

# For retail data where the interaction itself is a stronger signal than the star rating.
IMPLICIT_PARAMS = AlsParams(rank=10, iterations=10, penalty=0.3, confidence=4.0)


class AlsTrainer:
    """ALS trainer that partitions the finite ratings once and reuses them across models.

    IDs may be of any type. The same ratings and parameters produce the same model, up to rounding,
    regardless of partitioning, and factors stay finite however large a rating is. Set ``unique_pairs``
    if there are no duplicate user-item pairs, to avoid a row-level shuffle. Otherwise the ratings
    are read twice and should be materialized.
    """

    def __init__(self, ratings: DataFrame, unique_pairs: bool = False):
        self._spark = ratings.sparkSession
        valid_ratings = (
            ratings.where(is_finite("rating")).select(*PAIR_KEY, "rating").dropna()
        )
        if unique_pairs:
            pairs = stage(
                valid_ratings.selectExpr(
                    *PAIR_KEY, "double(rating) AS rating", "1L AS copies"
                )
            )
        else:
            pairs = aggregate_duplicate_pairs(valid_ratings, by="user_id")
        self._users = RatingBlocks(pairs, *PAIR_KEY, for_reports=True)
        self._items = PartnerSolver(pairs, "item_id", self._users)

    def fit(self, params: AlsParams) -> FactorModel:
        return self._iterate(None, params, params.iterations)

    def fit_all(self, param_grid: list[AlsParams]) -> list[FactorModel]:
        """Fit one model per parameter set, running several fits concurrently."""
        return run_concurrently(
            self._spark, self.fit, param_grid, self._width(param_grid)
        )

    def assess_all(
        self, param_grid: list[AlsParams], evaluate: Callable[[FactorModel], T]
    ) -> list[T]:
        """Fit one model per parameter set and return the result of ``evaluate`` for each.

        A model's files are deleted after evaluation unless the model is still referenced.
        """

        def fit_and_evaluate(params: AlsParams) -> T:
            with ScratchScope() as scratch:
                model = self.fit(params)
                metrics = evaluate(model)
                model_ref = weakref.ref(model)
                del model
                if retained_model := model_ref():
                    scratch.keep(retained_model.vectors())
            release_shuffles(self._spark)
            return metrics

        return run_concurrently(
            self._spark, fit_and_evaluate, param_grid, self._width(param_grid)
        )

    def untrained(self, params: AlsParams) -> FactorModel:
        """Return a model with randomly initialized user and item factors."""
        return FactorModel.of(
            *self._random_vectors(params), dataclasses.replace(params, iterations=0)
        )

    def resume(self, model: FactorModel, iterations: int) -> FactorModel:
        """Train ``model`` for additional iterations on the ratings it was originally fitted on."""
        params = dataclasses.replace(
            model.params, iterations=model.params.iterations + iterations
        )
        return self._iterate(model, params, iterations)

    def _affordable_iterations(self, params: AlsParams) -> int:
        return REPORTED_CELLS_PER_CHECKPOINT // max(
            1, self._items.n_reported * params.rank
        )

    def _width(self, param_grid: list[AlsParams]) -> int:
        """Return the number of models to fit concurrently.

        One large model saturates the cluster and a second uses the idle time between its stages;
        any more would only increase disk usage.
        """
        return max(
            2,
            min([MAX_MODELS_PER_BATCH, *map(self._affordable_iterations, param_grid)]),
        )

    def _random_vectors(self, params: AlsParams) -> list[DataFrame]:
        return [
            side.ids.withColumn("features", _random_features(params))
            for side in (self._users, self._items)
        ]

    def _iterate(
        self, initial_model: FactorModel | None, params: AlsParams, iterations: int
    ) -> FactorModel:
        users, items = (
            (initial_model.users.table, initial_model.items.table)
            if initial_model
            else self._random_vectors(params)
        )
        loss_params = params.penalty, params.confidence
        iteration_budget = self._affordable_iterations(params)
        reads_items_twice = params.confidence is not None or self._users.has_cut_ids
        checkpoint_interval = (
            1
            if reads_items_twice
            else max(1, min(ITERATIONS_PER_CHECKPOINT, iteration_budget))
        )
        with ScratchScope() as scratch:
            for iteration in range(1, iterations + 1):
                if iteration > 1:
                    messages = self._users.solved_reports(
                        items, self._items.n_homes, *loss_params
                    )
                elif initial_model:
                    messages = self._users.reports(
                        users, self._items.n_homes, *loss_params
                    )
                else:
                    messages = self._users.derived_reports(
                        _random_features(params), self._items.n_homes, *loss_params
                    )
                items = self._items.solve(messages, params.rank, *loss_params)
                if iteration % checkpoint_interval == 0 or iteration == iterations:
                    items = materialize_chain(items)
                    scratch.sweep(items)
            if iterations:
                users = self._users.solve(items, *loss_params)
            model = FactorModel.of(users, items, params)
            scratch.keep(model.vectors())
        return model


def _random_features(params: AlsParams) -> Column:
    return vectors.random_vector("id", params.rank, params.seed)


def train(
    ratings: DataFrame, params: AlsParams = AlsParams(), **options: bool
) -> FactorModel:
    """Train a model on the finite ratings in ``user_id, item_id, rating``, passing ``options`` to ``AlsTrainer``."""
    with ScratchScope() as scratch:
        model = AlsTrainer(ratings, **options).fit(params)
        scratch.keep(model.vectors())
    return model


def train_implicit(
    ratings: DataFrame,
    params: AlsParams = IMPLICIT_PARAMS,
    popularity_weight: float = 1.0,
) -> FactorModel:
    """Train an implicit-feedback model on distinct user-item pairs, ignoring rating values and repeats."""
    interactions = materialize(ratings.select(*PAIR_KEY).distinct())
    return train(interactions.withColumn("rating", lit(1.0)), params).favouring_popular(
        interactions, popularity_weight
    )
