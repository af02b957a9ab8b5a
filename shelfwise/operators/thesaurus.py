"""Term embeddings learned from co-occurrence in texts.

Each text is treated as a user and its terms as the items it interacted with. Implicit-feedback ALS
then gives terms that occur in similar texts vectors with high cosine similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfwise.operators import als
from shelfwise.operators.factor_model import AlsParams, FactorModel
from shelfwise.operators.terms import TermSet, explode_terms
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.workspace import stage

DEFAULT_ALS_PARAMS = AlsParams(rank=24, iterations=6, penalty=0.05, confidence=10.0)
MIN_DOCUMENT_FREQUENCY = 5


def train_term_model(
    texts: DataFrame,
    stopwords: TermSet,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    params: AlsParams = DEFAULT_ALS_PARAMS,
) -> FactorModel:
    """Train a model whose items are the terms found in at least ``min_doc_freq`` rows of the ``text`` column."""
    texts_with_ids = texts.select(
        monotonically_increasing_id().alias("user_id"), "text"
    )
    occurrences = stage(explode_terms(texts_with_ids, stopwords, once_per_row=True))
    vocabulary = Lookup(
        occurrences.groupBy("term").count().where(col("count") >= min_doc_freq),
        "term",
        load="count",
    )
    ratings = vocabulary.keep(occurrences).selectExpr(
        "user_id", "term AS item_id", "1D AS rating"
    )
    return als.train(ratings, params, unique_pairs=True)
