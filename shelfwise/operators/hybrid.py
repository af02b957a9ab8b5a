"""Hybrid recommendations that combine ratings with review text.

Each term is added to the training data as a pseudo-user that interacts with the products whose reviews
contain it, weighted by its TF-IDF score. Products with similar reviews therefore get similar factors even
if they share no real users, and a user with a single rating still benefits from that similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr, when

from shelfwise.operators import als
from shelfwise.operators.factor_model import AlsParams
from shelfwise.operators.products import product_weights
from shelfwise.operators.ratings import PAIR_KEY, has_both_ids
from shelfwise.operators.terms import TermSet
from shelfwise.operators.tfidf import unit_weights
from shelfwise.plans.workspace import materialize, stage

HYBRID_ALS_PARAMS = AlsParams(rank=16, iterations=8, penalty=0.3, confidence=10.0)
POPULARITY_WEIGHT = 1.5

# Interactions rated below this threshold are a weaker signal of user preference.
MIN_LIKED_RATING = 3.0
DISLIKED_STRENGTH = 0.25

USER_TAG, TERM_TAG = "u", "t"


def recommend_with_text(
    ratings: DataFrame,
    reviews: DataFrame,
    stopwords: TermSet,
    k: int = 10,
    text_weight: float = 1.0,
    params: AlsParams = HYBRID_ALS_PARAMS,
) -> DataFrame:
    """Return the top ``k`` unseen products for every user with a rating or review as ``user_id, pos, item_id, score``."""
    all_ratings = ratings.select(*PAIR_KEY, "rating").union(
        reviews.select("reviewer_id", "asin", "overall")
    )
    strength = when(F.max("rating") < MIN_LIKED_RATING, DISLIKED_STRENGTH).otherwise(
        1.0
    )
    user_interactions = materialize(
        all_ratings.where(has_both_ids())
        .groupBy(_prefixed_user_id(USER_TAG, "user_id"), "item_id")
        .agg(strength.alias("rating"))
    )
    term_interactions = stage(
        unit_weights(product_weights(reviews, stopwords))
        .where("df > 1 AND unit_weight > 0 AND doc_id != ''")
        .select(
            _prefixed_user_id(TERM_TAG, "term"),
            "doc_id",
            (col("unit_weight") * text_weight).alias("rating"),
        )
    )
    model = als.train(
        user_interactions.union(term_interactions), params
    ).favouring_popular(user_interactions, POPULARITY_WEIGHT)
    recs = model.recommend(k, users=user_interactions, seen=user_interactions)
    return recs.withColumn("user_id", substr("user_id", lit(len(USER_TAG) + 1)))


def _prefixed_user_id(prefix: str, col_name: str) -> Column:
    return concat(lit(prefix), col_name).alias("user_id")
