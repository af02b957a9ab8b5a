"""Star rating prediction from review text, using ridge regression on hashed term features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from shelfwise.operators.reviews import (
    MAX_STARS,
    MIN_STARS,
    has_valid_stars,
    review_text,
)
from shelfwise.operators.terms import TermSet, with_term_sets
from shelfwise.plans.workspace import materialize_with_metrics

# Feature hashing keeps the model size independent of the vocabulary size.
N_FEATURES = 1 << 16
MAX_ITERATIONS = 20

# L2 regularization strength, expressed as an equivalent number of training reviews.
PRIOR_WEIGHT = 1.0


@dataclass(frozen=True)
class StarsModel:
    """Star rating model. If the training labels are constant or absent, ``regression`` is None and ``mean`` is used."""

    stopwords: TermSet
    mean: float | None
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, reviews: DataFrame, stopwords: TermSet) -> StarsModel:
        train_df, label_stats = materialize_with_metrics(
            _with_features(
                reviews.where(has_valid_stars()).select("overall", review_text()),
                stopwords,
            ),
            n=count("*"),
            mean=avg("overall"),
            spread=F.max("overall") - F.min("overall"),
        )
        if not label_stats["spread"]:
            return cls(stopwords, label_stats["mean"], None)
        estimator = LinearRegression(
            labelCol="overall",
            regParam=PRIOR_WEIGHT / label_stats["n"],
            maxIter=MAX_ITERATIONS,
            solver="l-bfgs",
            standardization=False,
        )
        return cls(stopwords, label_stats["mean"], estimator.fit(train_df))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``prediction`` clamped to the star range. It is null only if the training set was empty."""
        if self.regression is None:
            return reviews.withColumn("prediction", lit(self.mean).cast("double"))
        scored = self.regression.transform(
            _with_features(reviews.select("*", review_text()), self.stopwords)
        )
        clamped = greatest(lit(MIN_STARS), least(lit(MAX_STARS), col("prediction")))
        return scored.select(*reviews.columns, clamped.alias("prediction"))


def _with_features(df: DataFrame, stopwords: TermSet) -> DataFrame:
    """Replace ``text`` with ``features``, an L2-normalized binary vector of its hashed terms."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="marks", numFeatures=N_FEATURES, binary=True
    )
    hashed = hashing_tf.transform(with_term_sets(df, stopwords))
    return (
        Normalizer(inputCol="marks", outputCol="features")
        .transform(hashed)
        .drop("terms", "marks")
    )
