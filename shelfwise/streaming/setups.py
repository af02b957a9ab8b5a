"""Factories for streaming jobs that need static inputs from a dataset directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.operators import als, tfidf
from shelfwise.operators.factor_model import ModelStore
from shelfwise.operators.search import SavedSearches
from shelfwise.queries import inputs
from shelfwise.queries.models import PREDICTION_PARAMS
from shelfwise.sources.readers import read_table
from shelfwise.streaming import recommender, text


def vocabulary(spark: SparkSession, path: str, data_dir: str) -> text.Vocabulary:
    """Update the search vocabulary's term counts as reviews arrive."""
    return text.Vocabulary(spark, path, inputs.stopwords(spark, data_dir))


def search_alerts(spark: SparkSession, path: str, data_dir: str) -> text.SearchAlerts:
    """Append an alert when an incoming JSON review matches one of the dataset's saved searches."""
    weighting = tfidf.fit_corpus_weighting(
        inputs.load_review_documents(spark, data_dir), inputs.stopwords(spark, data_dir)
    )
    return text.SearchAlerts(
        spark,
        path,
        weighting,
        SavedSearches(read_table(spark, data_dir, "saved_searches")),
    )


def conversion_tracker(
    spark: SparkSession, path: str, data_dir: str
) -> recommender.ConversionTracker:
    """Track the conversion rate of the dataset's saved recommendations as new ratings arrive."""
    recs, train = (
        read_table(spark, data_dir, name) for name in ("saved_recs", "ratings_train")
    )
    return recommender.ConversionTracker(spark, path, recs, train)


def rating_predictions(
    spark: SparkSession, path: str, data_dir: str
) -> recommender.RatingPredictions:
    """Score incoming user-item pairs with a model that is trained on the first run and reused afterwards."""
    model_store = ModelStore(spark, f"{path}/model")
    if not model_store.numbers():
        model_store.save(
            als.train(read_table(spark, data_dir, "ratings_train"), PREDICTION_PARAMS)
        )
    return recommender.RatingPredictions(spark, path, model_store.load())


def recommender_refresh(
    spark: SparkSession, path: str, data_dir: str
) -> recommender.RecommenderRefresh:
    """Initialize a recommender from the dataset's raw ratings and update it from incoming CSV lines."""
    job = recommender.RecommenderRefresh(spark, path)
    job.initialize(inputs.load_valid_ratings(spark, data_dir))
    return job
