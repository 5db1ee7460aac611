"""Train and apply models on a directory of input tables, logging held-out evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import clean_listings
from tunemill.functions.dates import Days, start_of_day
from tunemill.models import listeners, tracks
from tunemill.models.forecast import PlayForecast
from tunemill.models.learning import evaluate_probabilities
from tunemill.models.recommendations import Recommender
from tunemill.sources.scratch import materialize
from tunemill.sources.tables import InputTables
from tunemill.warehouse.loadable import loadable_plays

log = logging.getLogger(__name__)

FEBRUARY = date(2024, 2, 1)
MARCH = Days(date(2024, 3, 1), date(2024, 3, 31))
APRIL = date(2024, 4, 1)
FORECAST_CUTOFF = date(2024, 4, 16)


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five tracks with similar audio features for every track."""
    return tracks.find_similar_tracks(InputTables(spark, data_dir).tracks)


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracks into eight moods by danceability, energy, valence and tempo."""
    return tracks.moods(InputTables(spark, data_dir).tracks)


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalogue track's genre from its audio features, including unlabelled tracks."""
    predictions = tracks.predict_genres(
        clean_listings(InputTables(spark, data_dir).listings)
    )
    log.info("Genre classifier: %s", tracks.evaluate_genre_predictions(predictions))
    return predictions


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalogue track's popularity from its audio features and genre."""
    predictions = tracks.predict_popularity(InputTables(spark, data_dir).listings)
    log.info(
        "Popularity model: %s", tracks.evaluate_popularity_predictions(predictions)
    )
    return predictions


def completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict completion probability for plays from April 2024 on, training on earlier plays."""
    tables = InputTables(spark, data_dir)
    scored = listeners.predict_completion(loadable_plays(tables), tables.tracks, APRIL)
    log.info("Completion model: %s", evaluate_probabilities(scored, "completed"))
    return scored


def listener_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listener active in March 2024 has no plays in April."""
    tables = InputTables(spark, data_dir)
    scored = listeners.predict_churn(
        loadable_plays(tables), tables.subscriptions, MARCH.first
    )
    log.info("Churn model: %s", evaluate_probabilities(scored, "churned"))
    return scored.withColumnRenamed("plays", "march_plays")


def trial_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion probability for March 2024 trials, training on trials before February."""
    tables = InputTables(spark, data_dir)
    scored = listeners.predict_conversion(
        tables.subscriptions, tables.plays, FEBRUARY, MARCH
    )
    log.info("Trial conversion model: %s", evaluate_probabilities(scored, "converted"))
    return scored


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists to each listener, training on plays before April 2024."""
    plays = loadable_plays(InputTables(spark, data_dir))
    is_train = F.col("listened_at") < start_of_day(APRIL)
    recommender = Recommender(plays.filter(is_train))
    recommendations = materialize(recommender.recommend())
    log.info(
        "Recommendations: %s",
        recommender.quality(recommendations, plays.filter(~is_train)),
    )
    return recommendations


def artist_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active artist's daily plays for the two weeks after 16 April 2024."""
    model = PlayForecast(loadable_plays(InputTables(spark, data_dir)), FORECAST_CUTOFF)
    forecast = model.predict()
    log.info("Play forecast: %s", model.quality(forecast))
    return forecast
