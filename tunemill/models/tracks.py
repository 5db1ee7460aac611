"""Audio feature models for tracks: mood clusters, similar tracks, genre and popularity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import (
    COMPLETENESS_PREDICATE,
    first_listings,
    cast_listing_columns,
)
from tunemill.functions.numbers import parse_number
from tunemill.models.learning import (
    RIDGE,
    fit_feature_encoding,
    fit_target_encoding,
    log_convergence,
)
from tunemill.operators.neighbours import nearest_neighbours
from tunemill.schemas import AUDIO_FEATURES
from tunemill.sources.scratch import materialize

MOOD_FEATURES = ("danceability", "energy", "valence", "tempo")

# Divisor that scales tempo to roughly the same range as the other mood features.
TEMPO_SCALE = 200

# Every fifth line is held out for evaluation. Held-out rows still get predictions.
HOLDOUT_MODULUS = 5

_FEATURE_COLUMNS = (*AUDIO_FEATURES, "duration_min", "explicit")


def extract_mood_features(tracks: DataFrame) -> DataFrame:
    """Return the mood features, with tempo scaled, for tracks that have all four."""
    features = tracks.select(
        "track_id", *(F.col(name).cast("double") for name in MOOD_FEATURES)
    )
    return features.dropna().withColumn("tempo", F.col("tempo") / TEMPO_SCALE)


def find_similar_tracks(tracks: DataFrame, count: int = 5) -> DataFrame:
    """Return each track's approximate nearest neighbours by mood, with exact distances."""
    neighbours = nearest_neighbours(
        extract_mood_features(tracks), "track_id", MOOD_FEATURES, count
    )
    return neighbours.withColumnRenamed("neighbour", "similar_track_id")


def moods(tracks: DataFrame, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Return each track's k-means cluster and its distance from the centroid."""
    points = extract_mood_features(tracks).withColumn(
        "features", array_to_vector(F.array(*MOOD_FEATURES))
    )
    if points.isEmpty():
        clustered = points.withColumn("cluster_id", F.lit(0))
    else:
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-4, solver="row")
        model = kmeans.setPredictionCol("cluster_id").fit(points)
        log_convergence("moods", model.summary.numIter, kmeans.getMaxIter())
        clustered = model.transform(points)
    centroids = clustered.groupBy("cluster_id").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in MOOD_FEATURES)
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in MOOD_FEATURES
    )
    # One row per cluster, so the centroids are always small enough to broadcast.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "track_id", "cluster_id", F.sqrt(squared_distance).alias("distance")
    )


def _normalized_genre() -> Column:
    return F.trim(F.lower("track_genre"))


def _is_held_out() -> Column:
    return F.col("line_no") % HOLDOUT_MODULUS == 0


def predict_genres(cleaned_tracks: DataFrame) -> DataFrame:
    """Predict each cleaned track's genre by multinomial logistic regression on audio features."""
    tracks = materialize(
        cleaned_tracks.select(
            "line_no",
            "track_id",
            _normalized_genre().alias("genre"),
            _is_held_out().alias("is_test"),
            *_FEATURE_COLUMNS,
        )
    )
    training = tracks.filter("NOT is_test AND genre IS NOT NULL")
    encoding = fit_feature_encoding(training, _FEATURE_COLUMNS)
    label_indexer = StringIndexer(inputCol="genre", outputCol="label").fit(training)
    genres = list(label_indexer.labels)
    if len(genres) < 2:
        predictions = tracks.withColumn(
            "predicted_genre", F.lit(min(genres, default=None)).cast("string")
        )
    else:
        examples = label_indexer.transform(training).select(
            "label", encoding.vector.alias("features")
        )
        model = LogisticRegression(regParam=RIDGE, maxIter=100, tol=1e-4).fit(examples)
        log_convergence("genres", model.summary.totalIterations, model.getMaxIter())
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_genre", labels=genres
        )
        predictions = label_decoder.transform(
            model.transform(tracks.withColumn("features", encoding.vector))
        )
    return predictions.select(
        "line_no", "track_id", "genre", "is_test", "predicted_genre"
    )


def evaluate_genre_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return holdout accuracy for the model and for a majority-class baseline."""
    labelled = predictions.filter("genre IS NOT NULL")
    genre_counts = labelled.filter("NOT is_test").groupBy("genre").count()
    majority_class = genre_counts.orderBy(F.desc("count"), "genre").first()

    def accuracy(prediction: Column) -> Column:
        return F.avg((F.col("genre") == prediction).cast("int"))

    metrics = labelled.filter("is_test").agg(
        F.count("*").alias("rows"),
        accuracy(F.col("predicted_genre")).alias("accuracy"),
        accuracy(F.lit(majority_class and majority_class.genre)).alias(
            "baseline_accuracy"
        ),
    )
    return metrics.first().asDict()


def predict_popularity(listings: DataFrame) -> DataFrame:
    """Predict each cleaned track's popularity by linear regression on audio features and genre.

    Cleaning fills missing popularity with 0. Here it stays null, so it is excluded from training.
    """
    has_valid_popularity = parse_number(F.col("popularity")).between(0, 100)
    complete_listings = (
        first_listings(listings)
        .filter(COMPLETENESS_PREDICATE)
        .withColumn("rated", has_valid_popularity)
    )
    tracks = materialize(
        cast_listing_columns(complete_listings).select(
            "line_no",
            "track_id",
            F.when(F.col("rated"), F.col("popularity")).alias("popularity"),
            _is_held_out().alias("is_test"),
            _normalized_genre().alias("genre"),
            *_FEATURE_COLUMNS,
        )
    )
    train_filter = "NOT is_test AND popularity IS NOT NULL"
    min_label, max_label = (
        tracks.filter(train_filter)
        .agg(F.min("popularity"), F.max("popularity"))
        .first()
    )
    if min_label == max_label:
        prediction = F.lit(min_label).cast("double")
    else:
        target_encoding = fit_target_encoding(
            tracks.filter(train_filter), ["genre"], "popularity"
        )
        encoding = fit_feature_encoding(
            tracks.filter(train_filter), _FEATURE_COLUMNS, target_encoding.columns
        )
        tracks = target_encoding.attach(tracks).withColumn("features", encoding.vector)
        estimator = LinearRegression(
            labelCol="popularity", regParam=0.01, solver="normal"
        )
        tracks = estimator.fit(tracks.filter(train_filter)).transform(tracks)
        prediction = F.expr("least(greatest(prediction, 0D), 100D)")
    return tracks.select(
        "line_no",
        "track_id",
        "popularity",
        "is_test",
        prediction.alias("predicted_popularity"),
    )


def evaluate_popularity_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return holdout mean absolute error for the model and for a training-mean baseline."""
    train_mean = predictions.filter("NOT is_test").agg(F.avg("popularity")).first()[0]
    metrics = predictions.filter("is_test").agg(
        F.count("popularity").alias("rows"),
        F.avg(F.abs(F.col("popularity") - F.col("predicted_popularity"))).alias(
            "error"
        ),
        F.avg(F.abs(F.col("popularity") - F.lit(train_mean))).alias("baseline_error"),
    )
    return metrics.first().asDict()
