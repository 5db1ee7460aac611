"""Test that models beat their baselines on held-out data and handle edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, at, collect_rows, fetch_sql_rows
from tunemill.catalogue.cleaning import clean_listings
from tunemill.definitions import load_sql_definition
from tunemill.directory import get_all_queries, get_domain_queries
from tunemill.models import listeners, queries, tracks
from tunemill.models.forecast import PlayForecast
from tunemill.models.learning import evaluate_probabilities, with_probability
from tunemill.session import run_concurrently
from tunemill.sources.tables import InputTables
from tunemill.warehouse.loadable import loadable_plays

APRIL_START = at("2024-04-01")


def query_loadable_plays(data_dir: str, statement: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir, f"WITH plays AS ({load_sql_definition('loadable_plays')}) {statement}"
    )


def area_under_roc(labels: np.ndarray, probabilities: np.ndarray) -> float:
    ranks = pd.Series(probabilities).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


PREDICTED_ROWS = {
    "completion_model": "SELECT stream_id, completed FROM plays WHERE day >= '2024-04-01'",
    "listener_churn_model": """
        SELECT user_id, count(*) FILTER (date_id // 100 = 202403) AS n,
               bool_and(date_id // 100 <> 202404)
        FROM plays GROUP BY user_id HAVING n > 0""",
    "trial_conversion_model": """
        SELECT user_id, trial_at,
               bool_or(event_type = 'premium_start'
                       AND event_at BETWEEN trial_at AND trial_at + INTERVAL 720 HOUR)
        FROM raw_subscriptions JOIN (
            SELECT user_id, min(event_at) AS trial_at
            FROM raw_subscriptions WHERE event_type = 'trial_start' GROUP BY user_id
        ) USING (user_id)
        WHERE strftime(trial_at, '%Y%m') = '202403' GROUP BY ALL""",
}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("name", PREDICTED_ROWS)
def test_classifiers_score_expected_rows_and_meet_auc_threshold(
    spark, request, name, tables
):
    data_dir = request.getfixturevalue(tables)
    scored_df = get_all_queries()[name](spark, data_dir)
    actual = collect_rows(scored_df)
    assert_same_rows(
        [row[:-1] for row in actual],
        query_loadable_plays(data_dir, PREDICTED_ROWS[name]),
    )
    assert actual and all(0 <= row[-1] <= 1 for row in actual)
    if tables == "medium_dir":
        labels, probabilities = map(
            np.array, zip(*(row[-2:] for row in actual if row[-2] is not None))
        )
        assert area_under_roc(labels, probabilities) >= 0.7
        assert abs(probabilities.mean() - labels.mean()) <= 0.04
        reported_auc = evaluate_probabilities(scored_df, scored_df.columns[-2])[
            "area_under_roc"
        ]
        assert reported_auc == pytest.approx(
            area_under_roc(labels, probabilities), abs=0.005
        )


def test_genre_classifier_beats_baseline_accuracy(spark, small_dir):
    predictions_df = queries.genre_classifier(spark, small_dir)
    holdout_rows = [
        row
        for row in collect_rows(predictions_df)
        if row[0] % 5 == 0 and row[2] is not None
    ]
    metrics = tracks.evaluate_genre_predictions(predictions_df)
    assert metrics["accuracy"] == pytest.approx(
        np.mean([row[2] == row[4] for row in holdout_rows])
    )
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.4


def test_popularity_model_beats_mean_baseline(spark, small_dir):
    predictions_df = queries.popularity_model(spark, small_dir)
    holdout_rows = [
        row
        for row in collect_rows(predictions_df)
        if row[0] % 5 == 0 and row[2] is not None
    ]
    metrics = tracks.evaluate_popularity_predictions(predictions_df)
    assert metrics["error"] == pytest.approx(
        np.mean([abs(row[2] - row[4]) for row in holdout_rows])
    )
    assert metrics["error"] <= 0.8 * metrics["baseline_error"]


def test_popularity_model_handles_high_cardinality_genres(spark):
    listings = spark.range(6000).selectExpr(
        "id AS line_no",
        "string(id) AS track_id",
        "'A' AS artists",
        "'One' AS track_name",
        "string(id % 301) AS track_genre",
        "string(pmod(hash(id % 301), 100)) AS popularity",
    )
    assert (
        tracks.evaluate_popularity_predictions(tracks.predict_popularity(listings))[
            "error"
        ]
        < 0.1
    )


def test_old_plays_affect_forecast_and_conversion_predictions(spark, tiny_dir):
    tables = InputTables(spark, tiny_dir)
    plays = loadable_plays(tables)
    backdated_columns = {"listened_at": F.lit(at("2023-11-01"))}
    extended_plays = plays.union(
        plays.where("hash(user_id) % 2 = 0").withColumns(backdated_columns)
    )
    models = (
        lambda df: PlayForecast(df, queries.FORECAST_CUTOFF).predict(),
        lambda df: listeners.predict_conversion(
            tables.subscriptions, df, queries.FEBRUARY, queries.MARCH
        ),
    )
    for model in models:
        original, extended = (
            [row[-1] for row in sorted(collect_rows(model(df)))]
            for df in (plays, extended_plays)
        )
        assert len(original) == len(extended) and original != pytest.approx(
            extended, rel=1e-6
        )


def test_track_models_score_all_edge_case_listings(spark, odd_dir):
    cleaned = fetch_sql_rows(
        odd_dir,
        f"""SELECT line_no, c.track_id, trim(lower(c.track_genre), ' '), line_no % 5 = 0,
        CASE WHEN l.popularity IN ('80', '41.9') THEN c.popularity END
        FROM ({load_sql_definition('clean_catalogue')}) c JOIN track_listings l USING (line_no)""",
    )
    genres = collect_rows(queries.genre_classifier(spark, odd_dir))
    assert_same_rows([row[:4] for row in genres], [row[:4] for row in cleaned])
    assert {row[4] for row in genres} <= {"grime", "trap", "pop"}
    popularity = collect_rows(queries.popularity_model(spark, odd_dir))
    assert_same_rows(
        [row[:4] for row in popularity], [(*r[:2], r[4], r[3]) for r in cleaned]
    )
    assert all(0 <= row[4] <= 100 for row in popularity)


def test_models_have_no_label_leakage(spark, small_dir):
    tables = InputTables(spark, small_dir)
    plays = loadable_plays(tables)
    events = tables.subscriptions
    listings = tables.listings
    in_test_period = F.col("listened_at") >= APRIL_START
    is_holdout = F.col("line_no") % 5 == 0

    def overwrite_values(df, condition, **values):
        return df.withColumns(
            {
                name: F.when(condition, value).otherwise(F.col(name))
                for name, value in values.items()
            }
        )

    is_late_conversion = (F.col("event_type") == "premium_start") & (
        F.col("event_at") >= at("2024-03-03")
    )
    cases = [
        (
            lambda df: tracks.predict_genres(clean_listings(df)),
            listings,
            overwrite_values(listings, is_holdout, track_genre="polka"),
        ),
        (
            tracks.predict_popularity,
            listings,
            overwrite_values(listings, is_holdout, popularity="3"),
        ),
        (
            lambda df: listeners.predict_completion(df, tables.tracks, queries.APRIL),
            plays,
            overwrite_values(plays, in_test_period, completed=False, duration_ms=0),
        ),
        (
            lambda df: listeners.predict_churn(df, events, queries.MARCH.first),
            plays,
            plays.where(~in_test_period),
        ),
        (
            lambda df: listeners.predict_conversion(
                df, tables.plays, queries.FEBRUARY, queries.MARCH
            ),
            events,
            events.where(~is_late_conversion),
        ),
        (
            lambda df: PlayForecast(df, date(2024, 3, 31)).predict(),
            plays,
            plays.where(~in_test_period),
        ),
    ]

    def assert_same_predictions(model, *inputs) -> None:
        original, modified = (
            sorted((row[0], row[-1]) for row in collect_rows(model(df)))
            for df in inputs
        )
        assert [key for key, _ in original] == [key for key, _ in modified]
        assert [value for _, value in original] == pytest.approx(
            [value for _, value in modified], abs=1e-6
        )

    run_concurrently(
        spark, *(partial(assert_same_predictions, *case) for case in cases)
    )


@pytest.mark.parametrize("outcome", ["true", "id > 1"], ids=["all alike", "separable"])
def test_degenerate_training_set_yields_valid_probabilities(spark, outcome):
    df = spark.range(4).selectExpr(
        "id", "double(NULL) AS blank", f"{outcome} AS outcome"
    )
    scored_df = with_probability(df, df, "outcome", ["id", "blank"])
    assert all(
        0 < probability < 1 and (probability > 0.5) == label
        for label, probability in collect_rows(scored_df, "outcome", "probability")
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_audio_clusters_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = sorted(
        collect_rows(tracks.extract_mood_features(InputTables(spark, data_dir).tracks))
    )
    ids, clusters, distances = map(
        np.array, zip(*sorted(collect_rows(queries.audio_clusters(spark, data_dir))))
    )
    assert list(ids) == [point[0] for point in points] and set(clusters) == set(
        range(8)
    )
    features = np.array([point[1:] for point in points])
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(ids)), clusters])
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-12) >= 0.97
    assert np.sum(distances**2) <= 0.4 * np.sum((features - features.mean(axis=0)) ** 2)


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, distinct):
    feature_exprs = [
        f"id % {distinct} AS {feature}" for feature in tracks.MOOD_FEATURES
    ]
    actual = collect_rows(
        tracks.moods(spark.range(6).selectExpr("id AS track_id", *feature_exprs))
    )
    assert len(actual) == 6 and len({row[1] for row in actual}) == distinct
    assert [row[2] for row in actual] == pytest.approx([0] * 6)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_recommendations_are_unplayed_complete_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    history, holdout, recommendations = {}, {}, {}
    for user, artist, is_holdout in query_loadable_plays(
        data_dir, "SELECT DISTINCT user_id, artist_id, day >= '2024-04-01' FROM plays"
    ):
        (holdout if is_holdout else history).setdefault(user, set()).add(artist)
    listener_counts = Counter(
        artist for artists in history.values() for artist in artists
    )
    for user, *entry in sorted(
        collect_rows(queries.artist_recommendations(spark, data_dir))
    ):
        recommendations.setdefault(user, []).append(entry)
    assert recommendations.keys() <= history.keys()
    hits = baseline_hits = 0
    for user, played in history.items():
        unplayed = sorted(
            listener_counts.keys() - played,
            key=lambda artist: (-listener_counts[artist], artist),
        )
        ranks, artists, scores = (
            [entry[n] for entry in recommendations.get(user, [])] for n in range(3)
        )
        assert ranks == list(range(1, len(unplayed[:10]) + 1))
        assert scores == sorted(scores, reverse=True)
        assert len(set(artists) & set(unplayed)) == len(ranks)
        hits += not holdout.get(user, set()).isdisjoint(artists)
        baseline_hits += not holdout.get(user, set()).isdisjoint(unplayed[:10])
    assert tables == "odd_dir" or hits >= 1.2 * baseline_hits


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_forecasts_cover_active_artists_and_beat_seasonal_naive_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cutoff = queries.FORECAST_CUTOFF
    daily_plays = Counter(
        query_loadable_plays(data_dir, "SELECT artist_id, day FROM plays")
    )
    active_artists = {
        artist for artist, day in daily_plays if 0 <= (cutoff - day).days < 28
    }
    forecast_dates = [cutoff + timedelta(days=n) for n in range(1, 15)]
    forecasts = collect_rows(queries.artist_plays_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in forecasts],
        [
            (a, day, daily_plays[a, day])
            for a in active_artists
            for day in forecast_dates
        ],
    )
    assert all(0 <= row[3] < np.inf for row in forecasts)
    baseline_dates = {
        day: day - timedelta(weeks=1 + n // 7) for n, day in enumerate(forecast_dates)
    }
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in forecasts
    )
    baseline_squared_error = sum(
        (actual - daily_plays[artist, baseline_dates[day]]) ** 2
        for artist, day, actual, _ in forecasts
    )
    assert tables == "odd_dir" or squared_error <= 0.7 * baseline_squared_error


@pytest.mark.parametrize(
    "name",
    [
        *get_domain_queries("models"),
        "artist_flow_rank",
        "listening_communities",
        "artist_identity_resolution",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_rows(get_all_queries()[name](spark, empty_dir)) == []
