"""Evaluate the models against simple baselines on held-out events."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.discovery.sql import ALL_SIMILAR_LISTENERS_SQL
from playlake.learning import (
    anomalies,
    catalog,
    embeddings,
    forecast,
    propensity,
    queries,
    recommendations,
)
from playlake.learning.queries import CUTOFF
from playlake.sources.dataset import Dataset
from playlake.streaming.sql import STREAM_FAILED_LOGIN_ALERTS_SQL
from tests.brute_force import area_under_curve, root_mean_square
from tests.builders import at, make_df, make_listen, on, song
from tests.compare import assert_rows_equal, fetch_rows

TRAINING_PERIOD_FILTER = f"ts < '{CUTOFF}'"
HOLDOUT_PERIOD_FILTER = f"ts >= '{CUTOFF}' AND ts < '{CUTOFF + timedelta(days=14)}'"

PLAY_TRANSITIONS_SQL = """
SELECT (artist, song), ts::TIMESTAMP, lead((artist, song)) OVER visit, lead(ts::TIMESTAMP) OVER visit
FROM (SELECT DISTINCT user_id, session_id, ts, artist, song FROM listen_events)
WHERE COLUMNS(*) IS NOT NULL
WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY ts, artist, song)
"""


def can_evaluate(data_dir: str, has_enough_samples: bool) -> bool:
    """Return whether there are enough samples to evaluate a model. The largest dataset must have enough."""
    assert has_enough_samples or not data_dir.endswith("sf0.1")
    return has_enough_samples


def collect_ranked_lists(rows, key_fn, item_fn) -> dict:
    """Return the set of items per key, asserting unique items, positions from 1 and finite, non-increasing scores."""
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.position):
        rows_by_key[key_fn(row)].append(row)
    for entries in rows_by_key.values():
        scores = [row.score for row in entries]
        assert [row.position for row in entries] == list(range(1, len(entries) + 1))
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(map(item_fn, entries))) == len(entries)
    return {key: set(map(item_fn, entries)) for key, entries in rows_by_key.items()}


def fetch_songs_by_user(data_dir: str, period_filter: str) -> dict:
    sql = f"""SELECT user_id, list(DISTINCT (artist, song)) FROM listen_events
              WHERE user_id <> 0 AND artist IS NOT NULL AND song IS NOT NULL AND {period_filter} GROUP BY 1"""
    return {user: set(songs) for user, songs in fetch_rows(data_dir, sql)}


@on("awkward", "small", "medium")
def test_recommendations_are_unplayed_diverse_and_comparable_to_popularity_baseline(
    spark, data_dir
):
    rows = queries.song_recommendations(spark, data_dir).collect()
    recommended = collect_ranked_lists(
        rows, lambda row: row.user_id, lambda row: (row.artist, row.song)
    )
    history = fetch_songs_by_user(data_dir, TRAINING_PERIOD_FILTER)
    holdout = fetch_songs_by_user(data_dir, HOLDOUT_PERIOD_FILTER)
    listeners = Counter(title for titles in history.values() for title in titles)

    assert recommended.keys() == {
        user for user in history if len(history[user]) < len(listeners)
    }
    for user, titles in recommended.items():
        assert len(titles) == min(10, len(listeners) - len(history[user]))
        assert titles <= listeners.keys() and not titles & history[user]

    if can_evaluate(data_dir, len(history) >= 100):
        by_popularity = sorted(listeners, key=lambda title: (-listeners[title], title))
        baseline = {
            user: set(
                [title for title in by_popularity if title not in history[user]][:10]
            )
            for user in history
        }
        hits, baseline_hits = (
            sum(len(recs[user] & holdout.get(user, set())) for user in recs)
            for recs in (recommended, baseline)
        )
        assert hits >= 0.9 * baseline_hits
        assert len(set().union(*recommended.values())) >= 3 * len(
            set().union(*baseline.values())
        )


def test_recommendations_use_all_edges_of_high_degree_song(spark):
    rng = random.Random(1)
    transitions = [
        (user, "Hit", f"Song {int(300 * rng.random() ** 2)}")
        for user in range(1, 201)
        for _ in range(5)
    ]
    transitions += [
        (user, *(f"Song {i}" for i in rng.sample(range(300), 2)))
        for user in range(1, 301)
    ]
    plays = [
        make_listen(f"11-01 10:0{minute}", user_id=user, session_id=session, song=title)
        for session, (user, *titles) in enumerate(transitions)
        for minute, title in enumerate(titles)
    ]
    history = defaultdict(Counter)
    edges = defaultdict(Counter)
    for user, source, target in transitions:
        history[user].update([source, target])
        edges[source][target] += 1
        edges[target][source] += 1
    listeners = Counter(title for titles in history.values() for title in titles)

    expected = []
    for user, titles in history.items():
        scores = {
            title: count / listeners.total() for title, count in listeners.items()
        }
        for title, count in titles.items():
            for target, weight in edges[title].items():
                scores[target] += count / titles.total() * weight / edges[title].total()
        top_scores = sorted(
            (score for title, score in scores.items() if title not in titles),
            reverse=True,
        )[:10]
        expected += [
            (user, position, score) for position, score in enumerate(top_scores, 1)
        ]
    assert len(edges["Hit"]) > 200
    actual = recommendations.recommend_songs(
        make_df(spark, "listen_events", plays), CUTOFF
    )
    assert_rows_equal(actual.select("user_id", "position", "score"), expected)


@on("awkward", "small", "medium")
def test_next_song_prediction_beats_popularity_baseline(spark, data_dir):
    rows = queries.next_song_prediction(spark, data_dir).collect()
    predicted = collect_ranked_lists(
        rows,
        lambda row: (row.artist, row.song),
        lambda row: (row.next_artist, row.next_song),
    )
    plays = fetch_rows(data_dir, PLAY_TRANSITIONS_SQL)
    train_songs = {title for title, ts, _, _ in plays if ts < CUTOFF}
    transitions = [play for play in plays if play[2] not in (None, play[0])]

    assert predicted.keys() == {
        title for title, _, _, end in transitions if end < CUTOFF
    }
    assert all(
        len(titles) == 5 and titles <= train_songs and title not in titles
        for title, titles in predicted.items()
    )

    holdout = [
        (title, next_title)
        for title, start, next_title, _ in transitions
        if start >= CUTOFF and title in predicted
    ]
    if can_evaluate(data_dir, len(holdout) >= 500):
        next_song_counts = Counter(
            next_title for _, _, next_title, end in transitions if end < CUTOFF
        )
        baseline = sorted(
            next_song_counts, key=lambda title: (-next_song_counts[title], title)
        )[:5]
        hits = sum(next_title in predicted[title] for title, next_title in holdout)
        assert hits >= 1.5 * sum(next_title in baseline for _, next_title in holdout)


def test_ranked_lists_are_short_only_when_candidates_are_exhausted(spark):
    plays = [
        make_listen("11-01 10:00"),
        make_listen("11-01 10:05", song="Two"),
        make_listen("11-01 10:00", user_id=8, song="Three"),
    ]
    listens = make_df(spark, "listen_events", plays)

    recommended = recommendations.recommend_songs(listens, CUTOFF).select(
        "user_id", "song"
    )
    assert_rows_equal(recommended, [(7, "Three"), (8, "One"), (8, "Two")])
    predicted = recommendations.predict_next_songs(listens, CUTOFF).select(
        "song", "position", "next_song"
    )
    assert_rows_equal(predicted, [("One", 1, "Two"), ("One", 2, "Three")])


@on("awkward", "small", "medium")
def test_consecutive_songs_in_holdout_have_similar_embeddings(spark, data_dir):
    rows = queries.song_embeddings(spark, data_dir).collect()
    plays = fetch_rows(data_dir, PLAY_TRANSITIONS_SQL)
    counts = Counter(title for title, ts, _, _ in plays if ts < CUTOFF)
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*title, count) for title, count in counts.items() if count >= 5],
    )

    vectors = np.array([row.embedding for row in rows])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    index = {(row.artist, row.song): i for i, row in enumerate(rows)}
    pairs = {
        (index[a], index[b])
        for a, ts, b, _ in plays
        if ts >= CUTOFF and a != b and a in index and b in index
    }
    if can_evaluate(data_dir, len(pairs) >= 500):
        similarities = vectors @ vectors.T
        all_pair_similarities = similarities[np.triu_indices(len(rows), 1)]
        assert (
            area_under_curve(
                [similarities[pair] for pair in pairs], all_pair_similarities
            )
            >= 0.65
        )


def compute_ranking_auc(rows, positive_users: set, score_fn) -> float:
    return area_under_curve(
        [score_fn(row) for row in rows if row.user_id in positive_users],
        [score_fn(row) for row in rows if row.user_id not in positive_users],
    )


@on("awkward", "small", "medium")
def test_churn_prediction_is_calibrated_and_comparable_to_recency_baseline(
    spark, data_dir
):
    rows = queries.churn_prediction(spark, data_dir).collect()
    members_sql = f"SELECT user_id, max(ts)::TIMESTAMP FROM listen_events WHERE user_id <> 0 AND {TRAINING_PERIOD_FILTER} GROUP BY 1"
    assert_rows_equal([row[:2] for row in rows], fetch_rows(data_dir, members_sql))
    assert all(0 <= row.churn_probability <= 1 for row in rows)

    retained = {
        user
        for (user,) in fetch_rows(
            data_dir, f"SELECT user_id FROM listen_events WHERE {HOLDOUT_PERIOD_FILTER}"
        )
    }
    churned = {row.user_id for row in rows} - retained
    if can_evaluate(data_dir, 30 <= len(churned) <= len(rows) - 30):
        recency_auc = compute_ranking_auc(
            rows, churned, lambda row: -row.last_listen_ts.timestamp()
        )
        assert (
            compute_ranking_auc(rows, churned, lambda row: row.churn_probability)
            >= recency_auc - 0.05
        )
        assert np.mean([row.churn_probability for row in rows]) == pytest.approx(
            len(churned) / len(rows), abs=0.2
        )


@on("awkward", "small", "medium")
def test_upgrade_propensity_is_calibrated_and_comparable_to_activity_baseline(
    spark, data_dir
):
    rows = queries.upgrade_propensity(spark, data_dir).collect()
    free_members_sql = f"""
        SELECT user_id, count(*) FILTER (ts >= '{CUTOFF - timedelta(days=28)}') FROM page_view_events
        WHERE user_id <> 0 AND {TRAINING_PERIOD_FILTER} GROUP BY 1
        HAVING last(level ORDER BY ts, level) FILTER (level IN ('free', 'paid')) = 'free'"""
    assert_rows_equal([row[:2] for row in rows], fetch_rows(data_dir, free_members_sql))
    assert all(0 <= row.upgrade_probability <= 1 for row in rows)

    submitted = fetch_rows(
        data_dir,
        f"SELECT user_id FROM page_view_events WHERE page = 'Submit Upgrade' AND {HOLDOUT_PERIOD_FILTER}",
    )
    upgraded = {row.user_id for row in rows} & {user for (user,) in submitted}
    if can_evaluate(data_dir, 30 <= len(upgraded) <= len(rows) - 30):
        activity_auc = compute_ranking_auc(rows, upgraded, lambda row: row.recent_views)
        assert (
            compute_ranking_auc(rows, upgraded, lambda row: row.upgrade_probability)
            >= activity_auc - 0.07
        )
        assert 0.5 <= sum(row.upgrade_probability for row in rows) / len(upgraded) <= 2


@on("awkward", "small", "medium")
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = queries.hourly_plays_forecast(spark, data_dir).collect()
    hourly_sql = """SELECT (state, date_trunc('hour', ts::TIMESTAMP)), count(*) FROM (SELECT DISTINCT * FROM listen_events)
                WHERE state IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""
    plays = Counter(dict(fetch_rows(data_dir, hourly_sql)))
    states = {state for state, hour in plays if hour < CUTOFF}
    hours = [CUTOFF + timedelta(hours=offset) for offset in range(168)]
    expected = [
        (state, hour, plays[state, hour - timedelta(days=7)])
        for state in states
        for hour in hours
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_plays < math.inf for row in rows)

    actual = np.array([plays[row.state, row.hour_start] for row in rows])
    if can_evaluate(data_dir, actual.sum() >= 500):
        naive_rmse = root_mean_square(actual - [row.last_week_plays for row in rows])
        assert (
            root_mean_square(actual - [row.forecast_plays for row in rows])
            <= 0.9 * naive_rmse
        )


@on("awkward", "tiny", "small", "medium")
def test_audio_clusters_converge_and_have_lower_inertia_than_tempo_bins(
    spark, data_dir
):
    rows = sorted(queries.song_audio_clusters(spark, data_dir).collect())
    songs = fetch_rows(
        data_dir,
        """SELECT song_id, max(tempo), max(loudness), max(duration), max(key_confidence) FROM songs
           WHERE song_id IS NOT NULL AND tempo > 0 AND duration > 0
             AND isfinite(tempo) AND isfinite(loudness) AND isfinite(duration) AND isfinite(key_confidence)
           GROUP BY 1 ORDER BY 1""",
    )
    assert [row.song_id for row in rows] == [entry[0] for entry in songs]

    points = np.array([entry[1:] for entry in songs])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(min(8, len(np.unique(points, axis=0)))))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.allclose([row.distance for row in rows], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97

    tempo_bins = np.array_split(
        points[np.argsort(points[:, 0], kind="stable")], min(8, len(points))
    )
    assert (
        np.sum(assigned_distances**2)
        <= sum(np.sum((group - group.mean(axis=0)) ** 2) for group in tempo_bins) + 1e-9
    )


@pytest.mark.parametrize("step", [1.0, 1e300])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, step):
    audio_features = {"loudness": -0.1, "duration": 200.0, "key_confidence": 0.1}
    songs = [
        song(song_id=f"S{i}", tempo=100.0 + i % 3 * step, **audio_features)
        for i in range(30)
    ]
    clusters = catalog.cluster_by_audio_features(make_df(spark, "songs", songs))
    assert_rows_equal(clusters, [(f"S{i}", i % 3, 0.0) for i in range(30)])


@on("awkward", "small", "medium")
def test_hotness_estimate_beats_mean_baseline_on_held_out_songs(spark, data_dir):
    rows = queries.song_hotness_estimate(spark, data_dir).collect()
    labels_sql = """SELECT song_id, max(song_hotness) FILTER (song_hotness BETWEEN 0 AND 1) FROM songs
                 WHERE song_id IS NOT NULL GROUP BY 1"""
    assert_rows_equal([row[:2] for row in rows], fetch_rows(data_dir, labels_sql))
    assert all(
        row.held_out == (hashlib.md5(row.song_id.encode()).hexdigest()[0] in "012")
        for row in rows
    )
    assert all(0 <= row.estimated_hotness <= 1 for row in rows)

    labeled = [row for row in rows if row.known_hotness is not None]
    held_out = [row for row in labeled if row.held_out]
    if can_evaluate(data_dir, len(held_out) >= 50):
        train_mean = np.mean([row.known_hotness for row in labeled if not row.held_out])
        rmse = root_mean_square(
            row.known_hotness - row.estimated_hotness for row in held_out
        )
        relative_rmse = rmse / root_mean_square(
            row.known_hotness - train_mean for row in held_out
        )
        assert relative_rmse <= (0.9 if len(held_out) >= 500 else 0.95)


def test_held_out_labels_do_not_leak_into_hotness_estimate(spark, tiny_dir):
    data = Dataset(spark, tiny_dir)
    masked = data.songs.withColumn(
        "song_hotness", F.when(F.md5("song_id") >= "3", F.col("song_hotness"))
    )
    with_labels, without_labels = (
        catalog.estimate_hotness(songs, data.listens) for songs in (data.songs, masked)
    )
    assert_rows_equal(
        with_labels.drop("known_hotness"), without_labels.drop("known_hotness")
    )


MODELS = {
    "recommendations": lambda listens, views: recommendations.recommend_songs(
        listens, CUTOFF
    ),
    "next_songs": lambda listens, views: recommendations.predict_next_songs(
        listens, CUTOFF
    ),
    "embeddings": lambda listens, views: embeddings.embed_songs(listens, CUTOFF).select(
        "artist", "song", F.posexplode("embedding")
    ),
    "churn": lambda listens, views: propensity.predict_churn(listens, views, CUTOFF),
    "upgrades": lambda listens, views: propensity.predict_upgrades(views, CUTOFF),
    "forecast": lambda listens, views: forecast.forecast_plays(listens, CUTOFF),
}


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_models_ignore_events_at_or_after_cutoff(spark, tiny_dir, model):
    data = Dataset(spark, tiny_dir)
    assert_rows_equal(
        model(data.listens, data.page_views),
        model(
            data.listens.filter(TRAINING_PERIOD_FILTER),
            data.page_views.filter(TRAINING_PERIOD_FILTER),
        ),
    )


def test_injected_bots_get_highest_anomaly_scores(spark, small_dir):
    # Both accounts are synthetic: one plays a song on repeat nonstop, the other is hit by a brute-force login attack.
    start = at("11-01 00:00")
    data = Dataset(spark, small_dir)
    bot_listens = [
        make_listen(None, user_id=-1, ts=start + timedelta(minutes=3 * i))
        for i in range(2000)
    ]
    failed_logins = [
        make_listen(None, user_id=-2, ts=start + timedelta(seconds=i), success=False)
        for i in range(5000)
    ]
    scores = anomalies.score_accounts(
        data.listens.unionByName(make_df(spark, "listen_events", bot_listens)),
        data.logins.unionByName(make_df(spark, "auth_events", failed_logins)),
    ).collect()

    flagged = {row.user_id: row.main_reason for row in scores if row.needs_review}
    assert max(scores, key=lambda row: row.anomaly_score).user_id == -1
    assert flagged[-1] == "plays_per_song" and flagged[-2] == "failed_logins"


@on("small", "medium")
def test_review_flags_agree_with_similar_listeners_and_failed_login_alerts(
    spark, data_dir
):
    suspicious_users = {
        user
        for pair in fetch_rows(data_dir, ALL_SIMILAR_LISTENERS_SQL)
        for user in pair[:2]
    }
    suspicious_users |= {
        alert[0] for alert in fetch_rows(data_dir, STREAM_FAILED_LOGIN_ALERTS_SQL)
    }
    scores = queries.listening_anomaly_scores(spark, data_dir).collect()
    assert (
        np.mean([row.needs_review for row in scores if row.user_id in suspicious_users])
        >= 0.5
    )
    assert (
        np.mean(
            [row.needs_review for row in scores if row.user_id not in suspicious_users]
        )
        <= 0.02
    )
