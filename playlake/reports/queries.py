"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.warehouse import materialize_dimensions
from playlake.plans.wide import count_plays
from playlake.reports import (
    audience,
    charts,
    dashboard,
    playback,
    sketches,
    subscriptions,
    visits,
)
from playlake.sources.dataset import Dataset
from playlake.workspace import materialize


def most_played_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the dashboard's top `k` songs by play count."""
    return dashboard.most_played_songs(
        _load_play_counts(spark, data_dir, *dashboard.SONG_KEYS), k
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's distinct listener counts per hour and per day."""
    return dashboard.active_users(
        _load_play_counts(spark, data_dir, "date_hour", "user_id")
    )


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's listener and play counts by gender, level and state."""
    return dashboard.user_demographics(
        _load_play_counts(spark, data_dir, *dashboard.DEMOGRAPHIC_COLUMNS, "user_id")
    )


def plays_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's rollup by state, city and level, including the grand total."""
    return dashboard.plays_geo_rollup(
        _load_play_counts(
            spark, data_dir, *dashboard.DRILL_DOWN_COLUMNS, "user_id", "song_duration"
        )
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 songs for each week."""
    return charts.weekly_song_chart(Dataset(spark, data_dir).listens)


def top_artists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's five most played artists."""
    dataset = Dataset(spark, data_dir)
    return charts.top_artists_by_state(dataset.listens, dataset.state_codes)


def audio_taste_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays, mean tempo and mean loudness by audience segment and release decade."""
    dataset = Dataset(spark, data_dir)
    return charts.audio_taste_by_segment(dataset.listens, dataset.songs)


def artist_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize artist-to-listener distance per artist."""
    dataset = Dataset(spark, data_dir)
    return charts.artist_audience_reach(dataset.listens, dataset.songs)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listening activity per member."""
    return audience.user_listening_profile(Dataset(spark, data_dir).listens)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members over rolling 1-day, 7-day and 28-day windows."""
    return audience.rolling_active_users(Dataset(spark, data_dir).listens)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by registration week."""
    return audience.cohort_retention(Dataset(spark, data_dir).listens)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's longest listening streak and longest gap between streaks."""
    return audience.listening_streaks(Dataset(spark, data_dir).listens)


def daily_subscriber_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's paid and free members and the transitions between those levels."""
    return subscriptions.daily_subscriber_base(Dataset(spark, data_dir).listens)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from first free play to first paid play."""
    return subscriptions.upgrade_funnel(Dataset(spark, data_dir).page_views)


def upgrade_last_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last song that members played before upgrading."""
    dataset = Dataset(spark, data_dir)
    return subscriptions.upgrade_last_song(dataset.page_views, dataset.listens)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return visits.session_summary(Dataset(spark, data_dir).page_views)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page-to-page transitions."""
    return visits.page_transitions(Dataset(spark, data_dir).page_views)


def page_upgrade_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches an upgrade from each page."""
    return visits.page_upgrade_probability(Dataset(spark, data_dir).page_views)


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and failed logins per day and platform."""
    dataset = Dataset(spark, data_dir)
    return visits.client_error_rates(dataset.page_views, dataset.logins)


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by day of week and hour."""
    return playback.listening_heatmap(Dataset(spark, data_dir).listens)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate."""
    return playback.song_skip_rates(Dataset(spark, data_dir).listens)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour."""
    return playback.peak_concurrent_plays(Dataset(spark, data_dir).listens)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per day and state, then estimate daily, weekly and monthly active members."""
    member_sketches = materialize(
        sketches.build_daily_member_sketches(Dataset(spark, data_dir).listens),
        "member_sketches",
    )
    return sketches.estimate_active_users(member_sketches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch for each of the 50 most played artists, then estimate pairwise audience overlap."""
    audience_sketches = materialize(
        sketches.build_artist_audience_sketches(Dataset(spark, data_dir).listens),
        "audience_sketches",
    )
    return sketches.estimate_audience_overlap(audience_sketches)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the songs with at least 0.2% of all plays."""
    return sketches.find_heavy_hitter_songs(Dataset(spark, data_dir).listens)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles per week."""
    return sketches.session_length_quantiles(Dataset(spark, data_dir).page_views)


def _load_play_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return count_plays(dataset.listens, materialize_dimensions(dataset), columns)
