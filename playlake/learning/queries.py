"""Job entry points that train and apply each model on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlake.learning import (
    anomalies,
    catalog,
    embeddings,
    forecast,
    propensity,
    recommendations,
)
from playlake.sources.dataset import Dataset

# Training cutoff (UTC). Events at or after this time are held out for evaluation.
CUTOFF = datetime(2024, 12, 12)


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unheard songs for each member."""
    return recommendations.recommend_songs(Dataset(spark, data_dir).listens, cutoff)


def next_song_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the five songs most likely to follow each song."""
    return recommendations.predict_next_songs(Dataset(spark, data_dir).listens, cutoff)


def song_embeddings(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute song embeddings in which songs played together have similar vectors."""
    return embeddings.embed_songs(Dataset(spark, data_dir).listens, cutoff)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each member's probability of having no listens in the next two weeks."""
    dataset = Dataset(spark, data_dir)
    return propensity.predict_churn(dataset.listens, dataset.page_views, cutoff)


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each free-tier member's probability of upgrading in the next two weeks."""
    return propensity.predict_upgrades(Dataset(spark, data_dir).page_views, cutoff)


def hourly_plays_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast next week's plays per state and hour."""
    return forecast.forecast_plays(Dataset(spark, data_dir).listens, cutoff)


def song_audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into eight clusters by their audio features."""
    return catalog.cluster_by_audio_features(Dataset(spark, data_dir).songs)


def song_hotness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a popularity rating for every song, including those the provider did not rate."""
    dataset = Dataset(spark, data_dir)
    return catalog.estimate_hotness(dataset.songs, dataset.listens)


def listening_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account from its listening and login activity."""
    dataset = Dataset(spark, data_dir)
    return anomalies.score_accounts(dataset.listens, dataset.logins)
