"""Entry points for the discovery jobs, each of which runs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.discovery import accounts, artists, flow
from playlake.sources.dataset import Dataset


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar artists for each artist, for 'fans also like' lists."""
    return artists.find_related_artists(Dataset(spark, data_dir).listens)


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_sessions: int = 10
) -> DataFrame:
    """Find small sets of artists that are frequently played in the same session."""
    return artists.find_frequent_artist_sets(
        Dataset(spark, data_dir).listens, min_sessions
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that co-occur in sessions."""
    return artists.detect_artist_communities(Dataset(spark, data_dir).listens)


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank on the song transition graph."""
    return flow.compute_song_pagerank(Dataset(spark, data_dir).listens)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose consecutive locations imply an impossible travel speed."""
    dataset = Dataset(spark, data_dir)
    return accounts.impossible_travel(dataset.listens, dataset.logins)


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that play nearly the same songs."""
    return accounts.find_similar_listeners(Dataset(spark, data_dir).listens)
