"""Artist co-occurrence within listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SESSION_KEY, all_not_null
from playlake.operators.baskets import (
    find_similar_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from playlake.operators.joins import skew_join
from playlake.operators.louvain import louvain
from playlake.workspace import materialize


def get_session_artists(listens: DataFrame) -> DataFrame:
    """Return each session's distinct artists as `item`, materialized because every caller reads them repeatedly."""
    session_artists = listens.filter(all_not_null(*SESSION_KEY, "artist")).select(
        *SESSION_KEY, F.col("artist").alias("item")
    )
    return materialize(session_artists.distinct())


def find_related_artists(
    listens: DataFrame, k: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return the top `k` related artists for each artist, ranked by the Jaccard similarity of their sessions."""
    similar_artists = find_similar_items(
        get_session_artists(listens), SESSION_KEY, min_sessions, k
    )
    return similar_artists.toDF(
        "artist", "position", "related_artist", "shared_sessions", "similarity"
    )


def find_frequent_artist_sets(
    listens: DataFrame, min_sessions: int = 10, max_size: int = 4
) -> DataFrame:
    """Find sets of two to `max_size` artists that co-occur in at least `min_sessions` sessions."""
    session_artists = get_session_artists(listens)
    total_sessions = session_artists.agg(F.count_distinct(*SESSION_KEY)).scalar()
    return find_frequent_itemsets(
        session_artists, SESSION_KEY, min_sessions, max_size
    ).select(
        F.col("items").alias("artists"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("sessions"),
        (F.col("baskets") / total_sessions).alias("support"),
    )


def detect_artist_communities(listens: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Detect Louvain communities of co-occurring artists, each named after its first artist in code-point order."""
    edges = find_frequent_pairs(
        get_session_artists(listens), SESSION_KEY, min_sessions
    ).toDF("source", "target", "weight")
    artists = louvain(edges).toDF("artist", "strength", "label")
    communities = artists.groupBy("label").agg(
        F.min("artist").alias("community"), F.count("*").alias("community_size")
    )
    return skew_join(artists, communities, ["label"]).drop("label")
