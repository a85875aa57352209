"""Detect accounts that may be shared, compromised or used to inflate play counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SONG_KEY, is_member, all_not_null
from playlake.functions.geo import great_circle_km, is_valid_position
from playlake.functions.time import SECONDS_PER_HOUR, epoch_hour, seconds_between
from playlake.operators.minhash import find_similar_sets
from playlake.operators.ordered import with_previous

_LOCATION_COLUMNS = ("ts", "lat", "lon")


def impossible_travel(
    listens: DataFrame, logins: DataFrame, min_km: float = 500, max_kmh: float = 900
) -> DataFrame:
    """Find members with consecutive events more than `min_km` apart that imply a speed above `max_kmh`."""
    is_unknown_location = (F.col("lat") == 0) & (F.col("lon") == 0)
    locations = (
        listens.select("user_id", *_LOCATION_COLUMNS)
        .unionByName(logins.select("user_id", *_LOCATION_COLUMNS))
        .filter(
            is_member()
            & all_not_null("ts")
            & is_valid_position("lat", "lon")
            & ~is_unknown_location
        )
        .distinct()
    )
    elapsed_hours = seconds_between("previous.ts", "ts") / SECONDS_PER_HOUR
    return (
        with_previous(
            locations,
            ["user_id"],
            _LOCATION_COLUMNS,
            epoch_hour("ts"),
            _LOCATION_COLUMNS,
        )
        .withColumn("km", great_circle_km("previous.lat", "previous.lon", "lat", "lon"))
        .filter(F.col("km") > F.greatest(F.lit(min_km), max_kmh * elapsed_hours))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("jumps"),
            F.max("km").alias("max_km"),
            F.min("ts").alias("first_jump_ts"),
            F.max("ts").alias("last_jump_ts"),
        )
    )


def find_similar_listeners(
    listens: DataFrame, min_similarity: float = 0.6, min_songs: int = 10
) -> DataFrame:
    """Use MinHash to find pairs of members whose sets of played songs have a high Jaccard similarity."""
    user_songs = (
        listens.filter(is_member() & all_not_null(*SONG_KEY))
        .select("user_id", *SONG_KEY)
        .distinct()
    )
    pairs = find_similar_sets(
        user_songs, "user_id", SONG_KEY, min_similarity, min_songs
    )
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")
