"""The artist, song, location and calendar dimensions."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.keys import format_double, surrogate_key
from playlake.functions.text import clean_artist_name
from playlake.functions.time import (
    SECONDS_PER_HOUR,
    day_of_week,
    epoch_seconds,
    timestamp_literal,
    is_weekend,
)
from playlake.plans.user_history import build_dim_users

DIM_USERS = "dim_users"
DIM_ARTISTS = "dim_artists"
DIM_SONGS = "dim_songs"
DIM_LOCATION = "dim_location"
DIM_DATETIME = "dim_datetime"

# The five dimensions, keyed by table name.
Dimensions = dict[str, DataFrame]

NOT_AVAILABLE = "NA"

# The unknown-member placeholder row for each dimension that has one.
UNKNOWN_MEMBERS = {
    DIM_ARTISTS: {
        "artist_id": "N" * 15,
        "latitude": 0.0,
        "longitude": 0.0,
        "location": "NA",
        "name": "NA",
    },
    DIM_SONGS: {
        "song_id": "N" * 19,
        "artist_name": "NA",
        "duration": 0.0,
        "musical_key": -1,
        "key_confidence": -1.0,
        "loudness": -1.0,
        "song_hotness": -1.0,
        "tempo": -1.0,
        "title": "NA",
        "release_year": 0,
    },
    DIM_LOCATION: {
        "city": "NA",
        "state_code": "NA",
        "state_name": "NA",
        "latitude": 0.0,
        "longitude": 0.0,
    },
}


class Calendar(NamedTuple):
    """The first and last hour of the calendar dimension, in UTC. Listens outside this range get a null date key."""

    first_hour: datetime = datetime(2023, 10, 1)
    last_hour: datetime = datetime(2024, 12, 31)


DEFAULT_CALENDAR = Calendar()


def build_dimensions(
    listens: DataFrame,
    songs: DataFrame,
    state_codes: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Dimensions:
    """Build all five dimensions."""
    return {
        DIM_USERS: build_dim_users(listens),
        DIM_ARTISTS: build_dim_artists(songs),
        DIM_SONGS: build_dim_songs(songs),
        DIM_LOCATION: build_dim_location(listens, state_codes),
        DIM_DATETIME: build_dim_datetime(listens.sparkSession, calendar),
    }


def build_dim_artists(songs: DataFrame) -> DataFrame:
    """Build one row per raw artist name, taking the max of the ID and of each location column across their songs."""
    artists = (
        songs.groupBy("artist_name")
        .agg(
            F.max("artist_id").alias("artist_id"),
            *[
                F.max(f"artist_{name}").alias(name)
                for name in ("latitude", "longitude", "location")
            ],
        )
        .withColumn("name", clean_artist_name("artist_name"))
    )
    return _with_unknown_member(artists, DIM_ARTISTS).select(
        surrogate_key("artist_id").alias("artist_key"), "*"
    )


def build_dim_songs(songs: DataFrame) -> DataFrame:
    """Build one row per song catalog record, with its audio features. Duplicates are preserved."""
    cleaned = songs.withColumn("artist_name", clean_artist_name("artist_name"))
    return _with_unknown_member(cleaned, DIM_SONGS).select(
        surrogate_key("song_id").alias("song_key"), "*"
    )


def build_dim_location(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Build one row per distinct listen location."""
    return build_location_rows(get_distinct_locations(listens, state_codes))


def get_distinct_locations(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return the distinct listen locations. Unmatched states all map to 'NA', hence the second `distinct`."""
    locations = listens.select(
        "city", "state", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    ).distinct()
    return (
        with_state_name(locations, state_codes)
        .select(*UNKNOWN_MEMBERS[DIM_LOCATION])
        .distinct()
    )


def build_location_rows(locations: DataFrame) -> DataFrame:
    """Build the location dimension from the output of `get_distinct_locations`."""
    key = _location_key(*map(F.col, ("latitude", "longitude", "city", "state_name")))
    return _with_unknown_member(locations, DIM_LOCATION).select(
        key.alias("location_key"), "*"
    )


def with_state_name(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add `state_code` and `state_name` by looking up `state`; both default to 'NA' without an exact match."""
    joined = df.join(state_codes, F.col("state") == F.col("state_code"), "left")
    return joined.fillna(NOT_AVAILABLE, ["state_code", "state_name"])


def build_dim_datetime(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build one row per calendar hour, keyed by epoch seconds. Weeks are ISO weeks."""
    keys = spark.range(
        epoch_seconds(calendar.first_hour),
        epoch_seconds(calendar.last_hour) + 1,
        SECONDS_PER_HOUR,
        1,
    )
    return keys.select(*calendar_attributes(F.timestamp_seconds("id")))


def outside_calendar(
    listens: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the listens outside the calendar range. These never appear on the dashboard."""
    end = calendar.last_hour + timedelta(hours=1)
    return listens.filter(
        (F.col("ts") < timestamp_literal(calendar.first_hour))
        | (F.col("ts") >= timestamp_literal(end))
    )


def calendar_attributes(hour: Column) -> list[Column]:
    """Return the calendar dimension columns for the hour starting at `hour`."""
    return [
        F.unix_seconds(hour).alias("date_key"),
        hour.alias("date_hour"),
        day_of_week(hour).alias("day_of_week"),
        F.dayofmonth(hour).alias("day_of_month"),
        F.weekofyear(hour).alias("week_of_year"),
        F.month(hour).alias("month"),
        F.year(hour).alias("year"),
        is_weekend(day_of_week(hour)).alias("weekend_flag"),
    ]


def unknown_key(dim_name: str) -> Column:
    """Return the surrogate key of a dimension's unknown member."""
    member = {name: F.lit(value) for name, value in UNKNOWN_MEMBERS[dim_name].items()}
    if dim_name == DIM_LOCATION:
        return _location_key(
            member["latitude"],
            member["longitude"],
            member["city"],
            member["state_name"],
        )
    return surrogate_key(member["artist_id" if dim_name == DIM_ARTISTS else "song_id"])


def _location_key(
    latitude: Column, longitude: Column, city: Column, state_name: Column
) -> Column:
    return surrogate_key(
        format_double(latitude), format_double(longitude), city, state_name
    )


def _with_unknown_member(df: DataFrame, dim_name: str) -> DataFrame:
    member = UNKNOWN_MEMBERS[dim_name]
    unknown = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(member[name]).alias(name) for name in member]
    )
    return df.select(*member).unionByName(unknown)
