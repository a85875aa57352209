"""Song and artist popularity reports by week, location and audience segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import SONG_KEY, finite_or_null, all_not_null
from playlake.functions.geo import great_circle_km, is_valid_position
from playlake.functions.text import clean_artist_name
from playlake.functions.time import week_start
from playlake.operators.joins import skew_join
from playlake.operators.ranking import top_k_per_group
from playlake.plans.dimensions import with_state_name
from playlake.workspace import materialize

_SONG_KEYS = ("artist_name", "song")
_SONG_WEEK_KEYS = ("week_start", *_SONG_KEYS)
_STATE_COLUMNS = ("state_code", "state_name")


def weekly_song_chart(listens: DataFrame, size: int = 40) -> DataFrame:
    """Return each week's top songs with their previous week's position and cumulative weeks on the chart."""
    valid_listens = listens.filter(all_not_null("ts", *SONG_KEY)).select(
        week_start("ts").alias("week_start"), _artist_name("artist"), "song", "user_id"
    )
    counts = materialize(
        valid_listens.groupBy(*_SONG_WEEK_KEYS).agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    chart = materialize(
        top_k_per_group(counts, ["week_start"], [F.desc("plays"), *_SONG_KEYS], size)
    )
    weeks_on_chart = F.row_number().over(
        Window.partitionBy(*_SONG_KEYS).orderBy("week_start")
    )
    return chart.join(
        _get_previous_positions(chart, counts), list(_SONG_WEEK_KEYS), "left"
    ).select(
        "week_start",
        "position",
        *_SONG_KEYS,
        "plays",
        "listeners",
        "previous_position",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def _get_previous_positions(chart: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each entry's previous-week position by counting songs ranked at or above it, avoiding a full sort."""
    sort_key = F.struct((-F.col("plays")).alias("fewer"), *_SONG_KEYS)
    previous_week_keys = chart.select(
        F.date_sub("week_start", 7).alias("week_start"), *_SONG_KEYS
    )
    entries = skew_join(
        counts, previous_week_keys, _SONG_WEEK_KEYS, "left_semi"
    ).select("week_start", F.col("plays").alias("entry_plays"), sort_key.alias("entry"))
    ranks_at_or_above = (F.col("plays") >= F.col("entry_plays")) & (
        sort_key <= F.col("entry")
    )
    ranks = (
        skew_join(counts, entries, ["week_start"], where=ranks_at_or_above)
        .groupBy("week_start", "entry")
        .count()
    )
    return ranks.select(
        F.date_add("week_start", 7).alias("week_start"),
        "entry.artist_name",
        "entry.song",
        F.col("count").cast("int").alias("previous_position"),
    )


def top_artists_by_state(
    listens: DataFrame, state_codes: DataFrame, k: int = 5
) -> DataFrame:
    """Return each state's top `k` artists with their share of its plays and the lift over their overall share."""
    raw_counts = (
        listens.filter(all_not_null("artist")).groupBy("state", "artist").count()
    )
    counts = materialize(
        with_state_name(raw_counts, state_codes)
        .groupBy(*_STATE_COLUMNS, _artist_name("artist"))
        .agg(F.sum("count").alias("plays"))
    )
    state_share = F.col("plays") / F.col("state_plays")
    overall_share = F.col("artist_plays") / counts.agg(F.sum("plays")).scalar()
    return (
        top_k_per_group(counts, _STATE_COLUMNS, [F.desc("plays"), "artist_name"], k)
        .join(
            counts.groupBy(*_STATE_COLUMNS).agg(F.sum("plays").alias("state_plays")),
            list(_STATE_COLUMNS),
        )
        .join(
            counts.groupBy("artist_name").agg(F.sum("plays").alias("artist_plays")),
            "artist_name",
        )
        .withColumns({"share": state_share, "lift": state_share / overall_share})
        .select(*_STATE_COLUMNS, "position", "artist_name", "plays", "share", "lift")
    )


def audio_taste_by_segment(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute plays, mean tempo and mean loudness by gender, level and release decade for songs in the catalog."""
    year = F.max(F.when(F.col("release_year") > 0, F.col("release_year")))
    features = songs.groupBy(
        _artist_name("artist_name"), F.col("title").alias("song")
    ).agg(
        (year - year % 10).alias("decade"),
        F.max(finite_or_null("tempo", above=0)).alias("tempo"),
        F.max(finite_or_null("loudness")).alias("loudness"),
    )
    counts = (
        listens.filter(all_not_null(*SONG_KEY))
        .groupBy("gender", "level", _artist_name("artist"), "song")
        .count()
    )

    def weighted_mean(name: str) -> Column:
        return (
            F.sum(F.col(name) * F.col("count"))
            / F.sum(F.when(all_not_null(name), F.col("count")))
        ).alias(name)

    segments = (
        skew_join(counts, features, _SONG_KEYS)
        .groupBy("gender", "level", "decade")
        .agg(
            F.sum("count").alias("plays"),
            weighted_mean("tempo"),
            weighted_mean("loudness"),
        )
    )
    return segments.select(
        "gender",
        "level",
        "decade",
        "plays",
        (
            F.col("plays") / F.sum("plays").over(Window.partitionBy("gender", "level"))
        ).alias("share"),
        F.col("tempo").alias("mean_tempo"),
        F.col("loudness").alias("mean_loudness"),
    )


def artist_audience_reach(
    listens: DataFrame, songs: DataFrame, local_km: float = 500
) -> DataFrame:
    """Summarize artist-to-listener distance per artist, using only listens and artists with valid coordinates."""
    artist_locations = (
        songs.filter(is_valid_position("artist_latitude", "artist_longitude"))
        .groupBy(_artist_name("artist_name"))
        .agg(
            F.max("artist_latitude").alias("home_lat"),
            F.max("artist_longitude").alias("home_lon"),
        )
    )
    play_counts = (
        listens.filter(is_valid_position("lat", "lon"))
        .groupBy(_artist_name("artist"), "lat", "lon")
        .count()
    )
    return (
        skew_join(play_counts, artist_locations, ["artist_name"])
        .withColumn("km", great_circle_km("home_lat", "home_lon", "lat", "lon"))
        .groupBy("artist_name")
        .agg(
            F.sum("count").alias("plays"),
            F.sum(F.when(F.col("km") <= local_km, F.col("count")).otherwise(0)).alias(
                "local_plays"
            ),
            (F.sum(F.col("km") * F.col("count")) / F.sum("count")).alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )


def _artist_name(column: str) -> Column:
    return clean_artist_name(column).alias("artist_name")
