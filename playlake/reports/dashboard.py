"""Dashboard metrics.

Each metric takes a `plays` DataFrame: columns of the wide view, plus a `plays` column with the number of view rows
that each row represents. Build it from the published view with `with_unit_play_count`, or directly from the listens
and dimensions with `playlake.plans.wide.count_plays`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import finite_or_null, is_paid
from playlake.functions.time import SECONDS_PER_HOUR
from playlake.operators.ranking import top

SONG_KEYS = ("artist_name", "song_name")
DEMOGRAPHIC_COLUMNS = ("gender", "level", "state")
DRILL_DOWN_COLUMNS = ("state", "city", "level")


def with_unit_play_count(wide_view: DataFrame) -> DataFrame:
    """Add a `plays` column set to 1 so the wide view can be passed to the metric functions."""
    return wide_view.withColumn("plays", F.lit(1))


def most_played_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` songs by play count, breaking ties by artist and song name."""
    songs = plays.groupBy(*SONG_KEYS).agg(_sum_plays())
    return top(songs, [F.desc("plays"), *map(F.asc_nulls_last, SONG_KEYS)], k).select(
        "position", *songs.columns
    )


def active_users(
    plays: DataFrame, grains: Sequence[str] = ("hour", "day")
) -> DataFrame:
    """Count distinct listeners and plays per period at each grain. All guests count as a single listener."""
    hourly_plays = plays.groupBy("date_hour", "user_id").agg(_sum_plays())
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.date_trunc(grain, "date_hour").alias("period_start"),
        )
        for grain in grains
    ]
    return (
        hourly_plays.select(F.inline(F.array(*periods)), "user_id", "plays")
        .groupBy("grain", "period_start")
        .agg(F.count_distinct("user_id").alias("active_users"), _sum_plays())
    )


def user_demographics(
    plays: DataFrame, by: Sequence[str] = DEMOGRAPHIC_COLUMNS
) -> DataFrame:
    """Count listeners and plays per segment. A user who changed level or state counts in each of their segments."""
    return plays.groupBy(*by).agg(_count_listeners(), _sum_plays())


def plays_geo_rollup(plays: DataFrame) -> DataFrame:
    """Roll up plays, listeners and hours by state, city and level (depth 1 to 3), with a grand total (depth 0)."""
    seconds = F.sum(finite_or_null("song_duration", above=0) * F.col("plays")).alias(
        "seconds"
    )
    user_totals = plays.groupBy(*DRILL_DOWN_COLUMNS, "user_id").agg(
        _sum_plays(), seconds
    )
    totals = user_totals.rollup(*DRILL_DOWN_COLUMNS).agg(
        (len(DRILL_DOWN_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        _sum_plays(),
        _count_listeners(),
        (F.zeroifnull(F.sum("seconds")) / SECONDS_PER_HOUR).alias("hours"),
    )
    return totals.select("depth", *DRILL_DOWN_COLUMNS, "plays", "listeners", "hours")


def daily_metrics(plays: DataFrame) -> DataFrame:
    """Compute each day's plays, paid plays, listeners and top song in a single pass over the view."""
    plays_with_date = plays.withColumn("play_date", F.to_date("date_hour"))
    aggregates = plays_with_date.groupingSets(
        [["play_date", "user_id"], ["play_date", *SONG_KEYS]],
        "play_date",
        "user_id",
        *SONG_KEYS,
    ).agg(
        (F.grouping("user_id") == 1).alias("is_song"),
        _sum_plays(),
        F.sum(F.when(is_paid(), F.col("plays")).otherwise(0)).alias("paid_plays"),
    )

    names_nulls_last = [
        part
        for name in SONG_KEYS
        for part in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    sort_key = F.struct((-F.col("plays")).alias("fewer"), *names_nulls_last, "plays")
    daily_totals = aggregates.groupBy("play_date").agg(
        *[
            F.sum(F.when(F.col("is_song"), F.col(name))).alias(name)
            for name in ("plays", "paid_plays")
        ],
        F.count("user_id").alias("active_users"),
        F.min(F.when(F.col("is_song"), sort_key)).alias("top"),
    )
    top_song_fields = {
        "top_artist": "top.artist_name",
        "top_song": "top.song_name",
        "top_song_plays": "top.plays",
    }
    return daily_totals.withColumns(
        {name: F.col(field) for name, field in top_song_fields.items()}
    ).drop("top")


def _sum_plays() -> Column:
    return F.sum("plays").alias("plays")


def _count_listeners() -> Column:
    return F.count_distinct("user_id").alias("listeners")
