"""Approximate aggregations using bounded-size sketches that can be merged in any order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import SESSION_KEY, SONG_KEY, is_member, all_not_null
from playlake.functions.time import seconds_between, week_start
from playlake.operators.ranking import top

# Sketches with 2^14 entries have a standard error of 0.8%, so a 5% error is about six standard deviations.
_LOG_SKETCH_SIZE = 14

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_daily_member_sketches(listens: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active members per `day` and `state`."""
    return (
        listens.filter(is_member() & all_not_null("ts"))
        .groupBy(F.to_date("ts").alias("day"), "state")
        .agg(F.hll_sketch_agg("user_id", _LOG_SKETCH_SIZE).alias("members"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per day, week and month, by state and overall, from `build_daily_member_sketches`."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": F.trunc("day", "month"),
    }
    grouping_keys = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start.alias("period_start"),
            F.lit(all_states).alias("all_states"),
            F.when(F.lit(not all_states), F.col("state")).alias("state"),
        )
        for grain, period_start in period_starts.items()
        for all_states in (False, True)
    ]
    return (
        sketches.select(F.inline(F.array(*grouping_keys)), "members")
        .groupBy("grain", "period_start", "all_states", "state")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("users"))
    )


def build_artist_audience_sketches(
    listens: DataFrame, num_artists: int = 50
) -> DataFrame:
    """Build a theta sketch of member listeners for each of the most played artists, ranked by `position`."""
    member_listens = listens.filter(is_member() & all_not_null("artist")).select(
        "artist", "user_id"
    )
    top_artists = top(
        member_listens.groupBy("artist").count(),
        [F.desc("count"), "artist"],
        num_artists,
    )
    return (
        member_listens.join(F.broadcast(top_artists), "artist")
        .groupBy("position", "artist")
        .agg(F.theta_sketch_agg("user_id", _LOG_SKETCH_SIZE).alias("members"))
    )


def estimate_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each artist pair from `build_artist_audience_sketches`."""
    other_sketches = sketches.toDF("other_position", "other_artist", "other_members")
    pairs = (
        sketches.filter(F.col("position") > 1)
        .withColumn(
            "other_position", F.explode(F.sequence(F.lit(1), F.col("position") - 1))
        )
        .join(other_sketches, "other_position")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("members", "other_members", _LOG_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("members", "other_members")
    )
    return pairs.select(
        F.least("artist", "other_artist").alias("artist_a"),
        F.greatest("artist", "other_artist").alias("artist_b"),
        union_size.alias("either_listeners"),
        F.least(intersection_size, union_size).alias("shared_listeners"),
    )


def find_heavy_hitter_songs(listens: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the songs with at least `min_share` of all plays, using memory independent of catalog size.

    A frequent-items sketch with 2 / `min_share` counters yields a superset of the heavy hitters. A second pass
    counts only those candidates, so the play counts are exact.
    """
    plays = listens.filter(all_not_null(*SONG_KEY)).select(
        *SONG_KEY, F.xxhash64(*SONG_KEY).alias("song_hash")
    )
    candidates = plays.freqItems(["song_hash"], min_share / 2).select(
        F.explode("song_hash_freqItems").alias("suspect")
    )

    def null_unless_candidate(column: str) -> Column:
        return F.when(all_not_null("suspect"), F.col(column)).alias(column)

    # Non-candidate songs collapse into a single null-key group, so they still count toward `total_plays`.
    counts = (
        plays.join(
            F.broadcast(candidates), F.col("song_hash") == F.col("suspect"), "left"
        )
        .groupBy(*map(null_unless_candidate, SONG_KEY))
        .agg(F.count("*").alias("plays"))
        .withColumn("total_plays", F.sum("plays").over(Window.partitionBy()))
    )
    return counts.filter(
        all_not_null(*SONG_KEY) & (F.col("plays") / F.col("total_plays") >= min_share)
    )


def session_length_quantiles(page_views: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session length per week, separately for guests and members."""
    sessions = (
        page_views.filter(all_not_null(*SESSION_KEY, "ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            week_start(F.min("ts")).alias("week_start"),
            seconds_between(F.min("ts"), F.max("ts")).alias("seconds"),
        )
    )
    quantiles = F.percentile_approx("seconds", list(_QUANTILES.values()), 10_000)
    return sessions.groupBy(
        "week_start", F.when(is_member(), "member").otherwise("guest").alias("audience")
    ).agg(
        F.count("*").alias("sessions"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
    )
