"""Playback reports: listening heatmap, skip rates and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import (
    SESSION_KEY,
    SONG_KEY,
    has_valid_duration,
    is_paid,
    all_not_null,
)
from playlake.functions.time import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    day_of_week,
    epoch_hour,
    is_weekend,
    seconds_between,
)
from playlake.operators.ordered import with_next_timestamp


def listening_heatmap(listens: DataFrame) -> DataFrame:
    """Count plays and listeners for each of the week's 168 hours, filling hours without listens with zeros."""
    counts = (
        listens.filter(all_not_null("ts"))
        .groupBy((day_of_week("ts") * 24 + F.hour("ts")).alias("cell"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(is_paid()).alias("paid_plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    hour_spine = listens.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF(
        "cell"
    )
    weekday = F.floor(F.col("cell") / 24).cast("int")
    return (
        hour_spine.join(counts, "cell", "left")
        .fillna(0)
        .select(
            weekday.alias("day_of_week"),
            (F.col("cell") % 24).cast("int").alias("hour"),
            is_weekend(weekday).alias("weekend_flag"),
            "plays",
            "paid_plays",
            "listeners",
            F.zeroifnull(
                F.try_divide("plays", F.sum("plays").over(Window.partitionBy()))
            ).alias("share"),
        )
    )


def song_skip_rates(listens: DataFrame, skip_seconds: float = 30) -> DataFrame:
    """Compute each song's skip rate, inferring play time from the start of the next song in the session."""
    plays = (
        listens.filter(all_not_null(*SESSION_KEY, "ts"))
        .select(*SESSION_KEY, "ts", *SONG_KEY, "duration")
        .distinct()
    )
    played_seconds = seconds_between("ts", "next_instant")
    skip_count = F.count_if(played_seconds < skip_seconds)
    return (
        with_next_timestamp(plays, SESSION_KEY, "ts", epoch_hour("ts"))
        .filter(all_not_null("next_instant", *SONG_KEY) & has_valid_duration())
        .groupBy(*SONG_KEY)
        .agg(
            F.count("*").alias("measured_plays"),
            skip_count.alias("skips"),
            (skip_count / F.count("*")).alias("skip_rate"),
            F.avg(F.least(played_seconds / F.col("duration"), F.lit(1.0))).alias(
                "mean_completion"
            ),
        )
    )


def peak_concurrent_plays(listens: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrent plays, the timestamp of the peak and the total seconds played.

    Uses a sweep line: each play emits +1 at its start and -1 at its end. A play that crosses an hour boundary is
    split there, so each hour is an independent window partition of at most 3600 rows.
    """
    plays = (
        listens.filter(all_not_null("ts") & has_valid_duration())
        .select(*SESSION_KEY, "ts", "duration")
        .distinct()
    )
    start = F.unix_seconds("ts")
    end = start + F.ceil("duration")
    next_hour = (epoch_hour("ts") + 1) * SECONDS_PER_HOUR
    endpoints = [
        (start, 1),
        (F.when(end > next_hour, next_hour), 1),
        (F.when(end != next_hour, end), -1),
    ]
    deltas = (
        plays.select(
            F.inline(
                F.array(
                    *[
                        F.struct(ts.alias("second"), F.lit(delta).alias("change"))
                        for ts, delta in endpoints
                    ]
                )
            )
        )
        .filter(all_not_null("second"))
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", F.col("second") - F.pmod("second", SECONDS_PER_HOUR))
    )

    hour_window = Window.partitionBy("hour").orderBy("second")
    interval_seconds = F.coalesce(
        F.lead("second").over(hour_window), F.col("hour") + SECONDS_PER_HOUR
    ) - F.col("second")
    hourly_peaks = (
        deltas.withColumns(
            {"load": F.sum("change").over(hour_window), "lasts": interval_seconds}
        )
        .groupBy("hour")
        .agg(
            F.timestamp_seconds("hour").alias("hour_start"),
            F.max("load").alias("peak_plays"),
            F.timestamp_seconds(
                F.min(F.struct(-F.col("load"), "second"))["second"]
            ).alias("peak_ts"),
            F.sum(F.col("load") * F.col("lasts")).alias("play_seconds"),
        )
    )
    return hourly_peaks.drop("hour")
