"""Member activity, retention and engagement reports.

Listens are aggregated to one row per member per day or week before any window function runs. This bounds each
window partition by the date range, regardless of how many events a member has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import has_valid_duration, is_member, all_not_null
from playlake.functions.time import week_start

_ROLLING_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}

# Registration timestamps after 2100-01-01 (in epoch milliseconds) are treated as invalid.
_MAX_REGISTRATION_MS = 4_102_444_800_000


def active_days(listens: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `day`) pairs in member listens."""
    return (
        listens.filter(is_member() & all_not_null("ts"))
        .select("user_id", F.to_date("ts").alias("day"))
        .distinct()
    )


def rolling_active_users(listens: DataFrame) -> DataFrame:
    """Compute exact distinct member counts for each day and its trailing 7-day and 28-day windows.

    On any date, a member is counted only through their latest active day. It is therefore enough to count members
    by active day and days until their next one, then explode that small aggregate over the dates it covers.
    """
    max_window_days = max(_ROLLING_DAYS.values())
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = active_days(listens).withColumn(
        "stays_latest", F.least(F.datediff(next_day, "day"), F.lit(max_window_days))
    )
    return (
        intervals.groupBy("day", "stays_latest")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stays_latest") - 1)))
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *[
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
                for name, days in _ROLLING_DAYS.items()
            ]
        )
        .filter(all_not_null("daily_users"))
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def cohort_retention(listens: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that is active in each week from registration onward."""
    valid_registration = F.when(
        F.col("registration").between(0, _MAX_REGISTRATION_MS), F.col("registration")
    )
    user_window = Window.partitionBy("user_id")
    member_weeks = (
        listens.filter(is_member())
        .groupBy("user_id", week_start("ts").alias("week"))
        .agg(F.min(valid_registration).alias("registration"))
        .select(
            week_start(
                F.timestamp_millis(F.min("registration").over(user_window))
            ).alias("cohort_week"),
            "week",
            (F.row_number().over(user_window.orderBy("week")) == 1).alias(
                "is_first_row"
            ),
        )
    )
    cohort_counts = (
        member_weeks.filter(all_not_null("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("is_first_row").alias("members"),
        )
        .withColumn(
            "cohort_size", F.sum("members").over(Window.partitionBy("cohort_week"))
        )
    )
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return cohort_counts.filter(F.col("week_no") >= 0).select(
        "cohort_week", "week_no", "cohort_size", "active_users", retention
    )


def listening_streaks(listens: DataFrame) -> DataFrame:
    """Return each member's number of consecutive-day listening streaks, longest streak and longest gap."""
    user_window = Window.partitionBy("user_id")
    streaks = (
        active_days(listens)
        .withColumn(
            "streak",
            F.unix_date("day") - F.row_number().over(user_window.orderBy("day")),
        )
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .withColumn(
            "break",
            F.datediff("start", F.lag("end").over(user_window.orderBy("start"))) - 1,
        )
    )
    longest_streak = F.min(F.struct(-F.col("days"), "start", "end"))
    return streaks.groupBy("user_id").agg(
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        longest_streak["start"].alias("longest_start"),
        longest_streak["end"].alias("longest_end"),
        F.max("break").alias("longest_break"),
    )


def user_listening_profile(listens: DataFrame) -> DataFrame:
    """Summarize each member's listening volume, distinct artists and top artist, after dropping exact duplicates."""
    plays = (
        listens.filter(is_member() & all_not_null("ts"))
        .distinct()
        .withColumn("day", F.to_date("ts"))
    )
    aggregates = plays.groupingSets(
        [["user_id", "day"], ["user_id", "artist"]], "user_id", "day", "artist"
    ).agg(
        F.count("*").alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.when(has_valid_duration(), F.col("duration")).otherwise(0)).alias(
            "seconds"
        ),
    )

    def sum_over_days(column: str) -> Column:
        return F.sum(F.when(all_not_null("day"), F.col(column)))

    top_artist = F.min(
        F.when(all_not_null("artist"), F.struct(-F.col("plays"), "artist", "plays"))
    )
    return aggregates.groupBy("user_id").agg(
        sum_over_days("plays").alias("plays"),
        F.count("day").alias("active_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (sum_over_days("seconds") / 60).alias("minutes"),
        F.count("artist").alias("artists"),
        top_artist["artist"].alias("top_artist"),
        F.zeroifnull(top_artist["plays"]).alias("top_artist_plays"),
    )
