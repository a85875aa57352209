"""Subscriber base and upgrade conversion reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import (
    FREE,
    PAID,
    SONG_KEY,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_member,
    is_paid,
    is_play,
    all_not_null,
)
from playlake.functions.time import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    epoch_hour,
    hours,
    seconds_between,
    week_start,
)
from playlake.operators.joins import salted_join, skew_join, union_all
from playlake.operators.ordered import with_previous, with_running_aggregates


def daily_subscriber_base(listens: DataFrame) -> DataFrame:
    """Count daily new users, upgrades and downgrades, with end-of-day totals of paid and free members."""
    observations = (
        listens.filter(
            is_member() & all_not_null("ts") & F.col("level").isin(FREE, PAID)
        )
        .groupBy("user_id", "ts")
        .agg(F.bool_or(is_paid()).alias("paid"))
    )
    paid = F.col("paid")
    was_paid = F.col("previous.paid")
    daily_changes = (
        with_previous(observations, ["user_id"], ["ts"], epoch_hour("ts"), ["paid"])
        .groupBy(F.to_date("ts").alias("activity_date"))
        .agg(
            F.count_if(was_paid.isNull()).alias("new_users"),
            F.count_if(paid & ~was_paid).alias("upgrades"),
            F.count_if(~paid & was_paid).alias("downgrades"),
            F.count_if(paid & was_paid.isNull()).alias("new_paid"),
        )
    )
    # An unpartitioned window is safe here because the data is already aggregated to one row per date.
    running_window = Window.orderBy("activity_date")
    paid_users = F.sum(
        F.col("new_paid") + F.col("upgrades") - F.col("downgrades")
    ).over(running_window)
    totals = {
        "paid_users": paid_users,
        "free_users": F.sum("new_users").over(running_window) - paid_users,
    }
    return daily_changes.withColumns(totals).drop("new_paid")


def upgrade_funnel(page_views: DataFrame) -> DataFrame:
    """Count members reaching each upgrade funnel step, grouped by the week of their first free play.

    The steps, in order, are: play a free song, view the upgrade page, submit the upgrade and play a paid song.
    """
    views = page_views.filter(is_member() & all_not_null("ts"))
    step_conditions = {
        "viewed": F.col("page") == UPGRADE_PAGE,
        "submitted": F.col("page") == SUBMIT_UPGRADE_PAGE,
        "played_paid": is_play() & is_paid(),
    }

    step_members = (
        views.filter(is_play() & (F.col("level") == FREE))
        .groupBy("user_id")
        .agg(F.min("ts").alias("entered_at"), F.min("ts").alias("reached_at"))
    )
    funnel = {"entered": step_members}
    for step, condition in step_conditions.items():
        step_events = views.filter(condition).select("user_id", "ts").distinct()
        later_events = skew_join(
            step_events,
            step_members,
            ["user_id"],
            where=F.col("ts") > F.col("reached_at"),
        )
        step_members = funnel[step] = later_events.groupBy("user_id", "entered_at").agg(
            F.min("ts").alias("reached_at")
        )

    elapsed_hours = seconds_between("entered_at", "reached_at") / SECONDS_PER_HOUR
    return (
        union_all(
            members.withColumn("step", F.lit(step)) for step, members in funnel.items()
        )
        .groupBy(week_start("entered_at").alias("entry_week"))
        .agg(
            *[F.count_if(F.col("step") == step).alias(step) for step in funnel],
            F.avg(F.when(F.col("step") == "submitted", elapsed_hours)).alias(
                "mean_hours_to_submit"
            ),
        )
    )


def upgrade_last_song(page_views: DataFrame, listens: DataFrame) -> DataFrame:
    """Return each upgrade with the last song played in the prior 24 hours and the play count for the prior 7 days.

    Plays and upgrades are unioned into one timeline per member with a running play count. The 7-day count is the
    difference between its values at the two window boundaries, which avoids a range join of upgrades to plays.
    """
    upgrades = (
        page_views.filter(
            is_member() & all_not_null("ts") & (F.col("page") == SUBMIT_UPGRADE_PAGE)
        )
        .select("user_id", F.col("ts").alias("upgrade_ts"))
        .distinct()
    )
    member_plays = listens.filter(is_member() & all_not_null("ts", *SONG_KEY)).select(
        "user_id", "ts", *SONG_KEY
    )
    member_plays = salted_join(
        member_plays, upgrades.select("user_id").distinct(), ["user_id"], "left_semi"
    ).distinct()

    # Tie-break order for equal timestamps, chosen so that both window boundaries are inclusive.
    start_marker, play_marker, end_marker = range(3)
    plays = member_plays.groupBy("user_id", "ts").agg(
        F.lit(play_marker).alias("mark"),
        F.count("*").alias("plays"),
        F.min(F.struct("ts", *SONG_KEY)).alias("play"),
    )
    upgrade_ts = F.col("upgrade_ts")
    bounds = F.create_map(
        F.lit(start_marker),
        upgrade_ts - hours(HOURS_PER_WEEK),
        F.lit(end_marker),
        upgrade_ts,
    )
    timeline = plays.unionByName(
        upgrades.select("*", F.explode(bounds).alias("mark", "ts")),
        allowMissingColumns=True,
    )
    running_totals = with_running_aggregates(
        timeline,
        ["user_id"],
        ["ts", "mark"],
        epoch_hour("ts"),
        sums={"plays_so_far": F.col("plays")},
        maxima={"last_play": F.col("play")},
    )

    last_play = F.max(
        F.when(F.col("last_play.ts") >= upgrade_ts - hours(24), F.col("last_play"))
    )
    return (
        running_totals.filter(all_not_null("upgrade_ts"))
        .groupBy("user_id", "upgrade_ts")
        .agg(
            last_play["ts"].alias("listen_ts"),
            *[last_play[name].alias(name) for name in SONG_KEY],
            (F.max("plays_so_far") - F.min("plays_so_far")).alias("plays_last_week"),
        )
    )
