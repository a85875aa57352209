"""Forecast next week's plays per state and hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import all_not_null
from playlake.functions.time import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    epoch_seconds,
    timestamp_literal,
)
from playlake.workspace import materialize_with_metrics

# Exponential decay factor: the weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.8

# Prior strength: the play count at which a group's own pattern has the same weight as the pooled pattern. Plays are
# correlated within sessions, so small counts are far noisier than they would be for independent events.
_PRIOR_PLAYS = 200.0


def forecast_plays(listens: DataFrame, cutoff: datetime) -> DataFrame:
    """Return forecast and previous-week plays for each state and each of the 168 hours starting at `cutoff`.

    The model is multiplicative. Global weekly seasonality is the product of day-of-week and hour-of-day effects,
    with a correction per hour of the week. Each state has its share of total plays and its own correction per hour
    of the day. Corrections are shrunk toward 1 at low counts, and the forecast is scaled to last week's volume.
    """
    cutoff_seconds = epoch_seconds(cutoff)
    hour_offset = F.floor((F.unix_seconds("ts") - cutoff_seconds) / SECONDS_PER_HOUR)
    weeks_ago = F.floor((-1 - hour_offset) / HOURS_PER_WEEK)
    history, metrics = materialize_with_metrics(
        listens.filter(
            all_not_null("state") & (F.col("ts") < timestamp_literal(cutoff))
        )
        .distinct()
        .groupBy("state", F.pmod(hour_offset, HOURS_PER_WEEK).alias("slot"))
        .agg(
            F.sum(F.pow(_WEEKLY_DECAY, weeks_ago)).alias("plays"),
            F.count_if(weeks_ago == 0).alias("last_week"),
        ),
        plays=F.sum("plays"),
        last_week=F.sum("last_week"),
    )
    total_plays = metrics["plays"] or 1.0
    next_week_plays = metrics["last_week"] or total_plays * (1 - _WEEKLY_DECAY)

    slots = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot")
    grid = (
        history.select("state")
        .distinct()
        .select("state", slots)
        .join(history, ["state", "slot"], "left")
    )
    grid = grid.join(
        F.broadcast(_compute_weekly_seasonality(history, total_plays)), "slot", "left"
    ).fillna(0)

    state_hour = Window.partitionBy("state", F.col("slot") % 24)
    baseline = grid.withColumn(
        "expected", F.sum("plays").over(Window.partitionBy("state")) * F.col("shape")
    )
    fitted = F.col("expected") * _correction_factor(
        F.sum("plays").over(state_hour), F.sum("expected").over(state_hour)
    )
    return baseline.select(
        "state",
        F.timestamp_seconds(
            F.lit(cutoff_seconds).cast("bigint") + F.col("slot") * SECONDS_PER_HOUR
        ).alias("hour_start"),
        F.col("last_week").alias("last_week_plays"),
        (fitted * (next_week_plays / total_plays)).alias("forecast_plays"),
    )


def _compute_weekly_seasonality(history: DataFrame, total_plays: float) -> DataFrame:
    """Return the smoothed share of total plays (`shape`) for each hour of the week, in at most 168 rows."""
    weekday_plays = F.sum("plays").over(Window.partitionBy(F.floor(F.col("slot") / 24)))
    hour_of_day_plays = F.sum("plays").over(Window.partitionBy(F.col("slot") % 24))
    expected = weekday_plays * hour_of_day_plays / total_plays
    slot_totals = history.groupBy("slot").agg(F.sum("plays").alias("plays"))
    return slot_totals.select(
        "slot",
        (expected * _correction_factor(F.col("plays"), expected) / total_plays).alias(
            "shape"
        ),
    )


def _correction_factor(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_PLAYS) / (expected + _PRIOR_PLAYS)
