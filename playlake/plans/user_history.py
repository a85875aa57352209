"""SCD Type 2 history of each user's subscription level.

Consecutive listens at the same level form a run (gaps and islands). Each run becomes a version, valid from its start
date until the next run's start date. Validity has daily grain, so several changes on one day give zero-length versions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.events import GUEST_ID, all_not_null
from playlake.functions.keys import surrogate_key
from playlake.functions.time import SECONDS_PER_HOUR, epoch_hour
from playlake.sources.table import EVENT_DATE

OPEN_END_DATE = date(9999, 12, 31)

# A change of name or gender starts a separate history for the same user.
IDENTITY_COLUMNS = ("user_id", "first_name", "last_name", "gender")
_TRACKED_COLUMNS = ("level", "registration")

UNTRACKED_IDS = (GUEST_ID,)
FLAT_IDS = (GUEST_ID, 1)


def build_dim_users(
    listens: DataFrame,
    untracked_ids: Sequence[int] = UNTRACKED_IDS,
    flat_ids: Sequence[int] = FLAT_IDS,
) -> DataFrame:
    """Build the user dimension with one row per user version.

    `untracked_ids` are excluded from change tracking. `flat_ids` get one open-ended row for each observed level and
    registration. An id in `flat_ids` but not in `untracked_ids` gets both versioned and flat rows.
    """
    tracked_states = _select_user_states(listens).filter(
        ~F.col("user_id").isin(list(untracked_ids))
    )
    return _build_versions(
        _find_runs_by_hour(tracked_states),
        _select_user_states(listens).filter(F.col("user_id").isin(list(flat_ids))),
    )


def build_hourly_runs(listens: DataFrame) -> DataFrame:
    """Reduce listens to the hourly runs needed to rebuild user history, with `event_date`. Hours are independent."""
    # Untracked ids only need their levels per hour, so truncate timestamps to collapse guest rows before the shuffle.
    ts = F.when(
        F.col("user_id").isin(*UNTRACKED_IDS), F.date_trunc("hour", "ts")
    ).otherwise(F.col("ts"))
    return _find_runs_by_hour(
        _select_user_states(listens).withColumn("ts", ts)
    ).withColumn(EVENT_DATE, F.to_date(_hour_start()))


def build_dim_users_from_runs(runs: DataFrame) -> DataFrame:
    """Build the same rows as `build_dim_users` for a set of users, given their complete `build_hourly_runs` output."""
    flat_states = runs.filter(F.col("user_id").isin(*FLAT_IDS)).withColumn(
        "ts", _hour_start()
    )
    return _build_versions(
        runs.filter(~F.col("user_id").isin(*UNTRACKED_IDS)), flat_states
    )


def _select_user_states(listens: DataFrame) -> DataFrame:
    return listens.filter(all_not_null("ts", "user_id")).select(
        *IDENTITY_COLUMNS, "ts", *_TRACKED_COLUMNS
    )


def _hour_start() -> Column:
    return F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)


def _build_versions(tracked_runs: DataFrame, flat_states: DataFrame) -> DataFrame:
    versions = _merge_hourly_runs(tracked_runs).unionByName(
        build_flat_versions(flat_states)
    )
    return versions.select(
        surrogate_key("user_id", "row_activation_date", "level").alias("user_key"), "*"
    )


def is_nonempty_version() -> Column:
    """Return whether a version is valid on at least one date."""
    return F.col("row_activation_date") < F.col("row_expiration_date")


def is_valid_on(date_column: str) -> Column:
    """Return whether a version is valid on the date in `date_column`."""
    return (F.col("row_activation_date") <= F.col(date_column)) & (
        F.col(date_column) < F.col("row_expiration_date")
    )


def build_flat_versions(states: DataFrame) -> DataFrame:
    """Build one open-ended, current row per identity, level and registration, valid from its first-seen date."""
    first_seen = states.groupBy(*IDENTITY_COLUMNS, *_TRACKED_COLUMNS).agg(
        F.to_date(F.min("ts")).alias("date")
    )
    return _to_versions(first_seen, F.lit(OPEN_END_DATE), F.lit(True))


def _deduplicate_states_by_hour(states: DataFrame) -> DataFrame:
    """Deduplicate states and add `hour`. If an identity has one state in an hour, keep only its earliest timestamp.

    Timestamps are collected into an array per hour to avoid shuffling names and levels with every listen.
    """
    hourly_states = states.groupBy(
        epoch_hour("ts").alias("hour"), *IDENTITY_COLUMNS, *_TRACKED_COLUMNS
    ).agg(F.collect_set("ts").alias("times"))
    has_single_state = (
        F.count("*").over(Window.partitionBy("hour", *IDENTITY_COLUMNS)) == 1
    )
    pruned_states = hourly_states.withColumn(
        "times",
        F.when(has_single_state, F.array(F.array_min("times"))).otherwise(
            F.col("times")
        ),
    )
    return pruned_states.select(
        *IDENTITY_COLUMNS, F.explode("times").alias("ts"), *_TRACKED_COLUMNS, "hour"
    )


def _find_runs_by_hour(states: DataFrame) -> DataFrame:
    """Find level runs per identity and hour. Partitioning by hour spreads a high-volume account across tasks.

    `hour_run` is 0 for the first run of the hour. States with the same timestamp share a run.
    """
    state_window = Window.partitionBy("hour", *IDENTITY_COLUMNS).orderBy(
        "ts", *map(F.asc_nulls_last, _TRACKED_COLUMNS)
    )
    ts_window = state_window.orderBy("ts")
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    changes = _deduplicate_states_by_hour(states).select(
        "*",
        (F.lag("level").over(state_window) != F.col("level")).alias("changed"),
        F.first("level")
        .over(state_window.rowsBetween(*unbounded_frame))
        .alias("opening_level"),
        F.last("level")
        .over(state_window.rowsBetween(*unbounded_frame))
        .alias("closing_level"),
    )
    runs = changes.select(
        "*",
        F.count_if("changed").over(ts_window).alias("hour_run"),
        F.count_if("changed")
        .over(ts_window.rowsBetween(*unbounded_frame))
        .alias("last_hour_run"),
    )
    return runs.drop("ts", "changed").distinct()


def _merge_hourly_runs(runs: DataFrame) -> DataFrame:
    """Merge the first and last run of each hour across hour boundaries to build the full version history.

    A run enclosed between those two expires on its start date and is never current, regardless of other hours.
    Enclosed runs stay partitioned by hour, so an identity's main window has at most two runs per hour.
    """
    is_enclosed = (F.col("hour_run") > 0) & (F.col("hour_run") < F.col("last_hour_run"))
    history_window = Window.partitionBy(*IDENTITY_COLUMNS, "enclosed_in")
    run_window = history_window.orderBy("hour", "hour_run")
    run_position = F.struct("hour", "hour_run")
    level_changed = (F.col("hour_run") > 0) | (
        F.lag("closing_level").over(run_window) != F.col("opening_level")
    )
    versions = (
        runs.withColumn("enclosed_in", F.when(is_enclosed, F.col("hour")))
        .withColumn(
            "starts_run",
            level_changed & (F.lag(run_position).over(run_window) != run_position),
        )
        .withColumn("run", F.count_if("starts_run").over(run_window))
        .groupBy(*IDENTITY_COLUMNS, "enclosed_in", "run", *_TRACKED_COLUMNS)
        .agg(
            F.to_date(F.timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR)).alias(
                "date"
            )
        )
    )

    version_window = history_window.orderBy(
        "run", "date", *map(F.asc_nulls_last, _TRACKED_COLUMNS)
    )
    last_run = F.max("run").over(
        version_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    expiration = F.when(all_not_null("enclosed_in"), F.col("date")).otherwise(
        F.lead("date").over(version_window)
    )
    is_current = F.isnull("enclosed_in") & (F.col("run") == last_run)
    return _to_versions(
        versions, F.coalesce(expiration, F.lit(OPEN_END_DATE)), is_current
    )


def _to_versions(df: DataFrame, expiration: Column, is_current: Column) -> DataFrame:
    return df.select(
        *IDENTITY_COLUMNS,
        *_TRACKED_COLUMNS,
        F.col("date").alias("row_activation_date"),
        expiration.alias("row_expiration_date"),
        is_current.cast("int").alias("current_row"),
    )
