"""Churn and upgrade propensity models with a two-week prediction horizon.

Both models train on historical member snapshots whose labels were known by the cutoff, then score the snapshot
taken at the cutoff. Events are first aggregated to one row per member and day. Days are indexed backward from
the cutoff, so day 0 is the 24 hours before it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import (
    CLOSE_ACCOUNT_PAGE,
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_error,
    is_member,
    is_paid,
    all_not_null,
)
from playlake.functions.time import timestamp_literal, seconds_between
from playlake.learning.linear import fit_logistic_regression
from playlake.workspace import materialize

HORIZON_DAYS = 14

# Snapshot offsets in days before the cutoff. Offset 0 is used for scoring and the others for training.
_SNAPSHOT_OFFSET_DAYS = [0, 14, 21, 28]

_RECENT_DAYS = 28
_SECONDS_PER_DAY = 86_400


def predict_churn(
    listens: DataFrame, page_views: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the churn probability of each member who listened before `cutoff`.

    Churn is defined as having no listens in the two weeks starting at `cutoff`.
    """
    daily_listens = _aggregate_member_days(
        listens, cutoff, plays=F.count("*"), last_listen_ts=F.max("ts")
    )
    daily_page_views = _aggregate_member_days(
        page_views,
        cutoff,
        views=F.count("*"),
        errors=F.count_if(is_error()),
        closings=F.count_if(F.col("page") == CLOSE_ACCOUNT_PAGE),
    )
    has_listens = all_not_null("plays").cast("int")
    snapshots = _build_snapshots(
        daily_listens.unionByName(daily_page_views, allowMissingColumns=True),
        last_listen_ts=F.max(_value_before_snapshot("last_listen_ts")),
        days_last_week=_recent_sum(has_listens, 7),
        days_last_month=_recent_sum(has_listens),
        **{name: _recent_sum(F.col(name)) for name in ("plays", "views", "errors")},
        closed=F.count_if(_value_before_snapshot("closings") > 0) > 0,
        outcome=~_occurs_within_horizon(all_not_null("plays")),
    ).filter(all_not_null("last_listen_ts"))

    inactive_days = seconds_between(
        "last_listen_ts", timestamp_literal(cutoff)
    ) / _SECONDS_PER_DAY - F.col("snapshot")
    features = [
        F.log1p(F.least(inactive_days, F.lit(2 * _RECENT_DAYS))),
        *map(F.log1p, ("days_last_week", "days_last_month", "plays")),
        F.col("errors") / (F.col("views") + 10),
        F.col("closed").cast("int"),
    ]
    return _score_latest_snapshot(snapshots, features, "churn_probability").select(
        "user_id", "last_listen_ts", "churn_probability"
    )


def predict_upgrades(page_views: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each member on the free tier at `cutoff` upgrades within the next two weeks."""
    pages_by_metric = {"offers_seen": UPGRADE_PAGE, "upgrades": SUBMIT_UPGRADE_PAGE}
    daily_page_views = _aggregate_member_days(
        page_views,
        cutoff,
        views=F.count("*"),
        last_level=F.max(
            F.when(
                F.col("level").isin(FREE, PAID), F.struct("ts", is_paid().alias("paid"))
            )
        ),
        **{
            name: F.count_if(F.col("page") == page)
            for name, page in pages_by_metric.items()
        },
    )
    snapshots = _build_snapshots(
        daily_page_views,
        paid=F.max(_value_before_snapshot("last_level"))["paid"],
        recent_views=_recent_sum(F.col("views")),
        views_last_week=_recent_sum(F.col("views"), 7),
        active_days=_recent_sum(F.lit(1)),
        offers_seen=_recent_sum(F.col("offers_seen")),
        outcome=_occurs_within_horizon(F.col("upgrades") > 0),
    ).filter(~F.col("paid"))

    features = [
        F.log1p(name)
        for name in ("recent_views", "views_last_week", "active_days", "offers_seen")
    ]
    return _score_latest_snapshot(snapshots, features, "upgrade_probability").select(
        "user_id", "recent_views", "upgrade_probability"
    )


def _aggregate_member_days(
    events: DataFrame, cutoff: datetime, **aggregates: Column
) -> DataFrame:
    day = (
        F.ceil(seconds_between("ts", timestamp_literal(cutoff)) / _SECONDS_PER_DAY) - 1
    )
    return (
        events.filter(is_member() & (F.col("ts") < timestamp_literal(cutoff)))
        .groupBy("user_id", day.alias("day"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )


def _build_snapshots(member_days: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate daily activity to one row per member and snapshot.

    Aggregates can reference `age`, the day indexed backward from the snapshot. It is negative after the snapshot.
    """
    return materialize(
        member_days.withColumn("snapshot", F.explode(F.lit(_SNAPSHOT_OFFSET_DAYS)))
        .withColumn("age", F.col("day") - F.col("snapshot"))
        .groupBy("user_id", "snapshot")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )


def _value_before_snapshot(col_name: str) -> Column:
    return F.when(F.col("age") >= 0, F.col(col_name))


def _recent_sum(value: Column, lookback_days: int = _RECENT_DAYS) -> Column:
    return F.zeroifnull(
        F.sum(F.when(F.col("age").between(0, lookback_days - 1), value))
    )


def _occurs_within_horizon(condition: Column) -> Column:
    return F.count_if(F.col("age").between(-HORIZON_DAYS, -1) & condition) > 0


def _score_latest_snapshot(
    snapshots: DataFrame, features: list[Column], output_col: str
) -> DataFrame:
    probability = fit_logistic_regression(
        snapshots.filter(F.col("snapshot") > 0), features, F.col("outcome")
    )
    return snapshots.filter(F.col("snapshot") == 0).withColumn(output_col, probability)
