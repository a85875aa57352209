"""Audits of the decoded events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import FREE, PAID, is_play, all_not_null
from playlake.functions.geo import is_valid_position
from playlake.functions.text import has_long_text
from playlake.functions.time import timestamp_literal
from playlake.operators.joins import skew_join, union_with_label
from playlake.plans.dimensions import DEFAULT_CALENDAR, Calendar
from playlake.schemas import EVENT_KEY_COLUMNS


def validate(
    events: DataFrame, state_codes: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the rows that violate each database and star schema constraint, in a single pass."""
    ts = F.col("ts")
    rules = {
        "null_ts": ts.isNull(),
        "outside_calendar": (ts < timestamp_literal(calendar.first_hour))
        | (ts >= timestamp_literal(calendar.last_hour + timedelta(hours=1))),
        "null_user": F.isnull("user_id"),
        "bad_level": F.isnull("level") | ~F.col("level").isin(FREE, PAID),
        "unknown_state": F.isnull("is_listed"),
        "bad_position": ~is_valid_position("lat", "lon"),
        "long_text": has_long_text(events.schema),
    }
    row_count = F.col("count")
    failures = {
        name: F.when(is_violated, row_count) for name, is_violated in rules.items()
    } | {"repeated_row": row_count - 1}

    known_states = state_codes.select(
        F.col("state_code").alias("state"), F.lit(True).alias("is_listed")
    ).distinct()
    event_counts = skew_join(
        events.groupBy(*events.columns).count(), known_states, ["state"], "left"
    )
    totals = event_counts.agg(
        _sum_or_zero(row_count, "total_rows"),
        *[_sum_or_zero(failed_count, name) for name, failed_count in failures.items()],
    )
    report = totals.unpivot("total_rows", list(failures), "rule_name", "failed_rows")
    return report.select("rule_name", "failed_rows", "total_rows")


def reconcile(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return daily counts of plays found in both topics, plays found in only one, and duplicates in each."""
    sources = {"listens": listens, "page_views": page_views.filter(is_play())}
    events = union_with_label(
        {
            source: df.filter(all_not_null("ts")).select(*EVENT_KEY_COLUMNS)
            for source, df in sources.items()
        },
        "side",
    )
    event_counts = events.groupBy(*EVENT_KEY_COLUMNS).agg(
        *[F.count_if(F.col("side") == source).alias(source) for source in sources]
    )
    return event_counts.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count_if(F.least(*sources) > 0).alias("in_both"),
        F.count_if(F.col("page_views") == 0).alias("only_listens"),
        F.count_if(F.col("listens") == 0).alias("only_page_views"),
        *[
            _sum_or_zero(F.greatest(F.col(source) - 1, F.lit(0)), f"surplus_{source}")
            for source in sources
        ],
    )


def _sum_or_zero(value: Column, name: str) -> Column:
    return F.zeroifnull(F.sum(value)).alias(name)
