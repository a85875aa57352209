"""Session, page navigation and error rate reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import (
    SESSION_KEY,
    SUBMIT_UPGRADE_PAGE,
    is_error,
    is_play,
    all_not_null,
)
from playlake.functions.text import platform
from playlake.functions.time import epoch_hour
from playlake.operators.absorption import compute_absorption
from playlake.operators.joins import skew_join
from playlake.operators.ordered import with_next
from playlake.workspace import materialize

_VIEW_ORDER = ("ts", "item_in_session", "page")


def session_summary(page_views: DataFrame) -> DataFrame:
    """Summarize each session: start and end time, view, play and error counts, entry and exit page, upgrade flag."""
    sort_key = F.when(all_not_null("page"), _view_sort_key())
    return (
        page_views.filter(all_not_null(*SESSION_KEY, "ts"))
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("views"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_error()).alias("errors"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
            (F.count_if(F.col("page") == SUBMIT_UPGRADE_PAGE) > 0).alias("upgraded"),
        )
    )


def build_page_transitions(page_views: DataFrame) -> DataFrame:
    """Return one (`from_page`, `to_page`) transition per distinct view. `to_page` is null at the end of a session."""
    transitions = with_next(
        _deduplicate_page_views(page_views),
        SESSION_KEY,
        _VIEW_ORDER,
        epoch_hour("ts"),
        ["page"],
    )
    return transitions.select(
        *SESSION_KEY,
        F.col("page").alias("from_page"),
        F.col("next.page").alias("to_page")
    )


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities. A null page marks the start or end of a session."""
    entry_pages = (
        _deduplicate_page_views(page_views)
        .groupBy(*SESSION_KEY)
        .agg(F.min(_view_sort_key())["page"].alias("to_page"))
    )
    pair_counts = materialize(
        build_page_transitions(page_views)
        .unionByName(entry_pages, allowMissingColumns=True)
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*SESSION_KEY).alias("sessions"),
        )
    )
    outgoing_totals = pair_counts.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    with_totals = skew_join(
        pair_counts, outgoing_totals, ["from_page"], nulls_match=True
    )
    return with_totals.select(
        *pair_counts.columns,
        (F.col("transitions") / F.col("leaving")).alias("probability")
    )


def page_upgrade_probability(page_views: DataFrame) -> DataFrame:
    """Compute each page's upgrade probability and expected number of steps using an absorbing Markov chain."""
    edges = build_page_transitions(page_views).groupBy(
        F.col("from_page").alias("source"), F.col("to_page").alias("target")
    )
    absorption = compute_absorption(
        edges.agg(F.count("*").alias("weight")), SUBMIT_UPGRADE_PAGE
    )
    return absorption.toDF("page", "views", "upgrade_probability", "expected_moves")


def client_error_rates(page_views: DataFrame, logins: DataFrame) -> DataFrame:
    """Compute request error and login failure rates per day and device platform."""
    events = page_views.select("ts", "user_agent", "status").unionByName(
        logins.select("ts", "user_agent", "success"), allowMissingColumns=True
    )

    def count_status_between(min_status: int, max_status: int) -> Column:
        return F.count_if(F.col("status").between(min_status, max_status))

    failed_logins = F.count_if(~F.col("success"))
    return (
        events.filter(all_not_null("ts"))
        .groupBy(
            F.to_date("ts").alias("event_date"),
            platform("user_agent").alias("platform"),
        )
        .agg(
            F.count("status").alias("requests"),
            count_status_between(400, 499).alias("client_errors"),
            count_status_between(500, 599).alias("server_errors"),
            F.try_divide(count_status_between(400, 599), F.count("status")).alias(
                "error_rate"
            ),
            F.count("success").alias("logins"),
            failed_logins.alias("failed_logins"),
            F.try_divide(failed_logins, F.count("success")).alias("login_failure_rate"),
        )
    )


def _deduplicate_page_views(page_views: DataFrame) -> DataFrame:
    return (
        page_views.filter(all_not_null(*SESSION_KEY, "ts", "page"))
        .select(*SESSION_KEY, *_VIEW_ORDER)
        .distinct()
    )


def _view_sort_key() -> Column:
    """Return a struct that orders a session's views by `ts`, then `item_in_session` (nulls last), then `page`."""
    return F.struct("ts", F.isnull("item_in_session"), "item_in_session", "page")
