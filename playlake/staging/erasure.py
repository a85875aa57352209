"""Erase the staged events of members who closed their accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import CLOSE_ACCOUNT_PAGE, is_member
from playlake.operators.joins import salted_join, skew_join, union_with_label
from playlake.schemas import PAGE_VIEWS, TOPICS
from playlake.session import run_concurrently
from playlake.sources.table import EVENT_DATE, IdempotencyToken, Table
from playlake.staging.tables import ERASED_ACCOUNTS, Staging
from playlake.workspace import materialize


def find_closed_accounts(page_views: DataFrame) -> DataFrame:
    """Return the distinct user IDs of members who requested account closure."""
    return (
        page_views.filter(is_member() & (F.col("page") == CLOSE_ACCOUNT_PAGE))
        .select("user_id")
        .distinct()
    )


def snapshot_closed_accounts(staging: Staging, ledger_path: str) -> Table:
    """Return the snapshot of closed accounts for an erasure run, creating it on the first call."""
    snapshot = Table(staging.spark, f"{ledger_path}/accounts")
    if not snapshot.exists():
        snapshot.replace(find_closed_accounts(staging.read(PAGE_VIEWS)))
    return snapshot


def erase_closed_accounts(staging: Staging, ledger_path: str) -> DataFrame:
    """Delete all events of closed accounts and return the removed and retained counts per topic and day.

    The closure requests are themselves deleted, so the accounts and counts are first persisted under
    `ledger_path`. Rerun with the same path to resume an interrupted run, and use a new path for each new erasure.
    Staging also records all erased accounts, so later loads do not re-ingest their events.
    """
    snapshot = snapshot_closed_accounts(staging, ledger_path)
    staging.lookup(ERASED_ACCOUNTS).append(
        snapshot.read(), stamp=IdempotencyToken(snapshot.folders()[0])
    )

    def erase(topic: str) -> DataFrame:
        return _erase_topic(
            staging,
            topic,
            snapshot.read(),
            Table(staging.spark, f"{ledger_path}/{topic}"),
        )

    return union_with_label(
        dict(zip(TOPICS, run_concurrently(staging.spark, erase, TOPICS))), "topic"
    )


def _erase_topic(
    staging: Staging, topic: str, accounts: DataFrame, audit_table: Table
) -> DataFrame:
    counts_before = materialize(compute_erasure_counts(staging.read(topic), accounts))
    if not audit_table.exists():
        audit_table.replace(counts_before.drop("rows_kept"))

    day = F.col(EVENT_DATE).cast("string")
    retained_by_day = dict(
        counts_before.filter(F.col("rows_removed") > 0)
        .select(day, "rows_kept")
        .collect()
    )
    is_affected = F.coalesce(day, F.lit("")).isin(
        [event_date or "" for event_date in retained_by_day]
    )
    staging.replace_days(
        topic,
        salted_join(
            staging.read(topic).filter(is_affected), accounts, ["user_id"], "left_anti"
        ),
    )
    for event_date, retained_count in retained_by_day.items():
        if not retained_count:
            staging.empty_day(topic, event_date)

    counts_after = materialize(compute_erasure_counts(staging.read(topic), accounts))
    if not counts_after.filter(F.col("rows_removed") > 0).isEmpty():
        raise RuntimeError(
            f"Rows of closed accounts remain in {staging.name(topic)}; run the erasure again"
        )
    report = skew_join(
        audit_table.read(),
        counts_after.select(EVENT_DATE, "rows_kept"),
        [EVENT_DATE],
        "left",
        nulls_match=True,
    )
    return report.fillna({"rows_kept": 0})


def compute_erasure_counts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the daily `rows_removed`, `users_removed` and `rows_kept` that erasing the accounts would produce."""
    user_counts = events.groupBy(EVENT_DATE, "user_id").count()
    flagged = skew_join(
        user_counts, accounts.withColumn("is_closed", F.lit(True)), ["user_id"], "left"
    )
    rows_removed = F.sum(F.when(F.col("is_closed"), F.col("count")).otherwise(0))
    return flagged.groupBy(EVENT_DATE).agg(
        rows_removed.alias("rows_removed"),
        F.count("is_closed").alias("users_removed"),
        (F.sum("count") - rows_removed).alias("rows_kept"),
    )
