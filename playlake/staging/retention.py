"""Lake retention: roll expired partitions up into daily totals and drop them to limit storage growth."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.schemas import TOPICS
from playlake.session import run_concurrently
from playlake.sources.lake import TableLake
from playlake.sources.table import EVENT_DATE, Table

TOTALS_GROUP_COLUMNS = (EVENT_DATE, "level", "state")


def expire_partitions(
    lake: TableLake, run_date: date, retention_days: int, discard: Callable[[str], None]
) -> None:
    """Add each topic's partitions dated more than `retention_days` before `run_date` to the totals, then drop them.

    Events with a null timestamp are retained. Late events for an expired date are counted by the next run. The totals
    track the write IDs they include, so retrying an interrupted run does not double count. Complete any interrupted
    run before compacting.

    This job does not delete directories itself. It passes those of the expired partitions to `discard`.
    """
    run_concurrently(
        lake.spark,
        lambda topic: _expire_topic_partitions(
            lake, topic, run_date - timedelta(retention_days), discard
        ),
        TOPICS,
    )


def read_expired_totals(lake: TableLake, topic: str) -> DataFrame:
    """Return a topic's `expired_rows` count by date, level and state."""
    return (
        _get_totals_table(lake, topic)
        .read()
        .groupBy(*TOTALS_GROUP_COLUMNS)
        .agg(F.sum("count").alias("expired_rows"))
    )


def _expire_topic_partitions(
    lake: TableLake, topic: str, cutoff_date: date, discard: Callable[[str], None]
) -> None:
    events = lake.table(topic)
    totals = _get_totals_table(lake, topic)
    partitions = events.partitions_in(
        events.read().filter(F.col(EVENT_DATE) < cutoff_date)
    )
    expired = events.read(partitions).withColumn(
        "landed_by", F.regexp_extract(F.input_file_name(), r".*/write=(\w+)/", 1)
    )
    counts = expired.groupBy("landed_by", *TOTALS_GROUP_COLUMNS).count()
    if partitions or not totals.exists():
        counted_writes = (
            totals.read_like(counts).select("landed_by", EVENT_DATE).distinct()
        )
        totals.append(counts.join(counted_writes, counted_writes.columns, "left_anti"))
        events.replace(events.read([]), partitions)

    for folder in events.superseded_folders():
        if "0" <= folder.rpartition("=")[2] < cutoff_date.isoformat():
            discard(folder)


def _get_totals_table(lake: TableLake, topic: str) -> Table:
    return Table(lake.spark, f"{lake.path}/totals/{topic}")
