"""Exactly-once ingestion of topics into the lake.

The streams are stateless and do not shuffle. Late events are never dropped: they are written to their event-time
partition. The checkpoint and the sink's commit log prevent lost or duplicate batches after a restart.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.schemas import TOPICS
from playlake.sources.lake import Lake
from playlake.sources.payloads import decode_for_lake
from playlake.sources.topics import TopicSource
from playlake.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    StopCondition,
    start,
    supervise_streams,
)

TRIAL_TRIGGER_INTERVAL = "30 seconds"


def start_ingest(
    source: TopicSource,
    lake: Lake,
    topic: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start appending one topic's decoded events to its directory in the lake."""
    events = decode_for_lake(source.subscribe(lake.spark, topic), topic)
    return start(lake.stream_writer(topic, events), lake.checkpoint(topic), interval)


def ingest_topics(
    source: TopicSource,
    lake: Lake,
    topics: Iterable[str] = TOPICS,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    until: StopCondition | None = None,
) -> None:
    """Run one stream per topic concurrently until all terminate, one fails, or the `until` condition is met."""
    supervise_streams(
        (start_ingest(source, lake, topic, interval) for topic in topics), until
    )


def start_trial_ingest(
    source: TopicSource,
    lake: Lake,
    topic: str,
    interval: str | None = TRIAL_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a trial ingest of a source, with a short trigger interval and unpartitioned output for easy inspection."""
    return start_ingest(
        source,
        Lake(lake.spark, lake.path, lake.file_format, partition_by=()),
        topic,
        interval,
    )


def compute_field_coverage(events: DataFrame) -> DataFrame:
    """Count ingested events per hour, with non-null counts for the fields that producers most often get wrong."""
    return events.groupBy("year", "month", "day", "hour").agg(
        F.count("*").alias("row_count"),
        F.count("session_id").alias("with_session"),
        F.count("user_id").alias("with_user"),
        F.count("zip").alias("with_zip"),
    )
