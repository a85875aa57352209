"""Streaming job entry points. Each processes all available input in a data directory and writes to a new location."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.joins import union_with_label
from playlake.schemas import EVENT_SCHEMAS, LISTENS, LOGINS, PAGE_VIEWS, TOPICS
from playlake.sources.dataset import Dataset
from playlake.sources.lake import DATE_PARTS, Lake
from playlake.sources.topics import ArchivedTopics, Offsets, open_topics, stream_table
from playlake.staging.inspection import summarize_partitions
from playlake.streaming.activity import HourlyActivity, TrendingSongs
from playlake.streaming.ingest import (
    compute_field_coverage,
    ingest_topics,
    start_trial_ingest,
)
from playlake.streaming.listens import (
    DistinctListens,
    enrich_listens,
    start_parquet_append,
)
from playlake.streaming.logins import FailedLoginAlerts, LoginToListen
from playlake.streaming.members import CurrentUsers, ListeningSessions
from playlake.streaming.progress import SubscriptionProgress
from playlake.streaming.runner import AVAILABLE_NOW, has_committed, supervise_streams
from playlake.workspace import make_temp_path

BROKER_SETTING = "spark.playlake.broker.servers"


def ingest_listen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listen topic into the lake and return the resulting table."""
    return _ingest_and_read(spark, data_dir, LISTENS)


def ingest_page_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the page-view topic into the lake and return the resulting table."""
    return _ingest_and_read(spark, data_dir, PAGE_VIEWS)


def ingest_auth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the login topic into the lake and return the resulting table."""
    return _ingest_and_read(spark, data_dir, LOGINS)


def ingest_flat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial ingest of the listen topic into an unpartitioned directory and report hourly field coverage."""
    lake = Lake(spark, make_temp_path(spark, "trial"))
    supervise_streams(
        [start_trial_ingest(ArchivedTopics(data_dir), lake, LISTENS, AVAILABLE_NOW)]
    )
    return compute_field_coverage(lake.read(LISTENS))


def ingest_all_topics(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Ingest all three topics with a mid-run restart and summarize the lake's partitions.

    The first run stops as soon as any stream commits a micro-batch, regardless of the others' progress. A second run
    resumes from the checkpoints. Each micro-batch reads at most `batch_limit` files.
    """
    source = open_topics(archive=data_dir, batch_limit=batch_limit)
    lake = Lake(spark, make_temp_path(spark, "lake"))
    ingest_topics(
        source,
        lake,
        interval=AVAILABLE_NOW,
        until=lambda streams: any(map(has_committed, streams)),
    )
    ingest_topics(source, lake, interval=AVAILABLE_NOW)
    ingested_df = union_with_label(
        {
            topic: lake.read(topic).select(*DATE_PARTS, "user_id", "ts")
            for topic in TOPICS
        },
        "topic",
    )
    return summarize_partitions(ingested_df, ["topic", *DATE_PARTS])


def broker_subscription(
    spark: SparkSession,
    data_dir: str,
    starting_offsets: Offsets | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Consume all topics in bounded micro-batches and report consumed and missing offsets per partition.

    The Spark config `spark.playlake.broker.servers` specifies the Kafka cluster. If it is unset, the topics are read
    from their archive in `data_dir`. See `open_topics` for `batch_limit`.
    """
    source = open_topics(
        spark.conf.get(BROKER_SETTING, None), data_dir, starting_offsets, batch_limit
    )
    progress = SubscriptionProgress(spark, make_temp_path(spark, "subscription"))
    return progress.catch_up(progress.subscribe(source))


def stream_listen_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate events from the listen topic."""
    job = DistinctListens(spark, make_temp_path(spark, "distinct_listens"))
    return job.catch_up(ArchivedTopics(data_dir).subscribe(spark, LISTENS))


def stream_enrich_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listen topic, enriching events with catalog IDs and state names."""
    dataset = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "enriched_listens")
    enriched_df = enrich_listens(
        ArchivedTopics(data_dir).subscribe(spark, LISTENS),
        dataset.songs,
        dataset.state_codes,
    )
    supervise_streams([start_parquet_append(enriched_df, output_path, AVAILABLE_NOW)])
    return Dataset(spark, output_path).read("events", enriched_df.schema)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views into hourly activity metrics."""
    return HourlyActivity(spark, make_temp_path(spark, "hourly_activity")).catch_up(
        _read_event_stream(spark, data_dir, PAGE_VIEWS)
    )


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten songs in each 24-hour sliding window."""
    return TrendingSongs(spark, make_temp_path(spark, "trending_songs")).catch_up(
        _read_event_stream(spark, data_dir, LISTENS)
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each member's listen events."""
    return ListeningSessions(spark, make_temp_path(spark, "sittings")).catch_up(
        _read_event_stream(spark, data_dir, LISTENS)
    )


def stream_current_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each member from the page-view topic."""
    job = CurrentUsers(spark, make_temp_path(spark, "current_users"))
    return job.catch_up(ArchivedTopics(data_dir).subscribe(spark, PAGE_VIEWS))


def stream_login_to_listen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each login to the listen events that follow it."""
    job = LoginToListen(spark, make_temp_path(spark, "login_to_listen"))
    return job.catch_up(
        _read_event_stream(spark, data_dir, LOGINS),
        _read_event_stream(spark, data_dir, LISTENS),
    )


def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for bursts of failed logins."""
    return FailedLoginAlerts(spark, make_temp_path(spark, "login_alerts")).catch_up(
        _read_event_stream(spark, data_dir, LOGINS)
    )


def _ingest_and_read(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    lake = Lake(spark, make_temp_path(spark, "lake"))
    ingest_topics(ArchivedTopics(data_dir), lake, [topic], AVAILABLE_NOW)
    return lake.read(topic)


def _read_event_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return stream_table(spark, data_dir, topic, EVENT_SCHEMAS[topic])
