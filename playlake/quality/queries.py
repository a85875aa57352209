"""Entry points that run each data quality audit on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.joins import union_with_label
from playlake.plans.dimensions import build_dim_datetime, build_dimensions
from playlake.plans.user_history import build_dim_users
from playlake.plans.warehouse import materialize_dimensions
from playlake.quality import catalog, events, messages, star
from playlake.quality.repair import repair
from playlake.schemas import LISTENS
from playlake.sources.dataset import Dataset
from playlake.workspace import make_temp_path


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages."""
    return messages.quarantine(
        Dataset(spark, data_dir).messages_by_topic, make_temp_path(spark, "quarantine")
    )


def listen_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listens for which lenient parsing recovers a value, ready to be restaged."""
    return repair(Dataset(spark, data_dir).messages(LISTENS), LISTENS).filter(
        F.col("repaired") != ""
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types that producers send with the declared schema."""
    return messages.detect_schema_drift(Dataset(spark, data_dir).messages_by_topic)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of messages lost before ingestion."""
    return messages.find_offset_gaps(Dataset(spark, data_dir).messages_by_topic)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delays and the dates that need a backfill."""
    return messages.count_late_arrivals(Dataset(spark, data_dir).messages_by_topic)


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, per event table."""
    dataset = Dataset(spark, data_dir)
    reports = {
        topic: events.validate(df, dataset.state_codes)
        for topic, df in dataset.events_by_topic.items()
    }
    return union_with_label(reports, "topic")


def listen_page_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listens with their corresponding page views."""
    dataset = Dataset(spark, data_dir)
    return events.reconcile(dataset.listens, dataset.page_views)


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each dimension."""
    dataset = Dataset(spark, data_dir)
    return star.find_duplicate_keys(
        build_dimensions(dataset.listens, dataset.songs, dataset.state_codes)
    )


def listen_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dimension joins drop or fan out listens, per day."""
    dataset = Dataset(spark, data_dir)
    return star.audit_dimension_joins(dataset.listens, materialize_dimensions(dataset))


def level_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens whose subscription level differs from the level attributed by the user history."""
    listens = Dataset(spark, data_dir).listens
    return star.audit_level_attribution(listens, build_dim_users(listens))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens per hour of the calendar dimension, including hours with no listens."""
    return star.compute_calendar_coverage(
        Dataset(spark, data_dir).listens, build_dim_datetime(spark)
    )


def unmatched_song_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs missing from the catalog, each with its closest catalog match."""
    dataset = Dataset(spark, data_dir)
    return catalog.suggest_songs(dataset.listens, dataset.songs)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids connected by shared names."""
    return catalog.cluster_artist_ids(Dataset(spark, data_dir).songs)
