"""Load and maintenance jobs. Each reads the tables in a data directory and writes to fresh storage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.events import is_paid
from playlake.operators.joins import skew_join, union_with_label
from playlake.schemas import EVENT_KEY_COLUMNS, LISTENS, LOGINS, PAGE_VIEWS, TOPICS
from playlake.session import run_concurrently
from playlake.sources.dataset import Dataset
from playlake.sources.lake import Lake, TableLake
from playlake.sources.payloads import decode, decode_for_lake
from playlake.sources.table import EVENT_DATE, Table, with_event_date
from playlake.staging.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from playlake.staging.erasure import erase_closed_accounts
from playlake.staging.inspection import summarize_partitions, preview
from playlake.staging.lookups import (
    load_song_catalog,
    load_state_codes,
    ingest_song_files,
    upsert_song_catalog,
)
from playlake.staging.retention import (
    TOTALS_GROUP_COLUMNS,
    expire_partitions,
    read_expired_totals,
)
from playlake.workspace import Scratch, materialize, make_temp_path, make_unique_name

RUN_DATE = date(2024, 12, 1)
LOAD_DATE = date(2024, 11, 30)
RETENTION_RUNS = (date(2024, 12, 12), date(2024, 12, 26), date(2024, 12, 26))

DATABASE_URL_SETTING = "spark.playlake.database.url"

# The most descriptive column for each topic's events.
_DETAIL_COLUMN_BY_TOPIC = {LISTENS: "song", PAGE_VIEWS: "page", LOGINS: "success"}


def decode_listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived listen topic in one batch, as for a backfill."""
    return decode_for_lake(Dataset(spark, data_dir).messages(LISTENS), LISTENS)


def decode_page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived page-view topic in one batch, as for a backfill."""
    return decode_for_lake(Dataset(spark, data_dir).messages(PAGE_VIEWS), PAGE_VIEWS)


def decode_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived login topic in one batch, as for a backfill."""
    return decode_for_lake(Dataset(spark, data_dir).messages(LOGINS), LOGINS)


def song_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song catalog from its source CSV."""
    catalog = _create_table(spark, "songs")
    load_song_catalog(
        Dataset(spark, data_dir).song_lines,
        catalog,
        _create_table(spark, "rejected_songs"),
    )
    return catalog.read()


def catalog_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the song catalog CSV files, mapping columns by header name, and return the status of each line."""
    lines = Dataset(spark, data_dir).song_lines
    return ingest_song_files(
        lines, _create_table(spark, "songs"), _create_table(spark, "rejected_songs")
    ).lines


def song_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, upsert its next version, and return the action taken for each song."""
    dataset = Dataset(spark, data_dir)
    catalog = _create_table(spark, "songs")
    catalog.replace(dataset.songs)
    return upsert_song_catalog(
        dataset.song_lines, catalog, _create_table(spark, "rejected_songs")
    )


def state_codes_load(
    spark: SparkSession, data_dir: str, trim: bool = False
) -> DataFrame:
    """Load the state code lookup table from its source CSV."""
    states = _create_table(spark, "state_codes")
    load_state_codes(Dataset(spark, data_dir).state_lines, states, trim)
    return states.read()


def lake_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake and return the row count and first 20 rows of each topic."""
    return preview(_create_populated_lake(spark, data_dir))


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    num_appends: int = 3,
) -> DataFrame:
    """Write the listens in several appends, compact them, and report each partition's file count before and after."""
    listens = with_event_date(Dataset(spark, data_dir).listens)
    table = Table(spark, make_temp_path(spark, "lake"), EVENT_DATE)
    for bucket in range(num_appends):
        table.append(
            listens.filter(F.pmod(F.hash(*EVENT_KEY_COLUMNS), num_appends) == bucket)
        )

    def get_file_counts(alias: str) -> DataFrame:
        return get_partition_file_stats(table).select(
            EVENT_DATE, F.col("files").cast("int").alias(alias)
        )

    files_before = materialize(get_file_counts("files_before"))
    compact(table, target_bytes)
    summary = skew_join(
        summarize_partitions(table.read(), [EVENT_DATE]),
        files_before,
        [EVENT_DATE],
        nulls_match=True,
    )
    return skew_join(
        summary, get_file_counts("files_after"), [EVENT_DATE], nulls_match=True
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = RETENTION_RUNS,
    retention_days: int = 30,
) -> DataFrame:
    """Backfill a lake, expire old partitions for each run date, and report the expired and retained row counts."""
    scratch = Scratch(spark, "lake")
    lake = TableLake(spark, scratch.path)
    lake.backfill(Dataset(spark, data_dir).events_by_topic)
    for run_date in run_dates:
        expire_partitions(lake, run_date, retention_days, scratch.remove)

    def summarize_retention(topic: str) -> DataFrame:
        retained = lake.read_dated(topic).select(
            *TOTALS_GROUP_COLUMNS, F.lit(1).alias("kept_rows")
        )
        counts = (
            read_expired_totals(lake, topic)
            .unionByName(retained, allowMissingColumns=True)
            .fillna(0)
        )
        return counts.groupBy(*TOTALS_GROUP_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in ("expired_rows", "kept_rows")]
        )

    return union_with_label(
        {topic: summarize_retention(topic) for topic in TOPICS}, "topic"
    )


def _create_populated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, make_temp_path(spark, "lake"))
    lake.backfill(Dataset(spark, data_dir).events_by_topic)
    return lake


def _create_table(spark: SparkSession, label: str) -> Table:
    return Table(spark, make_temp_path(spark, label))
