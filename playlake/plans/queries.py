"""Entry points for the star-schema jobs. Each reads a directory of input tables and writes to a new warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.events import all_not_null
from playlake.functions.time import timestamp_literal
from playlake.plans.chain import run_pipeline
from playlake.plans.dimensions import (
    DEFAULT_CALENDAR,
    DIM_ARTISTS,
    DIM_DATETIME,
    DIM_LOCATION,
    DIM_SONGS,
    DIM_USERS,
    Calendar,
    Dimensions,
    build_dim_artists,
    build_dim_datetime,
    build_dim_location,
    build_dim_songs,
    build_dimensions,
    outside_calendar,
)
from playlake.plans.erasure import erase_from_all_layers
from playlake.plans.extract import extract_dashboard
from playlake.plans.incremental import merge_listens, merge_user_history
from playlake.plans.restatement import restate
from playlake.plans.user_history import build_dim_users
from playlake.plans.warehouse import Warehouse, refresh_warehouse
from playlake.plans.wide import FACT_STREAMS, WIDE_STREAMS
from playlake.reports.dashboard import daily_metrics, with_unit_play_count
from playlake.schemas import LISTENS, SONGS, STATE_CODES, TOPICS
from playlake.session import run_concurrently
from playlake.sources.dataset import Dataset
from playlake.sources.lake import TableLake
from playlake.sources.payloads import decode
from playlake.sources.topics import ArchivedTopics
from playlake.staging.lookups import load_song_catalog, load_state_codes
from playlake.workspace import Scratch, materialize, make_temp_path, make_unique_name

_log = logging.getLogger(__name__)

SECOND_BATCH_START = datetime(2024, 12, 29)
EXTENDED_CALENDAR = Calendar(last_hour=datetime(2025, 12, 31, 23))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each user's subscription level."""
    return _write_warehouse(
        spark, {DIM_USERS: build_dim_users(Dataset(spark, data_dir).listens)}
    ).read(DIM_USERS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension."""
    return _write_warehouse(
        spark, {DIM_ARTISTS: build_dim_artists(Dataset(spark, data_dir).songs)}
    ).read(DIM_ARTISTS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension."""
    return _write_warehouse(
        spark, {DIM_SONGS: build_dim_songs(Dataset(spark, data_dir).songs)}
    ).read(DIM_SONGS)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension of listen locations."""
    data = Dataset(spark, data_dir)
    return _write_warehouse(
        spark, {DIM_LOCATION: build_dim_location(data.listens, data.state_codes)}
    ).read(DIM_LOCATION)


def dim_datetime(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write the hourly calendar dimension, and log a warning if any listens fall outside its range."""
    out_of_range_count = outside_calendar(
        Dataset(spark, data_dir).listens, calendar
    ).count()
    level = logging.WARNING if out_of_range_count else logging.INFO
    _log.log(
        level,
        "%d listens fall outside the calendar from %s to %s",
        out_of_range_count,
        *calendar
    )
    return _write_warehouse(
        spark, {DIM_DATETIME: build_dim_datetime(spark, calendar)}
    ).read(DIM_DATETIME)


def fact_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions, then the listen fact table partitioned by day."""
    data = Dataset(spark, data_dir)
    warehouse = _write_warehouse(
        spark, build_dimensions(data.listens, data.songs, data.state_codes)
    )
    warehouse.store_fact(data.listens)
    return warehouse.read(FACT_STREAMS)


def fact_streams_one_per_listen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table with exactly one row per listen, trimming the lookup table's state codes first."""
    data = Dataset(spark, data_dir)
    state_codes = data.state_codes.withColumn("state_code", F.trim("state_code"))
    warehouse = _write_warehouse(
        spark, build_dimensions(data.listens, data.songs, state_codes)
    )
    warehouse.store_fact_one_per_listen(data.listens)
    return warehouse.read(FACT_STREAMS)


def wide_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star schema, and return the dashboard's wide view."""
    return _refresh(spark, data_dir).read(WIDE_STREAMS)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star schema, and return summary statistics for its seven models."""
    return _refresh(spark, data_dir).summary()


def dim_users_merge(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Write the user history, then merge the topic's listens in two batches, split by arrival time at `split_at`."""
    data = Dataset(spark, data_dir)
    history = _write_warehouse(spark, {DIM_USERS: build_dim_users(data.listens)}).table(
        DIM_USERS
    )
    new_listens = materialize(
        decode(data.messages(LISTENS), LISTENS, keep=("broker_ts",))
    )
    is_first_batch = F.col("broker_ts") < timestamp_literal(split_at)

    listens = data.listens
    for batch in (
        new_listens.filter(is_first_batch),
        new_listens.filter(~is_first_batch),
    ):
        listens = listens.unionByName(batch.drop("broker_ts"))
        merge_user_history(history, listens, batch)
    return history.read()


def fact_streams_incremental(
    spark: SparkSession, data_dir: str, calendar: Calendar = EXTENDED_CALENDAR
) -> DataFrame:
    """Write the star schema, then merge the topic's listens, rewriting only the affected daily partitions."""
    data = Dataset(spark, data_dir)
    warehouse = _write_warehouse(
        spark, build_dimensions(data.listens, data.songs, data.state_codes, calendar)
    )
    warehouse.store_fact(data.listens)
    batch = materialize(
        decode(data.messages(LISTENS), LISTENS).filter(all_not_null("ts"))
    )
    merge_listens(warehouse, data.listens.unionByName(batch), batch, data.state_codes)
    return warehouse.read(FACT_STREAMS)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, export its wide view to CSV using only the warehouse path, and return the manifest."""
    return extract_dashboard(
        spark, _refresh(spark, data_dir).path, make_temp_path(spark, "extract")
    ).drop("folder")


def topics_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the listen topic and CSV inputs, and return the dashboard's daily metrics."""
    data = Dataset(spark, data_dir)
    source = ArchivedTopics(data_dir)
    warehouse = run_pipeline(
        spark,
        source,
        data.song_lines,
        data.state_lines,
        make_temp_path(spark, "chain"),
        make_unique_name("warehouse"),
    )
    return daily_metrics(with_unit_play_count(warehouse.read(WIDE_STREAMS)))


def _write_warehouse(spark: SparkSession, dimensions: Dimensions) -> Warehouse:
    warehouse = Warehouse(spark, make_temp_path(spark, "warehouse"))
    warehouse.store_dimensions(dimensions)
    return warehouse


def _refresh(spark: SparkSession, data_dir: str) -> Warehouse:
    return refresh_warehouse(
        spark,
        data_dir,
        make_temp_path(spark, "warehouse"),
        make_unique_name("warehouse"),
    )
