"""Tests that streaming results do not depend on arrival order, batch boundaries, restarts or batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playlake.schemas import LISTENS, LOGINS, MESSAGE_TABLES, PAGE_VIEWS, TOPICS
from playlake.sources.dataset import Dataset
from playlake.sources.files import Folder
from playlake.sources.lake import Lake, TableLake
from playlake.sources.table import IdempotencyToken, Table
from playlake.sources.topics import ArchivedTopics, stream_table
from playlake.staging.compaction import compact, get_partition_file_stats
from playlake.streaming import journal, queries, sql
from playlake.streaming.activity import HourlyActivity, TrendingSongs
from playlake.streaming.ingest import ingest_topics
from playlake.streaming.listens import (
    DistinctListens,
    enrich_listens,
    start_parquet_append,
)
from playlake.streaming.logins import FailedLoginAlerts, LoginToListen
from playlake.streaming.members import CurrentUsers, ListeningSessions
from playlake.streaming.progress import SubscriptionProgress
from playlake.streaming.runner import AVAILABLE_NOW, has_committed, supervise_streams
from playlake.workspace import Scratch, get_shared_folder
from tests.builders import (
    TABLE_SCHEMAS,
    add_file,
    at,
    make_df,
    make_listen,
    messages,
    payload,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal

STREAMING_TABLES = {
    DistinctListens: (["listen_topic"], sql.STREAM_LISTEN_DEDUP_SQL),
    HourlyActivity: ([PAGE_VIEWS], sql.STREAM_HOURLY_ACTIVITY_SQL),
    TrendingSongs: ([LISTENS], sql.STREAM_TRENDING_SONGS_SQL),
    ListeningSessions: ([LISTENS], sql.STREAM_LISTENING_SESSIONS_SQL),
    CurrentUsers: (["page_view_topic"], sql.STREAM_CURRENT_USER_UPSERT_SQL),
    LoginToListen: ([LOGINS, LISTENS], sql.STREAM_LOGIN_TO_LISTEN_SQL),
    FailedLoginAlerts: ([LOGINS], sql.STREAM_FAILED_LOGIN_ALERTS_SQL),
}


def write_input_batch(
    data_dir: str, table: str, input_dir: Path, part: int, parts: int = 3
) -> None:
    """Shuffle a table's rows with a fixed seed and write one of `parts` slices to the input directory."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    add_file(input_dir, table, rows[part::parts])


def remove_checkpoint_commit(checkpoint: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash just before commit, so that Spark replays the batch."""
    for name in (f"{batch_id}", f".{batch_id}.crc", f"{batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=name.endswith(".crc"))


@pytest.mark.parametrize("job_class", STREAMING_TABLES)
def test_streaming_table_handles_out_of_order_data_restarts_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    monkeypatch.setattr(journal, "_MAX_APPENDS", 2)
    inputs, reference_sql = STREAMING_TABLES[job_class]
    for part in range(3):
        for table in inputs:
            write_input_batch(awkward_dir, table, tmp_path / "inbox", part)
        streams = [
            stream_table(spark, str(tmp_path / "inbox"), table, TABLE_SCHEMAS[table])
            for table in inputs
        ]
        result = job_class(spark, str(tmp_path / "job")).catch_up(*streams)
        if part == 1:
            remove_checkpoint_commit(tmp_path / "job" / "checkpoint", 1)
    assert not result.isEmpty()
    assert_matches_sql(result, reference_sql, awkward_dir)


@pytest.mark.parametrize(
    "job_class",
    [DistinctListens, ListeningSessions, CurrentUsers, LoginToListen, HourlyActivity],
)
def test_small_batch_appends_few_rows_without_rewriting_partition(
    spark, tmp_path, job_class
):
    job = job_class(spark, str(tmp_path))
    topics = {table: topic for topic, table in MESSAGE_TABLES.items()}

    def apply_batch(events: list[dict], batch_id: int) -> None:
        tables = STREAMING_TABLES[job_class][0]
        message_rows = {
            table: messages([payload(topics[table], event) for event in events])
            for table in topics
        }
        job.apply(
            job.select(
                *[
                    make_df(spark, table, message_rows.get(table, events))
                    for table in tables
                ]
            ),
            batch_id,
        )

    apply_batch(
        [
            make_listen(f"01-01 {hour:02}:00", user_id=user, success=True)
            for hour in range(24)
            for user in (7, 8, 9)
        ],
        0,
    )
    folders = job.table().folders()
    row_count = job.table().read().count()
    apply_batch([make_listen("01-01 23:05", success=True)], 1)
    assert (
        set(folders) < set(job.table().folders())
        and job.table().read().count() <= row_count + 3
    )
    assert Folder(spark, get_shared_folder(spark)).names("playlake/batch_*") == []


def test_journal_compacts_small_folders_and_skips_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "_MAX_APPENDS", 3)
    table = Table(spark, str(tmp_path))
    for batch_id, size in enumerate([50_000, 1, 1, 1, 1, 1]):
        journal.Journal(table, lambda df: df).add(
            spark.range(size), IdempotencyToken("test", batch_id)
        )
        if not batch_id:
            large_folders = table.folders()
    assert (
        table.folders()[:1] == large_folders
        and len(table.folders()) <= 4
        and table.read().count() == 50_005
    )


def test_scratch_remove_rejects_paths_outside_its_directory(spark, tmp_path):
    with Scratch(spark, "test") as scratch:
        for path in (str(tmp_path), f"{scratch.path}/..", f"{scratch.path}_other"):
            with pytest.raises(ValueError, match="not inside"):
                scratch.remove(path)


def test_interruption_between_table_and_state_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    job = HourlyActivity(spark, str(tmp_path))
    batch = job.select(make_df(spark, PAGE_VIEWS, [make_listen("01-01 09:00")]))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "_accumulate", raise_interrupted)
        job.apply(batch, 0)
    job.apply(batch, 0)
    job.apply(batch, 1)
    assert_rows_equal(job.read().select("views", "users"), [(2, 1)])


def test_late_listen_merges_sessions_across_days(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    long_session = [
        f"01-0{day} {hour:02}:{minute}"
        for day in "1234"
        for hour in range(24)
        for minute in ("00", "30")
    ]
    batches = [
        [*long_session, "01-05 00:30", "01-05 01:00:00.001", "02-01 00:00"],
        ["01-05 00:00"],
    ]
    unaffected_folders = []
    for batch_id, times in enumerate(batches):
        job.apply(
            job.select(make_df(spark, LISTENS, list(map(make_listen, times)))), batch_id
        )
        unaffected_folders.append(job.table().folders(["2024-02-01"]))

    single_plays = [
        (at(time), at(time), 1) for time in ("01-05 01:00:00.001", "02-01 00:00")
    ]
    assert_rows_equal(
        job.read().select("start_ts", "end_ts", "plays"),
        [(at("01-01 00:00"), at("01-05 00:30"), 194), *single_plays],
    )
    assert unaffected_folders[0] == unaffected_folders[1] != []


XFAIL_ORC_TIMESTAMP_SHIFT = pytest.mark.xfail(
    strict=True,
    raises=AssertionError,
    reason="ORC reads times in the last second of 1969 back one second late",
)


@pytest.mark.parametrize(
    "file_format",
    ["parquet", "json", pytest.param("orc", marks=XFAIL_ORC_TIMESTAMP_SHIFT)],
)
def test_lake_ingests_exactly_once_and_reads_only_committed_files(
    spark, awkward_dir, tmp_path, file_format
):
    lake = Lake(spark, str(tmp_path / "lake"), file_format)
    source = ArchivedTopics(str(tmp_path / "inbox"), max_files_per_batch=1)
    for part in (0, 1):
        write_input_batch(awkward_dir, "listen_topic", tmp_path / "inbox", part)
    ingest_topics(source, lake, [LISTENS], AVAILABLE_NOW)

    remove_checkpoint_commit(Path(lake.checkpoint(LISTENS)), 1)
    data_file = next(Path(lake.folder(LISTENS)).glob("year=2024/month=12/day=*/part-*"))
    data_file.with_name(f"part-of-a-lost-task.{file_format}").write_bytes(
        data_file.read_bytes()
    )
    write_input_batch(awkward_dir, "listen_topic", tmp_path / "inbox", 2)
    for _ in range(2):
        ingest_topics(source, lake, [LISTENS], AVAILABLE_NOW)
    assert_matches_sql(lake.read(LISTENS), sql.INGEST_LISTEN_STREAM_SQL, awkward_dir)


def test_table_lake_can_be_compacted_between_batches(spark, awkward_dir, tmp_path):
    lake = TableLake(spark, str(tmp_path / "lake"))
    for part in range(3):
        write_input_batch(awkward_dir, "listen_topic", tmp_path / "inbox", part)
        ingest_topics(
            ArchivedTopics(str(tmp_path / "inbox")), lake, [LISTENS], AVAILABLE_NOW
        )
        compact(lake.table(LISTENS))
        remove_checkpoint_commit(Path(lake.checkpoint(LISTENS)), part)
    assert {
        row.files for row in get_partition_file_stats(lake.table(LISTENS)).collect()
    } == {1}
    assert_matches_sql(lake.read(LISTENS), sql.INGEST_LISTEN_STREAM_SQL, awkward_dir)


def test_enrichment_resumes_from_checkpoint(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    source = ArchivedTopics(str(tmp_path / "inbox"))
    for part in range(2):
        write_input_batch(
            awkward_dir, "listen_topic", tmp_path / "inbox", part, parts=2
        )
        enriched = enrich_listens(
            source.subscribe(spark, LISTENS), data.songs, data.state_codes
        )
        supervise_streams(
            [start_parquet_append(enriched, str(tmp_path), AVAILABLE_NOW)]
        )
    output_df = Dataset(spark, str(tmp_path)).read("events", enriched.schema)
    assert_matches_sql(output_df, sql.STREAM_ENRICH_LISTENS_SQL, awkward_dir)


def test_stream_failure_stops_all_streams_and_propagates_error(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inbox")
    # Write a synthetic corrupt file to make one stream fail.
    (tmp_path / "inbox" / "auth_topic.parquet" / "damaged.parquet").write_text(
        "not parquet"
    )
    with pytest.raises(StreamingQueryException, match="damaged.parquet"):
        ingest_topics(
            ArchivedTopics(input_dir),
            Lake(spark, str(tmp_path / "lake")),
            interval="1 second",
        )
    assert spark.streams.active == []


def test_subscription_uses_starting_offsets_and_counts_lost_offsets(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        listen_topic=messages(["{}"] * 4) + messages(["{}"] * 2, first_offset=7),
    )
    progress = queries.broker_subscription(spark, input_dir, {LISTENS: {0: 2}})
    assert_rows_equal(
        progress.select("first_offset", "last_offset", "messages", "lost_offsets"),
        [(2, 8, 4, 3)],
    )


def test_subscription_processes_backlog_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path, listen_topic=messages(["{}"]))
    for offset in (1, 2):
        add_file(tmp_path, "listen_topic", messages(["{}"], offset))
    batch_ids, merge = [], SubscriptionProgress.merge
    monkeypatch.setattr(
        SubscriptionProgress,
        "merge",
        lambda *args: batch_ids.append(args[2].number) or merge(*args),
    )
    assert_rows_equal(
        queries.broker_subscription(spark, input_dir, batch_limit=1).select("messages"),
        [(3,)],
    )
    assert batch_ids == [0, 1, 2]


def test_all_streams_stop_with_files_pending_and_resume(spark, tmp_path):
    for table in MESSAGE_TABLES.values():
        for offset in range(3):
            add_file(
                tmp_path / "inbox", table, messages([f'{{"userId":{offset}}}'], offset)
            )
    source = ArchivedTopics(str(tmp_path / "inbox"), max_files_per_batch=1)
    lake = Lake(spark, str(tmp_path / "lake"))

    def get_ingested_user_ids() -> list[list[int]]:
        return [
            sorted(row.user_id for row in lake.read(topic).collect())
            for topic in TOPICS
        ]

    ingest_topics(
        source,
        lake,
        interval="1000 hours",
        until=lambda streams: all(map(has_committed, streams)),
    )
    assert (
        list(map(len, get_ingested_user_ids())) == [1, 1, 1]
        and spark.streams.active == []
    )
    for _ in range(2):
        ingest_topics(source, lake, interval=AVAILABLE_NOW)
        assert get_ingested_user_ids() == [[0, 1, 2]] * 3
