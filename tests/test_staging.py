"""Tests for reruns, interruptions and side effects of the load and maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from playlake.schemas import LISTENS, LOGINS, PAGE_VIEWS, SONG_SCHEMA, TOPICS
from playlake.session import run_concurrently
from playlake.sources.lake import Lake, TableLake
from playlake.sources.table import EVENT_DATE, Table
from playlake.staging import compaction, queries
from playlake.staging.inspection import preview
from playlake.staging.retention import expire_partitions, read_expired_totals
from playlake.staging.sql import COMPACTED_DAYS_SQL
from tests.builders import at, make_df, lines, make_listen, messages, on
from tests.compare import assert_matches_sql, assert_rows_equal


def list_partition_files(tmp_path, day: str) -> set:
    files = set(tmp_path.glob(f"staging/{LISTENS}/{EVENT_DATE}={day}/*.parquet"))
    assert files
    return files


def test_preview_reports_schema_for_each_topic(spark, tmp_path):
    lake, reports = Lake(spark, str(tmp_path)), []
    lake.backfill(
        {topic: make_df(spark, topic, [make_listen("01-01 09:00")]) for topic in TOPICS}
    )
    preview(lake, report=reports.append)
    assert [text.split()[0] for text in reports] == [
        f"lake_{topic}" for topic in TOPICS
    ]
    assert "success: boolean" in reports[2] and all(
        "day: integer" in text for text in reports
    )


def test_concurrent_lake_previews_are_isolated(spark, tmp_path):
    lakes = {size: Lake(spark, str(tmp_path / str(size))) for size in (1, 2, 3)}
    for size, lake in lakes.items():
        lake.backfill(
            {
                topic: make_df(
                    spark, topic, [make_listen("01-01 09:00", user_id=size)] * size
                )
                for topic in TOPICS
            }
        )

    for size, df in zip(lakes, run_concurrently(spark, preview, lakes.values())):
        assert_rows_equal(
            df.select("topic", "user_id", "total_rows"),
            [(topic, size, size) for topic in TOPICS] * size,
        )


def test_retention_counts_rows_once_after_interruption_and_late_data(
    spark, tmp_path, monkeypatch
):
    lake = TableLake(spark, str(tmp_path))
    discarded = []
    original_replace = Table.replace
    events = list(map(make_listen, ["01-01 23:59", "01-01 23:59", "01-02 00:00", None]))
    lake.backfill({topic: make_df(spark, topic, events) for topic in TOPICS})
    expired, *retained = lake.table(LISTENS).folders()

    def fail_before_dropping_partitions(table, *args, **kwargs):
        if table.partition_by:
            raise InterruptedError
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_before_dropping_partitions)
        expire_partitions(lake, date(2024, 1, 5), 3, discarded.append)
    assert discarded == []

    lake.backfill({LISTENS: make_df(spark, LISTENS, events[:1])})
    expire_partitions(lake, date(2024, 1, 5), 3, discarded.append)
    assert_rows_equal(
        read_expired_totals(lake, LISTENS), [(date(2024, 1, 1), "free", "AA", 3)]
    )
    assert (
        lake.table(LISTENS).folders() == retained
        and expired in discarded
        and len(discarded) == 4
    )


@on("awkward", "small")
def test_compaction_leaves_one_file_per_small_partition(spark, data_dir):
    stats_df = queries.lake_compaction(spark, data_dir)
    assert_matches_sql(
        stats_df.drop("files_before", "files_after"), COMPACTED_DAYS_SQL, data_dir
    )
    assert stats_df.agg(
        F.max("files_before") > 1, F.collect_set("files_after")
    ).first() == (True, [1])


def test_compaction_splits_large_partition_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    day = F.date_from_unix_date(F.least(F.col("id"), F.lit(1)).cast("int"))
    df = spark.range(3000).select(
        F.sha1(F.col("id").cast("string")).alias("text"), day.alias(EVENT_DATE)
    )
    table = Table(spark, str(tmp_path), EVENT_DATE)
    for _ in range(4):
        table.append(df)
    target_bytes = (
        compaction.get_partition_file_stats(table).agg(F.max("bytes")).first()[0] // 2
        + 1
    )
    rewrite = compaction._rewrite

    def rewrite_then_fail(*args):
        rewrite(*args)
        raise InterruptedError

    def get_file_counts() -> list[int]:
        return [
            row.files
            for row in sorted(compaction.get_partition_file_stats(table).collect())
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "_rewrite", rewrite_then_fail)
        compaction.compact(table, target_bytes, partitions_per_commit=1)
    assert get_file_counts() == [1, 4]
    compacted_folders = table.folders(["1970-01-01"])

    compaction.compact(table, target_bytes)
    assert (
        get_file_counts() == [1, 2]
        and table.folders(["1970-01-01"]) == compacted_folders
    )
    assert_rows_equal(table.read(), df.collect() * 4)
