"""Tests for table storage and the shared workspace."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playlake.sources.table import (
    EVENT_DATE,
    NULL_PARTITION,
    ConcurrentWriteError,
    IdempotencyToken,
    Table,
)
from playlake.workspace import materialize, get_shared_folder, make_unique_name
from tests.compare import assert_rows_equal

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
INITIAL_ROWS = [(1, FIRST), (2, SECOND), (3, None)]


def rows(spark, values):
    return spark.createDataFrame(values, f"n int, {EVENT_DATE} date")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "it's a table"), EVENT_DATE)
    seeded_table.replace(rows(spark, INITIAL_ROWS))
    return seeded_table


def reopen_and_read(table):
    return Table(table.spark, table.path).read()


def test_partition_overwrite_can_empty_partition_and_preserves_other_files(
    spark, table
):
    unchanged_folders = table.folders(["2024-01-02"])
    table.replace(rows(spark, [(9, FIRST)]), ["2024-01-01", NULL_PARTITION])
    assert_rows_equal(reopen_and_read(table), [(9, FIRST), (2, SECOND)])
    assert table.folders(["2024-01-02"]) == unchanged_folders
    assert [folder.rpartition("=")[2] for folder in table.superseded_folders()] == [
        "2024-01-01",
        NULL_PARTITION,
    ]


def test_failed_write_or_validation_preserves_previous_version(table):
    def fail_validation(written_df):
        raise ValueError(f"refused {written_df.count()} rows")

    with pytest.raises(Exception, match="halfway"):
        table.replace(
            table.read().withColumn(
                "n", F.when(F.col("n") == 2, F.raise_error("halfway")).otherwise(0)
            )
        )
    with pytest.raises(ValueError, match="refused 1 rows"):
        table.replace(table.read().limit(1), check=fail_validation)
    assert_rows_equal(reopen_and_read(table), INITIAL_ROWS)


def test_append_with_idempotency_token_is_applied_once(spark, table):
    for batch_id in (0, 0, 1, 2, 1, 3):
        Table(spark, table.path).append(
            rows(spark, [(batch_id, FIRST)]), stamp=IdempotencyToken("feed", batch_id)
        )
    assert_rows_equal(
        reopen_and_read(table),
        [*INITIAL_ROWS, *[(batch_id, FIRST) for batch_id in range(4)]],
    )


def test_stream_can_replay_last_batch_but_not_restart_from_zero(spark, table):
    for batch_id in (0, 1, 1):
        table.append(
            rows(spark, [(batch_id, FIRST)]), stamp=table.batch_stamp(batch_id)
        )
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.batch_stamp(0)


def test_conflicting_write_fails_and_preserves_first_commit(spark, table):
    stale_writer = Table(spark, table.path)
    table.append(rows(spark, [(4, FIRST)]))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(rows(spark, []))
    assert_rows_equal(reopen_and_read(table), [*INITIAL_ROWS, (4, FIRST)])


def test_partition_rewrite_preserves_concurrent_appends_but_conflicts_with_another_rewrite(
    spark, table
):
    rewriter = Table(spark, table.path)
    stale_writer = Table(spark, table.path)
    table.append(rows(spark, [(4, FIRST)]))
    rewriter.replace(rows(spark, [(9, FIRST)]), ["2024-01-01"])
    table.append(rows(spark, [(5, FIRST)]))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(rows(spark, [(8, FIRST)]), ["2024-01-01"])
    assert_rows_equal(
        reopen_and_read(table), [(9, FIRST), (4, FIRST), (5, FIRST), *INITIAL_ROWS[1:]]
    )


def test_catalog_returns_last_published_version(spark, table):
    name = make_unique_name("published")
    table.publish(name)
    table.replace(rows(spark, [(9, FIRST)]), ["2024-01-01"])
    assert_rows_equal(spark.table(name), INITIAL_ROWS)
    table.publish(name)
    assert_rows_equal(spark.table(name), [(9, FIRST), *INITIAL_ROWS[1:]])


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in name for name in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
