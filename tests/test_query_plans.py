"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import salted_join, skew_join
from playlake.operators.periods import filter_by_dates
from playlake.operators.ranking import top_k_per_group
from playlake.plans.facts import build_fact
from playlake.plans.incremental import merge_user_history
from playlake.plans.user_history import build_dim_users
from playlake.plans.warehouse import refresh_warehouse, materialize_dimensions
from playlake.reports.audience import rolling_active_users
from playlake.schemas import LISTENS
from playlake.sources.dataset import Dataset
from playlake.sources.lake import Lake
from playlake.sources.payloads import decode
from playlake.sources.table import Table
from playlake.workspace import make_unique_name
from tests.builders import STATES, make_df, make_listen, song, write_tables
from tests.compare import assert_rows_equal

# Settings that make Spark plan small inputs like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data(spark, tiny_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return Dataset(spark, tiny_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, settings, how):
    settings(LARGE_DATA_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.sha1(F.col("id").cast("string"))
    )
    lookup = (
        spark.range(1000)
        .groupBy((F.col("id") % 500).alias("key"))
        .count()
        .filter("count > 1")
    )

    baseline_df = df.join(lookup, "key", how)
    skew_join_df = skew_join(df, lookup, ["key"], how)
    assert sorted(baseline_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in get_executed_plan(
        skew_join_df
    ) and "skew=true" not in get_executed_plan(baseline_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_distributes_identical_rows_unless_lookup_is_broadcast(
    spark, settings, how
):
    df = spark.range(60_000, numPartitions=16).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 5000).alias("key")
    )
    lookup = spark.range(1000).select(
        F.col("id").alias("key"), F.lit("found").alias("value")
    )
    assert "_salt" not in get_executed_plan(salted_join(df, lookup, ["key"], how))

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for skewed_df in (df, df.fillna(7)):
        baseline_df, salted_df = skewed_df.join(lookup, "key", how), salted_join(
            skewed_df, lookup, ["key"], how
        )
        assert_rows_equal(salted_df, baseline_df)
        assert (
            max(
                row["count"]
                for row in salted_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 10_000
        )


def test_salted_and_broadcast_joins_build_same_fact(spark, awkward_dir, settings):
    data = Dataset(spark, awkward_dir)
    dimensions = materialize_dimensions(data)
    expected = build_fact(data.listens, dimensions).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(build_fact(data.listens.repartition(5), dimensions), expected)


def test_fact_uses_only_equi_joins_without_forced_broadcast(data, settings):
    dimensions = materialize_dimensions(data)
    settings(LARGE_DATA_CONF)
    plan = get_executed_plan(build_fact(data.listens, dimensions))
    assert plan.count("SortMergeJoin") == 5
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_top_k_applies_partial_limit_before_shuffle(data):
    plan = get_executed_plan(top_k_per_group(data.listens, ["state"], ["ts"], 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_user_history_uses_three_shuffles_plus_one_for_unversioned_rows(data):
    assert get_executed_plan(build_dim_users(data.listens)).count("Exchange") == 4


def test_filters_after_decode_do_not_reparse_json(data):
    plan = get_executed_plan(
        decode(data.messages(LISTENS), LISTENS).filter(
            "ts IS NOT NULL AND user_id <> 0"
        )
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_reports_prune_columns_and_push_down_filters(data):
    plan = get_executed_plan(rolling_active_users(data.listens))
    assert (
        "ReadSchema: struct<ts:timestamp,user_id:bigint>" in plan
        and "Not(EqualTo(user_id,0))" in plan
    )


def test_read_day_prunes_lake_partitions(spark, data, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.backfill({LISTENS: data.listens})
    plan = get_executed_plan(lake.read_day(LISTENS, date(2024, 11, 30)))
    assert re.search(
        r"PartitionFilters: \[[^]]*make_date\(year#\d+, month#\d+, day#\d+[^]]* = 2024-11-30",
        plan,
    )


def test_date_filters_on_unpartitioned_table_are_pushed_down_as_ranges(spark, data):
    days = spark.createDataFrame(
        [(date(2024, 11, day),) for day in (1, 2, 30)], "event_date date"
    )
    filtered_df = filter_by_dates(data.listens, days)
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", get_executed_plan(filtered_df)
    )[1]
    assert re.findall(r"2024-(11-\d\d)", pushed_filters) == [
        "11-01",
        "11-02",
        "11-30",
        "11-30",
    ]
    assert (
        filtered_df.count()
        == data.listens.filter(
            F.to_date("ts").isin([day for (day,) in days.collect()])
        ).count()
        > 0
    )


def test_subsequent_merge_needs_only_listens_from_batch_dates(spark, tmp_path):
    past = [
        make_listen("01-01 09:00"),
        make_listen("01-09 09:00"),
        make_listen("01-02 09:00", user_id=0),
    ]
    late = [
        make_listen("01-05 09:00", level="paid"),
        make_listen("01-05 09:00", user_id=0),
    ]
    history, (past_df, late_df) = Table(spark, f"{tmp_path}/users"), (
        make_df(spark, LISTENS, x) for x in (past, late)
    )
    history.replace(build_dim_users(past_df))
    merge_user_history(history, past_df, past_df)
    merge_user_history(history, late_df, late_df)
    assert_rows_equal(history.read(), build_dim_users(past_df.union(late_df)))


def test_wide_view_distributes_user_join_fanout_across_partitions(
    spark, tmp_path, settings
):
    changing = [
        make_listen(f"01-01 09:{minute:02}", level=("free", "paid")[minute % 2])
        for minute in range(40)
    ]
    stable = [make_listen("01-01 09:00", user_id=user) for user in range(100, 10_000)]
    staging = write_tables(
        tmp_path / "staging",
        listen_events=changing + stable,
        songs=[song()],
        state_codes=STATES,
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    view = refresh_warehouse(
        spark, staging, f"{tmp_path}/warehouse", make_unique_name("warehouse")
    ).read("wide_streams")

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = view.select("user_id", F.spark_partition_id().alias("task")).collect()
    partition_ids = [row.task for row in rows if row.user_id == 7]
    assert len(partition_ids) == 40 * 20 == len(rows) - len(stable)
    assert (
        max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
        and len(set(partition_ids)) >= 5
    )
