"""Test merges that patch the fact table's daily partitions instead of rebuilding them. All listens are synthetic."""

import pytest

from playlake.operators import slots
from playlake.plans import incremental
from playlake.plans.dimensions import build_dimensions
from playlake.plans.facts import build_fact
from playlake.plans.user_history import build_hourly_runs
from playlake.plans.warehouse import Warehouse, refresh_warehouse
from playlake.plans.wide import FACT_STREAMS
from playlake.schemas import LISTENS
from playlake.workspace import make_unique_name
from tests.builders import STATES, at, make_df, make_listen, song, write_tables
from tests.compare import assert_rows_equal

BASELINE_LISTENS = [
    make_listen(f"01-0{day} 10:{minute:02}", user_id=8)
    for day in (1, 2, 3)
    for minute in range(40)
]
STORED_LISTENS = [
    *BASELINE_LISTENS,
    make_listen("01-02 09:00"),
    make_listen("01-03 09:00"),
    make_listen(None),
]
# The first listen backdates user 7's dimension version; the others share a timestamp with a stored listen.
LATE_LISTENS = [
    make_listen("01-01 09:00"),
    BASELINE_LISTENS[0],
    make_listen("01-01 10:01", user_id=9, city="Bury"),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    staging = write_tables(
        tmp_path / "staging",
        listen_events=STORED_LISTENS,
        songs=[song()],
        state_codes=STATES,
    )
    return refresh_warehouse(
        spark, staging, f"{tmp_path}/warehouse", make_unique_name("warehouse")
    )


@pytest.fixture
def resolved(monkeypatch) -> list[int]:
    """Record how many listens each merge joins to the dimensions."""
    counts = []

    def build_fact_spy(listens, dimensions):
        counts.append(listens.count())
        return build_fact(listens, dimensions)

    monkeypatch.setattr(incremental, "build_fact", build_fact_spy)
    return counts


def merge(warehouse: Warehouse) -> list[str]:
    listens, batch = (
        make_df(warehouse.spark, LISTENS, rows)
        for rows in (STORED_LISTENS + LATE_LISTENS, LATE_LISTENS)
    )
    return incremental.merge_listens(
        warehouse, listens, batch, make_df(warehouse.spark, "state_codes", STATES)
    )


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    tables = (
        (LISTENS, STORED_LISTENS + LATE_LISTENS),
        ("songs", [song()]),
        ("state_codes", STATES),
    )
    listens, songs, states = (make_df(warehouse.spark, *table) for table in tables)
    assert_rows_equal(
        warehouse.read(FACT_STREAMS),
        build_fact(listens, build_dimensions(listens, songs, states)),
    )


def test_merge_reprocesses_only_listens_at_affected_timestamps(warehouse, resolved):
    for expected_days in (["2024-01-01", "2024-01-02", "2024-01-03"], ["2024-01-01"]):
        assert merge(warehouse) == expected_days
        assert_matches_full_rebuild(warehouse)
    assert resolved == [7, 5]


def test_interrupted_patch_resumes_without_duplicates_on_slot_collisions(
    warehouse, resolved, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(slots, "_WORDS", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "build_fact", interrupt)
        merge(warehouse)
    merge(warehouse)
    assert_matches_full_rebuild(warehouse)
    assert 7 < resolved[0] < len(BASELINE_LISTENS)


def test_partition_is_rebuilt_if_marked_stale_or_has_many_small_files(
    spark, warehouse, resolved
):
    fact = warehouse.table(FACT_STREAMS)
    fragmented_days = ["2024-01-03"]
    fact.replace(
        fact.read(fragmented_days).repartition(12), fragmented_days, rebalance=False
    )
    warehouse.table("stale_days").append(
        spark.createDataFrame([(at("01-02").date(),)], "event_date date")
    )
    merge(warehouse)
    assert_matches_full_rebuild(warehouse)
    assert resolved == [5 + 41 + 41]
    assert len(warehouse.table(FACT_STREAMS).read(fragmented_days).inputFiles()) == 1


def test_user_history_aggregates_by_hour_and_state_before_shuffle(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    runs = build_hourly_runs(
        make_df(
            spark,
            LISTENS,
            [*BASELINE_LISTENS, make_listen("01-01 10:20:30", user_id=8, level="paid")],
        )
    )
    actual = sorted(
        (row.event_date.day, row.hour_run, row.level) for row in runs.collect()
    )
    assert actual == [
        (1, 0, "free"),
        (1, 1, "paid"),
        (1, 2, "free"),
        (2, 0, "free"),
        (3, 0, "free"),
    ]

    node = runs._jdf.queryExecution().executedPlan()
    shuffle_row_counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffle_row_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        node = node.children().head()
    assert shuffle_row_counts[0] == 4
