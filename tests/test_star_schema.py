"""Tests for the star schema: hand-computed cases, failure recovery and idempotent reruns."""

import csv
import hashlib
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.plans import incremental
from playlake.plans.chain import run_pipeline
from playlake.plans.dimensions import (
    build_dim_artists,
    build_dim_datetime,
    build_dim_location,
    build_dimensions,
)
from playlake.plans.extract import extract_dashboard, read_extract
from playlake.plans.facts import build_fact
from playlake.plans.restatement import restate
from playlake.plans.sql import DIM_DATETIME_SQL, TOPICS_TO_DASHBOARD_SQL
from playlake.plans.user_history import OPEN_END_DATE, build_dim_users
from playlake.plans.warehouse import TABLES, Warehouse, refresh_warehouse
from playlake.quality.star import audit_level_attribution
from playlake.reports.dashboard import daily_metrics, with_unit_play_count
from playlake.schemas import TOPICS
from playlake.sources.dataset import Dataset, MissingSourceError
from playlake.sources.table import Table
from playlake.sources.topics import ArchivedTopics
from playlake.workspace import make_unique_name
from tests.builders import STATES, add_file, make_df, make_listen, song, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal

SCD_COLUMNS = ("level", "row_activation_date", "row_expiration_date", "current_row")

LEVEL_CHANGE_LISTENS = [
    make_listen("01-01 09:00"),
    make_listen("01-03 10:00", level="paid"),
    make_listen("01-05 08:00"),
    make_listen("01-05 08:10", level="paid"),
    make_listen("01-05 08:20"),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def january(day: int) -> date:
    return date(2024, 1, day)


def run_warehouse_refresh(spark, base_dir, listens, songs=None):
    staging = write_tables(
        base_dir / "staging",
        listen_events=listens,
        songs=songs or [song()],
        state_codes=STATES,
    )
    return refresh_warehouse(
        spark, staging, str(base_dir / "warehouse"), make_unique_name("warehouse")
    )


def test_level_changes_create_versions_with_empty_intervals_for_same_day_changes(spark):
    users = build_dim_users(make_df(spark, "listen_events", LEVEL_CHANGE_LISTENS * 2))
    expected = [
        ("free", january(1), january(3), 0),
        ("paid", january(3), january(5), 0),
        ("free", january(5), january(5), 0),
        ("paid", january(5), january(5), 0),
        ("free", january(5), OPEN_END_DATE, 1),
    ]
    assert_rows_equal(
        users.select("user_key", *SCD_COLUMNS),
        [(md5(f"7-{row[1]}-{row[0]}"), *row) for row in expected],
    )


def test_null_level_masks_change_and_tied_levels_share_change_group(spark):
    masked = [
        make_listen("01-01 09:00"),
        make_listen("01-02 09:00", level=None),
        make_listen("01-03 09:00", level="paid"),
    ]
    tied = [
        make_listen("01-01 09:00", user_id=8),
        *[make_listen("01-02 09:00", user_id=8, level=x) for x in ("paid", "free")],
    ]
    users = build_dim_users(make_df(spark, "listen_events", masked + tied))
    expected = [
        (7, "free", january(1), january(2), 1),
        (7, None, january(2), january(3), 1),
        (7, "paid", january(3), OPEN_END_DATE, 1),
        (8, "free", january(1), january(2), 0),
        (8, "free", january(2), january(2), 1),
        (8, "paid", january(2), OPEN_END_DATE, 1),
    ]
    assert_rows_equal(users.select("user_id", *SCD_COLUMNS), expected)


def test_guest_rows_are_open_ended_and_unversioned_ids_are_configurable(spark):
    guests = [
        make_listen("01-01 09:00", user_id=0),
        make_listen("01-02 09:00", user_id=0, level="paid"),
    ]
    listens = make_df(
        spark, "listen_events", [*guests, make_listen("01-01 09:00", user_id=1)]
    )
    expected = [
        (0, "free", january(1)),
        (0, "paid", january(2)),
        (1, "free", january(1)),
    ]
    users = build_dim_users(listens, flat_ids=[0]).select("user_id", *SCD_COLUMNS)
    assert_rows_equal(users, [(*row, OPEN_END_DATE, 1) for row in expected])


def test_dim_artists_strips_quotes_then_backslash_pairs_from_names(spark):
    names = {
        'a"b': "ab",
        "a\\b": "a\\b",
        "a\\\\b": "ab",
        'a\\"\\b': "ab",
        "a\\\\\\b ": "a\\b ",
    }
    artists = build_dim_artists(
        make_df(spark, "songs", [song(artist_id=raw, artist_name=raw) for raw in names])
    )
    assert_rows_equal(
        artists.select("artist_id", "name"), [*names.items(), ("N" * 15, "NA")]
    )


def test_location_keys_format_whole_number_coordinates_without_decimals(spark):
    listens = [
        make_listen(None),
        make_listen(None, state="DC", lat=-0.0, lon=None),
        make_listen(None, state=None, lat=0.0, lon=None),
    ]
    locations = build_dim_location(
        make_df(spark, "listen_events", listens), make_df(spark, "state_codes", STATES)
    )
    hash_inputs = [
        "40--75.5-Aton-Aland",
        "0-_dbt_utils_surrogate_key_null_-Aton-NA",
        "0-0-NA-NA",
    ]
    assert_rows_equal(
        locations.select("location_key"), [(md5(text),) for text in hash_inputs]
    )


def test_dim_datetime_matches_reference_sql(spark, empty_dir):
    calendar = build_dim_datetime(spark)
    assert calendar.count() == 10_969
    assert calendar.first() == (
        1696118400,
        datetime(2023, 10, 1),
        0,
        1,
        39,
        10,
        2023,
        True,
    )
    assert_matches_sql(calendar, DIM_DATETIME_SQL, empty_dir)


def test_row_counts_reflect_unmatched_listens_and_join_fanout(spark, tmp_path):
    # One case per month: (listens, expected fact row count, expected view row count).
    cases = {
        1: (LEVEL_CHANGE_LISTENS, 5, 8),
        2: ([make_listen("02-01 00:00", user_id=1)], 2, 4),
        3: ([make_listen("03-01 00:00", user_id=None)], 1, 0),
        4: ([make_listen("04-01 00:00", user_id=9, state="DC")], 1, 0),
        5: ([make_listen("05-01 00:00", user_id=9, artist="X", song="Two")], 2, 2),
        12: (
            [
                make_listen("12-31 00:59", user_id=9),
                make_listen("12-31 01:00", user_id=9),
            ],
            2,
            1,
        ),
    }
    artist_collisions = [
        song(song_id="S2", artist_id="A2", artist_name="X", title="Two")
    ]
    artist_collisions.append(
        song(song_id="S3", artist_id="A3", artist_name='"X"', title="Three")
    )
    warehouse = run_warehouse_refresh(
        spark,
        tmp_path,
        [row for rows, _, _ in cases.values() for row in rows],
        [song(), *artist_collisions],
    )

    for model, index in (("fact_streams", 1), ("wide_streams", 2)):
        expected = [
            (month, case[index]) for month, case in cases.items() if case[index]
        ]
        assert_rows_equal(
            warehouse.read(model).groupBy(F.month("ts")).count(), expected
        )


def test_refresh_updates_view_and_invalid_source_leaves_it_unchanged(spark, tmp_path):
    warehouse = run_warehouse_refresh(spark, tmp_path, [make_listen("01-01 09:00")])
    staging = tmp_path / "staging"
    add_file(staging, "listen_events", [make_listen("01-02 09:00")])
    refresh_warehouse(spark, str(staging), warehouse.path, warehouse.schema)

    make_df(spark, "songs", [song()]).drop("tempo").write.mode("overwrite").parquet(
        str(staging / "songs.parquet")
    )
    with pytest.raises(MissingSourceError, match="songs.*tempo"):
        refresh_warehouse(spark, str(staging), warehouse.path, warehouse.schema)
    assert (
        spark.sql(f"SELECT count(*) FROM {warehouse.schema}.wide_streams").first()[0]
        == 2
    )


def test_user_merge_is_order_independent_and_updates_only_users_in_batch(
    spark, tmp_path
):
    history = Table(spark, str(tmp_path))
    history.replace(
        build_dim_users(make_df(spark, "listen_events", LEVEL_CHANGE_LISTENS[2:3]))
    )
    staged = [LEVEL_CHANGE_LISTENS[2], make_listen("01-01 09:00", user_id=8)]
    for batch in (
        LEVEL_CHANGE_LISTENS[3:],
        LEVEL_CHANGE_LISTENS[:2],
        LEVEL_CHANGE_LISTENS[3:],
    ):
        staged += batch
        incremental.merge_user_history(
            history,
            *(make_df(spark, "listen_events", rows) for rows in (staged, batch)),
        )
    assert_rows_equal(
        history.read(),
        build_dim_users(make_df(spark, "listen_events", LEVEL_CHANGE_LISTENS)),
    )


def test_interrupted_merge_completes_on_rerun_and_rewrites_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    existing = [make_listen(f"01-0{day} 09:00") for day in (1, 3, 5)] + [
        make_listen("01-06 09:00", user_id=8)
    ]
    late = [make_listen("01-04 09:00", level="paid", city="Bury")]
    warehouse = run_warehouse_refresh(spark, tmp_path, existing)
    listens = make_df(spark, "listen_events", existing + late)
    batch = make_df(spark, "listen_events", late)
    states = make_df(spark, "state_codes", STATES)
    unchanged_dates = ["2024-01-01", "2024-01-03", "2024-01-06"]
    unchanged_folders = warehouse.table("fact_streams").folders(unchanged_dates)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "build_fact", raise_interrupted)
        incremental.merge_listens(warehouse, listens, batch, states)
    assert incremental.merge_listens(warehouse, listens, batch, states) == [
        "2024-01-04",
        "2024-01-05",
    ]
    assert incremental.merge_listens(warehouse, listens, batch, states) == [
        "2024-01-04"
    ]

    rebuilt = build_dimensions(listens, make_df(spark, "songs", [song()]), states)
    assert_rows_equal(warehouse.read("dim_location"), rebuilt["dim_location"])
    assert_rows_equal(warehouse.read("fact_streams"), build_fact(listens, rebuilt))
    assert warehouse.table("fact_streams").folders(unchanged_dates) == unchanged_folders


def test_pipeline_is_idempotent(spark, tiny_dir, tmp_path):
    data = Dataset(spark, tiny_dir)
    name = make_unique_name("chain")
    for _ in range(2):
        warehouse = run_pipeline(
            spark,
            ArchivedTopics(tiny_dir),
            data.song_lines,
            data.state_lines,
            str(tmp_path),
            name,
        )
    metrics = daily_metrics(with_unit_play_count(warehouse.read("wide_streams")))
    assert_matches_sql(metrics, TOPICS_TO_DASHBOARD_SQL, tiny_dir)


def test_level_attribution_counts_listen_once_when_multiple_versions_match(spark):
    unversioned = [
        make_listen("02-01 09:00", user_id=1),
        make_listen("02-02 09:00", user_id=1, level="paid"),
    ]
    renamed = [
        make_listen("03-01 09:00", user_id=8),
        make_listen("03-02 09:00", user_id=8, level="paid", last_name="Roe"),
    ]
    excluded = [make_listen(None), make_listen("01-01", user_id=0)]
    listens = make_df(
        spark,
        "listen_events",
        [*LEVEL_CHANGE_LISTENS[2:], *unversioned, *renamed, *excluded],
    )
    audit_df = audit_level_attribution(listens, build_dim_users(listens)).withColumn(
        "event_date", F.month("event_date")
    )
    unchanged = [
        (month, level, level, 1) for month in (2, 3) for level in ("free", "paid")
    ]
    assert_rows_equal(
        audit_df, [(1, "free", "free", 2), (1, "paid", "free", 1), *unchanged]
    )


def test_view_is_readable_from_new_catalog_and_extract_round_trips(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        '"',
        '""',
        'a,"b"\\',
        "\\N",
        "one\ntwo",
        "one\r\ntwo\r",
        "\r",
        "#é🎵 ",
    ]
    listens = [
        make_listen("01-01 09:00:00.000123", user_id=user, first_name=name)
        for user, name in enumerate(names, 10)
    ]
    path = run_warehouse_refresh(
        spark, tmp_path, listens, [song(tempo=0.1 + 0.2, duration=float("nan"))]
    ).path
    view = Warehouse(spark, path, make_unique_name("reader")).read("wide_streams")

    partition = extract_dashboard(spark, path, str(tmp_path / "extract")).first()
    assert partition.row_count == len(names)
    assert_rows_equal(read_extract(spark, partition.folder, view.schema), view)
    with next(Path(partition.folder).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert sorted(row["first_name"] for row in csv.DictReader(file)) == sorted(
            name or "" for name in names
        )

    run_warehouse_refresh(spark, tmp_path, [make_listen("01-02 09:00")])
    assert extract_dashboard(spark, path, str(tmp_path / "extract")).count() == 2


def test_restatement_rewrites_only_changed_data_and_is_idempotent(spark, tmp_path):
    events = [
        make_listen("01-01 09:00"),
        make_listen("01-02 09:00", song="Two"),
        make_listen("01-03 09:00", song="Old"),
    ]
    warehouse = run_warehouse_refresh(
        spark, tmp_path, events, [song(), song(song_id="S0", title="Old")]
    )
    songs = make_df(
        spark,
        "songs",
        [
            song(tempo=90.0),
            song(song_id="S2", title="Two"),
            song(song_id="S3", title="Two"),
        ],
    )
    inputs = (
        make_df(spark, "listen_events", events),
        songs,
        make_df(spark, "state_codes", STATES),
    )

    def list_folders() -> list[str]:
        return [folder for name in TABLES for folder in warehouse.table(name).folders()]

    before = list_folders()
    expected = [
        (1, 0, 0, 0, 0, 0, 1, 1),
        (1, 1, 0, 0, 1, 0, 1, 2),
        (1, 0, 1, 0, 1, 0, 1, 1),
    ]
    assert_rows_equal(
        restate(warehouse, *inputs),
        [(january(day), *row) for day, row in enumerate(expected, 1)],
    )
    after = list_folders()
    restate(warehouse, *inputs)
    # Two fact partitions and the song dimension were rewritten.
    assert len(set(after) - set(before)) == 3 and list_folders() == after
