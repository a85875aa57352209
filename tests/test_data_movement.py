"""Check what the expensive jobs shuffle and write as intermediate results. All listens here are synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from playlake.learning.queries import CUTOFF
from playlake.learning.recommendations import recommend_songs
from playlake.operators.joins import filter_to_hot_keys
from playlake.plans import extract
from playlake.plans.facts import build_fact
from playlake.plans.incremental import merge_listens
from playlake.plans.restatement import restate
from playlake.plans.warehouse import Warehouse, refresh_warehouse
from playlake.plans.wide import FACT_STREAMS, WIDE_STREAMS, find_wide_view_hot_keys
from playlake.schemas import LISTENS
from playlake.workspace import make_unique_name
from tests.builders import STATES, make_df, make_listen, song, write_tables
from tests.compare import assert_rows_equal

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EVENTS = [
    make_listen("01-01 09:00"),
    make_listen("01-02 09:00", user_id=1),
    make_listen("01-03 09:00", song="Two"),
]


def get_shuffle_columns(df: DataFrame) -> list[tuple[set[str], set[str]]]:
    """Return the input columns and partition keys of each shuffle in the query plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    return [
        tuple(set(re.findall(r"(\w+)#", part)) for part in exchange)
        for exchange in exchanges
    ]


def count_shuffled_rows(df: DataFrame, columns: set[str]) -> int:
    """Count shuffled rows that include `columns`. `df` must already have been collected with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and columns <= set(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record the DataFrames written during the test."""
    written_dfs = []

    def make_spy(write):
        def spy(writer, *args, **options):
            written_dfs.append(writer._df)
            return write(writer, *args, **options)

        return spy

    for method in ("parquet", "save", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return written_dfs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    staging = write_tables(
        tmp_path / "staging", listen_events=EVENTS, songs=[song()], state_codes=STATES
    )
    return refresh_warehouse(
        spark, staging, f"{tmp_path}/warehouse", make_unique_name("warehouse")
    )


def test_recommendations_prune_candidates_and_are_independent_of_block_size(
    spark, written
):
    rng, num_members = random.Random(2), 200
    plays = [
        make_listen(f"11-01 10:0{minute}", user_id=user, session_id=session, song=title)
        for user in range(1, num_members + 1)
        for session in range(2 + user % 8)
        for minute, title in enumerate(["Hit", f"Song {int(300 * rng.random() ** 2)}"])
    ]
    listens = make_df(
        spark,
        LISTENS,
        [*plays, make_listen("11-01 10:00", user_id=num_members + 1, song="Unlinked")],
    )
    expected = recommend_songs(listens, CUTOFF).collect()
    assert max(df.count() for df in written if "score" in df.columns) < 50 * num_members
    assert_rows_equal(
        recommend_songs(listens, CUTOFF, block_entries=2, long_library=7), expected
    )


def test_restatement_user_lookup_does_not_shuffle_text_columns(
    spark, warehouse, settings, written
):
    settings(NO_BROADCAST)
    songs = make_df(spark, "songs", [song(), song(song_id="S2", title="Two")])
    impact = restate(
        warehouse,
        make_df(spark, LISTENS, EVENTS),
        songs,
        make_df(spark, "state_codes", STATES),
    )
    user_shuffles = [
        columns
        for df in written
        for columns, keys in get_shuffle_columns(df)
        if "user_id" in keys
    ]
    assert user_shuffles and not any(
        columns & {"song", "artist_name", "city"} for columns in user_shuffles
    )
    assert_rows_equal(
        impact.select("gained", "fact_rows_after"), [(0, 1), (0, 2), (1, 1)]
    )


def test_hot_key_detection_does_not_shuffle_fact_table(warehouse, written):
    hot_keys = find_wide_view_hot_keys(
        warehouse.read(FACT_STREAMS), warehouse.dimensions(), 10
    )
    assert not any(
        {"user_key", "song_key"} <= columns
        for df in written
        for columns, _ in get_shuffle_columns(df)
    )
    # User 1 has four of the view's five rows.
    assert_rows_equal(
        hot_keys.filter("dimension = 'dim_users'").select("salts"), [(8,), (2,)]
    )


def test_extract_raises_on_row_count_mismatch(spark, warehouse, tmp_path, monkeypatch):
    original_read = extract.read_extract
    monkeypatch.setattr(
        extract,
        "read_extract",
        lambda *args: original_read(*args).filter("user_id = 1"),
    )
    with pytest.raises(RuntimeError, match="have 4 rows, and the view has 5"):
        extract.extract_dashboard(spark, warehouse.path, f"{tmp_path}/extract")


def test_wide_view_joins_large_dimension_before_broadcast_dimensions(
    spark, warehouse, settings
):
    expected = warehouse.read(WIDE_STREAMS).collect()
    songs = warehouse.read("dim_songs")
    unplayed = spark.range(30_000).select(
        F.md5(F.col("id").cast("string")).alias("song_key")
    )
    warehouse.store_dimensions(
        {"dim_songs": songs.unionByName(unplayed, allowMissingColumns=True)}
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "150k"})
    warehouse.publish()

    fact_shuffles = [
        columns
        for columns, _ in get_shuffle_columns(warehouse.read(WIDE_STREAMS))
        if "ts" in columns
    ]
    assert fact_shuffles == [set(warehouse.read(FACT_STREAMS).columns)]
    assert_rows_equal(warehouse.read(WIDE_STREAMS), expected)


def test_merge_does_not_shuffle_user_or_artist_keys_with_song_titles(
    spark, warehouse, settings, written
):
    rows_before = warehouse.read(FACT_STREAMS).collect()
    late_events = EVENTS[:1]
    settings(NO_BROADCAST)
    listens = make_df(spark, LISTENS, EVENTS + late_events)
    batch = make_df(spark, LISTENS, late_events)
    merge_listens(warehouse, listens, batch, make_df(spark, "state_codes", STATES))

    title_shuffles = [
        columns
        for df in written
        for columns, _ in get_shuffle_columns(df)
        if {"ts", "song"} <= columns
    ]
    assert title_shuffles and not any(
        columns & {"user_key", "artist_key", "date_hour"} for columns in title_shuffles
    )
    assert_rows_equal(
        warehouse.read(FACT_STREAMS),
        [*rows_before, min(rows_before, key=lambda row: row.ts)],
    )


def test_large_catalog_join_does_not_shuffle_hot_key_listens(spark, tmp_path, settings):
    unplayed = [song(song_id=f"U{i}", title=f"Unplayed {i}") for i in range(10_000)]
    # The hit song has two catalog rows, whose artist names normalize to the same value.
    hit = [
        song(song_id=name, artist_id=name, artist_name=name, title="Hit")
        for name in ("Duo", '"Duo"')
    ]
    unmatched = [
        make_listen("01-02 09:00", artist="Duo", song=title)
        for title in ("Unlisted", None)
    ]
    events = [
        *[make_listen("01-01 09:00", artist="Duo", song="Hit")] * 20,
        *unmatched,
        make_listen(None, artist=None),
    ]
    staging = write_tables(
        tmp_path / "staging",
        listen_events=events,
        songs=hit + unplayed,
        state_codes=STATES,
    )
    warehouse = refresh_warehouse(
        spark, staging, f"{tmp_path}/warehouse", make_unique_name("warehouse")
    )

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "50k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact = build_fact(make_df(spark, LISTENS, events), warehouse.dimensions())
    rows = fact.collect()
    assert count_shuffled_rows(fact, {"ts", "song"}) == 3
    assert len(rows) == 20 * 4 + 2 * 2 + 1
    assert_rows_equal(warehouse.read(FACT_STREAMS), rows)


@pytest.mark.parametrize(
    ("room", "expected"), [(0, ""), (1, "aa"), (2, "aa"), (3, "aabc"), (9, "aabcd")]
)
def test_hot_key_filter_respects_row_budget_and_keeps_all_rows_per_key(
    spark, room, expected
):
    df, lookup = (
        spark.createDataFrame([(key,) for key in keys], "key string")
        for keys in ("aaabbccdx", "aabcde")
    )
    assert sorted(
        row.key for row in filter_to_hot_keys(df, lookup, ["key"], room).collect()
    ) == list(expected)


def test_summary_aggregates_fact_table_before_joining_users(warehouse, settings):
    settings(NO_BROADCAST)
    summary = warehouse.summary()
    user_shuffles = [
        columns
        for columns, keys in get_shuffle_columns(summary)
        if keys == {"user_key"}
    ]
    assert user_shuffles and not any("song_key" in columns for columns in user_shuffles)
    assert_rows_equal(
        summary.filter("kind = 'view'").select("row_count", "distinct_keys"), [(5, 2)]
    )
