"""End-to-end tests of the daily workflow through the CLI."""

import pytest

from playlake.cli import main
from playlake.schemas import LISTENS, LOGINS, MESSAGE_TABLES, SONG_SCHEMA
from playlake.sources.table import Table
from playlake.workspace import make_unique_name
from tests.builders import make_listen, messages, payload, write_tables
from tests.compare import assert_rows_equal


def test_end_to_end_from_archive_and_csv_to_dashboard(spark, tmp_path, capsys):
    events = [
        make_listen("11-30 09:00"),
        make_listen("11-30 09:05", user_id=8, page="Close Account"),
        make_listen("12-01 09:00"),
    ]
    topics = {
        table: messages([payload(topic, event) for event in events])
        for topic, table in MESSAGE_TABLES.items()
    }
    write_tables(tmp_path / "archive", **topics)
    (tmp_path / "songs.csv").write_text("S1,One,A1,Ann" + "," * 10)
    (tmp_path / "states.csv").write_text(
        "state_code,state_name\nAA ,Aland\n", "utf-8-sig"
    )
    staging = make_unique_name("staging")
    warehouse = make_unique_name("warehouse")

    def run_cli(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    run_cli("ingest --archive ~/archive --lake ~/lake --once")
    assert "2024-12-01 09:00" in run_cli("inspect --lake ~/lake")
    run_cli(
        f"load-day --lake ~/lake --staging ~/staging --run-date 2024-12-01 --schema {staging}"
    )
    run_cli("load-songs --csv ~/songs.csv --staging ~/staging")
    run_cli("load-songs --csv ~/songs.csv --staging ~/staging --merge")
    assert len(run_cli("superseded --table ~/staging/songs").splitlines()) == 1
    run_cli("load-states --csv ~/states.csv --staging ~/staging --trim")
    run_cli(f"refresh --staging ~/staging --warehouse ~/warehouse --schema {warehouse}")
    assert "2024-11-30" in run_cli(
        f"restate --staging ~/staging --warehouse ~/warehouse --schema {warehouse}"
    )
    assert "play_date=2024-11-30" in run_cli(
        "extract --warehouse ~/warehouse --output ~/extract"
    )
    run_cli("compact --table ~/warehouse/fact_streams")
    assert_rows_equal(
        spark.sql(f"SELECT user_id, state FROM {warehouse}.wide_streams"),
        [(7, "Aland"), (8, "Aland")],
    )

    url = f"jdbc:derby:memory:{staging};create=true"
    assert "09:05" in run_cli(
        f"export-day --lake ~/lake --rejects ~/rejects --day 2024-11-30 --url {url}"
    )

    assert "2024-12-01" in run_cli(
        f"load-late --lake ~/lake --staging ~/staging --schema {staging}"
    )
    run_cli(f"erase --staging ~/staging --ledger ~/ledger --schema {staging}")
    assert "2024" not in run_cli(
        f"load-late --lake ~/lake --staging ~/staging --schema {staging}"
    )
    run_cli("run most_played_songs --tables ~/staging --output ~/top")
    assert_rows_equal(
        Table(spark, str(tmp_path / "top")).read(), [(1, "Ann", "One", 2)]
    )


def test_builds_live_table_from_raw_topics(spark, tmp_path, capsys):
    login = payload(LOGINS, make_listen("11-30 09:00", success=True))
    listen = payload(LISTENS, make_listen("11-30 09:07"))
    archive = write_tables(
        tmp_path / "archive",
        auth_topic=messages([login]),
        listen_topic=messages([listen]),
    )
    main(
        [
            "live",
            "login-to-listen",
            "--archive",
            archive,
            "--output",
            str(tmp_path / "live"),
            "--once",
        ]
    )
    assert "|2024-11-30 09:00:00|2024-11-30 09:07:00|1 " in capsys.readouterr().out


def test_load_songs_maps_columns_by_header_and_fails_atomically(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text(
        ",".join(reversed(SONG_SCHEMA.names)) + ",extra\n" + "," * 12 + "One,S1,x"
    )
    (tmp_path / "drop" / "b.csv").write_text("S2,Two" + "," * 12)
    command = [
        "load-songs",
        "--csv",
        str(tmp_path / "drop"),
        "--staging",
        str(tmp_path),
    ]
    main(command)
    (tmp_path / "drop" / "a.csv").write_text("title,song_id\nThree,S3")
    with pytest.raises(SystemExit, match="unchanged"):
        main(command)
    assert_rows_equal(
        Table(spark, str(tmp_path / "songs")).read().select("song_id", "title"),
        [("S1", "One"), ("S2", "Two")],
    )
