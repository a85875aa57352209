"""Builders for small test tables. All names, IDs and malformed messages are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.sources.payloads import get_json_field_names

TABLE_SCHEMAS = {
    **schemas.EVENT_SCHEMAS,
    **dict.fromkeys(schemas.MESSAGE_TABLES.values(), schemas.MESSAGE_SCHEMA),
    "songs": schemas.SONG_SCHEMA,
    "state_codes": schemas.STATE_SCHEMA,
    "song_csv_lines": schemas.LINE_SCHEMA,
    "state_csv_lines": schemas.LINE_SCHEMA,
}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

STATES = [
    {"state_code": "AA", "state_name": "Aland"},
    {"state_code": "DC ", "state_name": "Deeland"},
]


def on(*dataset_names: str):
    """Parametrize a test over the named datasets, passing each directory fixture as `data_dir`."""
    return pytest.mark.parametrize("data_dir", dataset_names, indirect=True)


def at(text: str) -> datetime:
    """Parse 'MM-DD HH:MM' as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_listen(time: str | None, **values) -> dict:
    """Build a listen event whose defaults match `song()` and `STATES`, with `values` as overrides."""
    defaults = {
        "user_id": 7,
        "session_id": 1,
        "level": "free",
        "artist": "Ann",
        "song": "One",
        "duration": 200.0,
    }
    location = {"city": "Aton", "state": "AA", "lat": 40.0, "lon": -75.5}
    return {"ts": time and at(time)} | defaults | location | values


def song(**values) -> dict:
    return {
        "song_id": "S1",
        "title": "One",
        "artist_id": "A1",
        "artist_name": "Ann",
    } | values


def payload(topic: str, event: dict, **overrides) -> str:
    """Serialize an event in its producer's JSON format."""
    fields = {
        get_json_field_names(topic, name)[0]: event.get(name)
        for name in schemas.EVENT_SCHEMAS[topic].names
    }
    fields = {
        name: value
        for name, value in fields.items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    if fields["ts"]:
        fields["ts"] = round(fields["ts"].replace(tzinfo=UTC).timestamp() * 1000)
    return json.dumps(fields | overrides)


def messages(payloads: list[str | None], first_offset: int = 0) -> list[dict]:
    return [
        {
            "partition_no": 0,
            "offset_no": offset,
            "broker_ts": at("12-30 00:00"),
            "payload": text,
        }
        for offset, text in enumerate(payloads, first_offset)
    ]


def lines(*texts: str) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(texts, 1)
    ]


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `table`, filling missing fields with null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table in the dataset. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, which streaming readers pick up as new input."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, TABLE_SCHEMAS[table]),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


_BASE_TIMES = [
    "11-23 23:50",
    "11-29 23:50",
    "11-30 23:50",
    "12-01 23:50",
    "12-07 23:50",
    "12-20 11:00",
    "12-31 00:50",
]
_OFFSETS_MS = [
    0,
    1,
    29_999,
    30_000,
    60_500,
    120_000,
    299_999,
    300_000,
    599_999,
    600_000,
    600_001,
    2_400_001,
    4_200_002,
]
_ARTISTS = [
    "Ann",
    "Ann",
    '"Ann"',
    r"A\\nn",
    r"A\nn",
    "ann ",
    "Bob",
    "Bob",
    "Zoë",
    "Zoe\u0308",
    "🎵",
    "～",
    "NA",
    "",
]
_TITLES = [
    "One",
    "One",
    "One",
    "Two",
    "Two",
    "one ",
    "Onee",
    "Tw🎵o",
    "Été",
    "E\u0301te\u0301",
    "NA",
    "",
    "x" * 256,
]
_PAGES = ["NextSong"] * 4 + ["Home", "home", "Upgrade", "Submit Upgrade", ""]
_PLACES = [
    *[("Aton", "AA", 40.0, -75.5)] * 4,
    ("Aton", "aa", 40.0, -75.5),
    ("Bury", "AA", -33.25, 151.0),
    ("Cape", "DC", 38.9, -77.0),
    ("NA", "NA", 0.0, -0.0),
    ("Edge", "AA", 90.0, 180.0),
    ("Lost", "AA", math.nan, 999.0),
]
_USER_AGENTS = ['"P/1 (Tab 9; x) (y)"', "P/2 (9 a) (Late)", "plain", "🎵" * 255]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    "text",
    '{"ts":17',
    '{"ts":1733000000000} x',
    "{'ts':1}",
]
_STATE_LINES = ['AA,"A, ""land"""', "DC ,Deeland", "NA,", 'a"a,x', "", "aa"]
_EDGE_CASE_FIELDS = [
    {"zip": "10001"},
    {"userId": ""},
    {"sessionId": None, "sessionid": 2},
    {"sessionId": "x", "sessionid": 1.5},
    {"itemInSession": 2**31},
    {"ts": "2024-12-27"},
    {"ts": 1_733_000_000},
    {"ts": 10**18},
    {"success": "true", "lat": "NaN"},
    {"UserID": 3, "extra": {"ts": [1, {"a": "}"}]}},
    {"song": 12, "city": ["a", True]},
]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write a random dataset with low-cardinality columns, so ties, boundary values and duplicates are frequent."""
    rng = random.Random(seed)

    def inject_nulls(row: dict) -> dict:
        return {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }

    def make_event() -> dict:
        user_id = rng.choice([0, 1, 2, 2, 2, 3, 4, -5, rng.randrange(10, 40)])
        base_time = (
            at(rng.choice(_BASE_TIMES))
            if rng.random() < 0.97
            else datetime(1969, 12, 31, 23, 50)
        )
        page = (
            "Close Account"
            if user_id in (0, 4) and rng.random() < 0.1
            else rng.choice(_PAGES)
        )
        values = {
            "ts": base_time + timedelta(milliseconds=rng.choice(_OFFSETS_MS)),
            "user_id": user_id,
            "session_id": rng.choice([1, 1, 2, 3]),
            "item_in_session": rng.randrange(2),
            "level": rng.choice(["free", "free", "paid", "paid", "FREE", "NA"]),
            "first_name": "Pat",
            "last_name": rng.choice(["Doe"] * 9 + ["Roe"]),
            "gender": "F",
            "registration": rng.choice(
                [1_700_000_000_000 + user_id * 10**9] * 9 + [-1]
            ),
            "artist": rng.choice(_ARTISTS),
            "song": rng.choice(_TITLES),
            "duration": rng.choice(
                [200.5, 600.0, 600.0, 3600.0, 3600.5, 0.2, 0.0, -1.0, math.nan]
            ),
            "page": page,
            "status": rng.choice([200, 200, 399, 400, 499, 500, 600]),
            "success": rng.random() < 0.35,
            "user_agent": rng.choice(_USER_AGENTS),
            "zip": 10001,
        }
        return inject_nulls(
            values | dict(zip(("city", "state", "lat", "lon"), rng.choice(_PLACES)))
        )

    def add_duplicates_and_null_row(rows: list[dict]) -> list[dict]:
        return [*rows, *rng.sample(rows, len(rows) // 10), {}]

    def make_topic_messages(topic: str, ingested_events: list[dict]) -> list[dict]:
        events = [*[make_event() for _ in range(120)], *rng.sample(ingested_events, 10)]
        payloads = [
            payload(
                topic,
                row,
                **(rng.choice(_EDGE_CASE_FIELDS) if rng.random() < 0.3 else {}),
            )
            for row in events
        ]
        payloads += [*rng.sample(payloads, 10), *_INVALID_PAYLOADS, "{}"]
        offsets = rng.sample(
            [*range(2**18 - 100, 2**18 + 100), 0, 2**40], len(payloads)
        )
        broker_times = [
            "12-01 00:59:59.999",
            "12-01 01:00",
            "12-29 00:00",
            "12-31 00:52:00.000900",
        ]
        return [
            {
                "partition_no": rng.randrange(2),
                "offset_no": offset,
                "broker_ts": at(rng.choice(broker_times)),
                "payload": text,
            }
            for offset, text in zip(offsets, payloads)
        ]

    def make_catalog_row() -> dict:
        double_values = [
            0.0,
            0.5,
            1.0,
            -7.5,
            45.0,
            45.0,
            120.0,
            120.0,
            200.0,
            math.nan,
            math.inf,
        ]
        double_columns = "artist_latitude artist_longitude duration key_confidence loudness song_hotness tempo".split()
        values = {
            "song_id": f"S{rng.randrange(60)}",
            "title": rng.choice(["One", "Two", "Été", "", 'A "B", C']),
            "artist_id": f"A{rng.randrange(30)}",
            "artist_name": rng.choice(_ARTISTS),
            "musical_key": rng.randrange(12),
            "release_year": rng.choice([0, 1999, 2000]),
        }
        return inject_nulls(
            values | {name: rng.choice(double_values) for name in double_columns}
        )

    def to_csv_line(row: dict) -> str:
        fields = [
            "" if row.get(name) is None else str(row[name])
            for name in schemas.SONG_SCHEMA.names
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if '"' in text else text
            for text in fields
        )

    events = {
        topic: add_duplicates_and_null_row([make_event() for _ in range(500)])
        for topic in schemas.TOPICS
    }
    songs = add_duplicates_and_null_row([make_catalog_row() for _ in range(30)])
    header = BYTE_ORDER_MARK + ",".join(schemas.SONG_SCHEMA.names)
    catalog_lines = [
        *map(to_csv_line, [*[make_catalog_row() for _ in range(15)], *songs[:15]]),
        'S1,"open' + "," * 12,
        "S2,few",
        "",
    ]
    return write_tables(
        data_dir,
        **events,
        **{
            table: make_topic_messages(topic, events[topic])
            for topic, table in schemas.MESSAGE_TABLES.items()
        },
        songs=songs,
        state_codes=STATES,
        song_csv_lines=lines(header, *catalog_lines, header[1:]),
        state_csv_lines=lines(f"{BYTE_ORDER_MARK}state_code,state_name", *_STATE_LINES),
    )
