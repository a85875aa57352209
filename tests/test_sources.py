"""Tests for payload decoding, CSV parsing and topic sources. The malformed inputs are synthetic."""

import json
from datetime import datetime

import pytest

from playlake.quality.repair import repair
from playlake.schemas import LISTENS, LOGINS, MESSAGE_SCHEMA, SONG_SCHEMA, STATE_SCHEMA
from playlake.sources.csv_lines import parse_lines, read_lines
from playlake.sources.dataset import Dataset, MissingSourceError
from playlake.sources.payloads import decode, find_decode_errors
from playlake.sources.topics import KafkaTopics, from_kafka_records
from tests.builders import BYTE_ORDER_MARK, make_df, lines, messages
from tests.compare import assert_rows_equal

LONG_DECIMAL = "12345678901234567890.123456789"
MALFORMED_JSON_SUFFIXES = ["", ",}", "} x", "}}", "}]", "},{}", '},"a":1', "}{}"]

# Each case is (payload, expected non-null columns, expected decode error).
LISTEN_CASES = [
    (
        '{"ts":1500,"userId":7}',
        {"ts": datetime(1970, 1, 1, 0, 0, 1, 500000), "user_id": 7},
        None,
    ),
    (
        ' {"ts":-1,"x":{"song":"}"}}\n',
        {"ts": datetime(1969, 12, 31, 23, 59, 59, 999000)},
        None,
    ),
    (
        '{"ts":253402300799999}',
        {"ts": datetime(9999, 12, 31, 23, 59, 59, 999000)},
        None,
    ),
    ('{"ts":253402300800000,"zip":1}', {"zip": 1}, ("bad_field", "ts")),
    ('{"ts":-62135596800001}', {}, ("bad_field", "ts")),
    (
        '{"ts":0,"lat":1e999,"lon":2}',
        {"ts": datetime(1970, 1, 1), "lon": 2.0},
        ("bad_field", "lat"),
    ),
    ('{"sessionid":4,"UserID":7,"ts":null}', {"session_id": 4}, ("no_ts", None)),
    ('{"sessionid":4,"sessionId":5}', {"session_id": 5}, ("no_ts", None)),
    ('{"sessionid":4,"sessionId":"5"}', {"session_id": 4}, ("bad_field", "sessionId")),
    (
        '{"zip":"1","userId":"","song":"\\u00e9 "}',
        {"song": "é "},
        ("bad_field", "userId,zip"),
    ),
    (
        '{"zip":2147483648,"userId":1.0,"lat":"NaN"}',
        {},
        ("bad_field", "lat,userId,zip"),
    ),
    ('{"zip":{"song":"inner"},"city":"Aton"}', {"city": "Aton"}, ("bad_field", "zip")),
    (
        '{"song":12,"city":[1,true]}',
        {"song": "12", "city": "[1,true]"},
        ("no_ts", None),
    ),
    (
        '{"song":1.50,"city":1e3,"auth":-0}',
        {"song": "1.50", "city": "1e3", "auth": "-0"},
        ("no_ts", None),
    ),
    (
        f'{{"song": {LONG_DECIMAL} ,"zip":"1"}}',
        {"song": LONG_DECIMAL},
        ("bad_field", "zip"),
    ),
    ('{"song":1e999}', {"song": "1e999"}, ("no_ts", None)),
    (
        '{"song":{"z":[1.0e1, "a, b"],"song":2.50}}',
        {"song": '{"z":[1.0e1,"a, b"],"song":2.50}'},
        ("no_ts", None),
    ),
    (
        '{"song":1.50,"song":"7\\u0020:","city":2,"city":2.00}',
        {"song": "7 :", "city": "2.00"},
        ("no_ts", None),
    ),
    ('{"zip":"1","zip":2,"song":"a","song":null}', {"zip": 2}, ("no_ts", None)),
    ('{"zip":1,"zip":"1","userId":2,"userId":2.0}', {}, ("bad_field", "userId,zip")),
    ('{"zip":1,"zip":4294967297}', {}, ("bad_field", "zip")),
    ("{}", {}, ("no_ts", None)),
    *[(payload, {}, ("empty", None)) for payload in (None, "")],
    *[
        (payload, {}, ("not_object", None))
        for payload in (" ", "null", "7", '[{"zip":1}]', "{'zip':1}", '{"lat":NaN}')
    ],
    *[
        ('{"zip":1' + suffix, {}, ("not_object", None))
        for suffix in MALFORMED_JSON_SUFFIXES
    ],
]


@pytest.fixture(scope="module")
def listen_messages(spark):
    return make_df(
        spark, "listen_topic", messages([payload for payload, _, _ in LISTEN_CASES])
    )


def test_decode_keeps_valid_fields_and_returns_nulls_for_malformed_payloads(
    listen_messages,
):
    events = sorted(decode(listen_messages, LISTENS, keep=("offset_no",)).collect())
    for event, (payload, expected, _) in zip(events, LISTEN_CASES, strict=True):
        non_null = {
            name: value
            for name, value in event.asDict().items()
            if value is not None and name != "offset_no"
        }
        assert non_null == expected, payload


def test_decode_errors_report_first_matching_reason(listen_messages):
    errors_df = find_decode_errors(listen_messages, LISTENS).select(
        "payload", "reason", "bad_fields"
    )
    assert_rows_equal(
        errors_df, [(payload, *error) for payload, _, error in LISTEN_CASES if error]
    )


def test_login_decode_ignores_legacy_session_id_and_parses_booleans_strictly(spark):
    payloads = [
        '{"sessionid":4,"success":false}',
        '{"success":"true"}',
        '{"success":1}',
    ]
    events = decode(make_df(spark, "auth_topic", messages(payloads)), LOGINS)
    assert_rows_equal(
        events.select("session_id", "success"),
        [(None, False), (None, None), (None, None)],
    )


def test_repair_recovers_only_unambiguous_values(spark):
    noon = datetime(2024, 12, 27, 12)
    cases = {
        '{"ts":"2024-12-27T13:00:00+01:00","zip":"10001"}': (
            "ts,zip",
            noon,
            None,
            10001,
            None,
        ),
        '{"ts":1735300800,"UserID":7,"success":"true"}': (
            "success,ts,user_id",
            noon,
            7,
            None,
            True,
        ),
        '{"ts":"1735300800000","user_id":7}': ("ts,user_id", noon, 7, None, None),
        '{"ts":"1735300800","User-Id":"7"}': ("ts,user_id", noon, 7, None, None),
        '{"ts":3000,"userId":1,"UserID":7}': (
            "",
            datetime(1970, 1, 1, 0, 0, 3),
            1,
            None,
            None,
        ),
        '{"ts":"2024","userId":"","zip":1.5,"success":"y"}': (
            "",
            None,
            None,
            None,
            None,
        ),
        '{"zip":"1"': ("", None, None, None, None),
    }
    events = repair(make_df(spark, "auth_topic", messages(list(cases))), LOGINS)
    assert_rows_equal(
        events.select("repaired", "ts", "user_id", "zip", "success"), cases.values()
    )


def test_csv_lines_are_parsed_strictly(spark):
    valid = {
        'a," b,""c"" "': ("a", ' b,"c" '),
        'a\\,"b\\"': ("a\\", "b\\"),
        ',""': (None, None),
        "DC ,é": ("DC ", "é"),
    }
    valid['a,"' + '""' * 50_000 + '"'] = ("a", '"' * 50_000)
    invalid = dict.fromkeys(['a,"b', 'a,b"c', 'a,"b"c', 'a, "b"'], "bad_quote")
    invalid |= dict.fromkeys([" ", "a,b,"], "field_count")
    skipped = ["", "state_code,state_name", f'{BYTE_ORDER_MARK}"state_code",x']

    parsed = parse_lines(
        make_df(spark, "state_csv_lines", lines(*valid, *invalid, *skipped)),
        STATE_SCHEMA,
    )
    assert_rows_equal(
        parsed.filter("fault IS NULL").select(*STATE_SCHEMA.names), valid.values()
    )
    assert_rows_equal(
        parsed.filter("fault IS NOT NULL").select("line_text", "fault"), invalid.items()
    )


def test_csv_numbers_must_be_finite_decimals_or_32_bit_integers(spark):
    numbers = {
        " 12 ": (12.0, 12),
        "+3": (3.0, 3),
        "-.5": (-0.5, None),
        "1e3": (1000.0, None),
        '"7"': (7.0, 7),
    }
    numbers |= {"2147483648": (2147483648.0, None), "1.0": (1.0, None)}
    numbers |= dict.fromkeys(
        ["nan", "Infinity", "1e999", "n/a", "3:45", "1d", "0x1p3", "\t1", ""],
        (None, None),
    )
    csv_lines = ["S1" + "," * 12 + f"{text},{text}" for text in numbers]
    parsed = parse_lines(
        make_df(spark, "song_csv_lines", lines(*csv_lines)), SONG_SCHEMA
    )
    assert parsed.orderBy("line_no").select("tempo", "release_year").collect() == list(
        numbers.values()
    )


def test_lines_are_ordered_by_file_name_and_position(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "state_code,state_name\r\nCC,Çeeland, a long way off\r\nDD,Dee\r\n", "utf-8"
    )
    (tmp_path / "a.csv").write_text(
        "state_code,state_name\nBB,Béeland\nAA,Aland\n", "utf-8-sig"
    )
    states = (
        parse_lines(read_lines(spark, str(tmp_path)), STATE_SCHEMA)
        .filter("fault IS NULL")
        .orderBy("line_no")
    )
    assert [row.state_name for row in states.collect()] == ["Béeland", "Aland", "Dee"]


def test_kafka_subscription_tolerates_lost_offsets_and_limits_batches():
    source = KafkaTopics(
        "broker.invalid:9092", {LISTENS: {0: 23, 1: 5}}, max_messages_per_batch=1000
    )
    assert source.options(LOGINS) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": LOGINS,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert json.loads(source.options(LISTENS)["startingOffsets"]) == {
        LISTENS: {"0": 23, "1": 5}
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    records = spark.createDataFrame(
        [('{"song":"é"}'.encode(), 3, 9, datetime(2024, 1, 1))],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert from_kafka_records(records).schema == MESSAGE_SCHEMA
    assert decode(from_kafka_records(records), LISTENS).select("song").collect() == [
        ("é",)
    ]


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="no table songs"):
        Dataset(spark, str(tmp_path)).read("songs", SONG_SCHEMA)
