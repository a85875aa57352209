"""Table names and schemas for the service's events, raw messages and lookup tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LISTENS = "listen_events"
PAGE_VIEWS = "page_view_events"
LOGINS = "auth_events"
TOPICS = (LISTENS, PAGE_VIEWS, LOGINS)

SONGS = "songs"
STATE_CODES = "state_codes"

# The table that archives each topic's raw messages.
MESSAGE_TABLES = {
    LISTENS: "listen_topic",
    PAGE_VIEWS: "page_view_topic",
    LOGINS: "auth_topic",
}

# Composite key of a request within a session. A request has the same key in all three topics.
EVENT_KEY_COLUMNS = ("ts", "user_id", "session_id", "item_in_session")

# Sort key for message arrival order.
ARRIVAL_COLUMNS = ("broker_ts", "partition_no", "offset_no")

# A column has the same type in every schema. Unlisted columns default to StringType.
_COLUMNS_BY_TYPE = {
    TimestampType(): "ts broker_ts",
    LongType(): "user_id session_id registration partition_no offset_no line_no",
    IntegerType(): "item_in_session zip status musical_key release_year year month day hour",
    DoubleType(): "duration lat lon artist_latitude artist_longitude key_confidence loudness song_hotness tempo",
    BooleanType(): "success",
}
_COLUMN_TYPES = {
    name: data_type
    for data_type, names in _COLUMNS_BY_TYPE.items()
    for name in names.split()
}


def _build_schema(column_names: str) -> StructType:
    return StructType(
        [
            StructField(name, _COLUMN_TYPES.get(name, StringType()))
            for name in column_names.split()
        ]
    )


_CLIENT_COLUMNS = (
    "city zip state user_agent lon lat user_id last_name first_name gender registration"
)

EVENT_SCHEMAS = {
    LISTENS: _build_schema(
        f"artist song duration ts session_id auth level item_in_session {_CLIENT_COLUMNS}"
    ),
    PAGE_VIEWS: _build_schema(
        f"ts session_id page auth method status level item_in_session {_CLIENT_COLUMNS} artist song duration"
    ),
    LOGINS: _build_schema(
        f"ts session_id level item_in_session {_CLIENT_COLUMNS} success"
    ),
}

LAKE_SCHEMAS = {
    topic: StructType([*schema, *_build_schema("year month day hour")])
    for topic, schema in EVENT_SCHEMAS.items()
}

MESSAGE_SCHEMA = _build_schema("partition_no offset_no broker_ts payload")

SONG_SCHEMA = _build_schema(
    "song_id title artist_id artist_name artist_latitude artist_longitude artist_location "
    "duration musical_key key_confidence loudness song_hotness tempo release_year"
)

STATE_SCHEMA = _build_schema("state_code state_name")

LINE_SCHEMA = _build_schema("line_no line_text")
