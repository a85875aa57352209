"""Decode JSON payloads into typed events, for both batch and streaming jobs.

Decoding rules:

* Each column maps to the JSON field with the same name in camelCase, matched case-sensitively. Unknown fields are
  ignored, and duplicate keys resolve to the last value.
* A missing, null, mistyped or overflowing field decodes to null without affecting other fields. A string column
  preserves a non-string value as raw JSON: its original tokens, with the whitespace between them removed.
* A payload that is not exactly one complete JSON object produces a row of nulls.

Valid messages are parsed once. Only records that the typed parser flags as corrupt are parsed again, as variants,
to inspect their actual contents. The typed parser also reformats numbers, so the few messages whose string fields
may have contained a number are tokenized to recover the original text.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from playlake.functions.planning import evaluate_once
from playlake.functions.time import from_epoch_millis, time_parts
from playlake.schemas import EVENT_SCHEMAS, LISTENS

# Field names sent by legacy players, used as a fallback when the canonical field decodes to null.
_LEGACY_NAMES = {(LISTENS, "session_id"): ["sessionid"]}

_CORRUPT_RECORD_COLUMN = "_complaint"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^\s"{}\[\],:]++'
# Leading characters of JSON values that can be or contain a number.
_NUMBER_START_CHARS = "-0123456789[{"


def get_json_field_names(topic: str, column: str) -> list[str]:
    """Return the JSON field names that map to a column, in order of precedence."""
    first, *rest = column.split("_")
    return [
        first + "".join(map(str.title, rest)),
        *_LEGACY_NAMES.get((topic, column), []),
    ]


def get_declared_fields(topic: str) -> dict[str, DataType]:
    """Map each JSON field declared for the topic to its column's data type."""
    return {
        name: field.dataType
        for field in EVENT_SCHEMAS[topic]
        for name in get_json_field_names(topic, field.name)
    }


def decode(messages: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each message into one event row, prepending the message columns listed in `keep`."""
    values = _decode_values(topic)
    columns = [
        F.coalesce(
            *[values[name] for name in get_json_field_names(topic, column)]
        ).alias(column)
        for column in EVENT_SCHEMAS[topic].names
    ]
    return _parse(messages, topic).select(*keep, *columns)


def decode_for_lake(messages: DataFrame, topic: str) -> DataFrame:
    """Decode messages and add year, month, day and hour columns derived from the event timestamp."""
    return decode(messages, topic).withColumns(time_parts("ts"))


def find_decode_errors(messages: DataFrame, topic: str) -> DataFrame:
    """Return messages with decode errors, labeled with the first matching `reason`.

    The reasons are 'empty', 'not_object', 'bad_field' and 'no_ts'. A field is bad if it is declared and has a value
    but decodes to null; `bad_fields` lists all such fields as a sorted, comma-separated string.
    """
    field_types = get_declared_fields(topic)
    typed_values = _typed_values(topic)
    values = _decode_values(topic)

    def is_bad_field(name: str) -> Column:
        variant = _get_variant_value(name)
        has_value = F.when(variant.isNotNull(), ~F.is_variant_null(variant)).otherwise(
            typed_values[name].isNotNull()
        )
        return has_value & values[name].isNull()

    # Errors are rare, so apply a cheap pre-filter before validating each field.
    doubles = [
        F.abs(typed_values[name])
        for name, dtype in field_types.items()
        if isinstance(dtype, DoubleType)
    ]
    may_have_error = (
        F.col("_loose").isNotNull()
        | values["ts"].isNull()
        | (F.greatest(*doubles) == math.inf)
    )
    bad_field_names = F.concat_ws(
        ",", *[F.when(is_bad_field(name), F.lit(name)) for name in sorted(field_types)]
    )
    candidates = (
        _parse(messages, topic)
        .filter(may_have_error)
        .withColumn("bad_fields", evaluate_once(bad_field_names))
    )

    bad_fields = F.when(F.col("bad_fields") != "", F.col("bad_fields"))
    reason = (
        F.when(F.coalesce("payload", F.lit("")) == "", "empty")
        .when(F.isnull("_typed"), "not_object")
        .when(bad_fields.isNotNull(), "bad_field")
        .when(values["ts"].isNull(), "no_ts")
    )
    classified = candidates.select(
        *messages.columns, reason.alias("reason"), bad_fields.alias("bad_fields")
    )
    return classified.filter(F.col("reason").isNotNull())


def parse_json_object(payload: Column) -> Column:
    """Parse the payload as a variant, returning null unless it is exactly one complete JSON object."""
    return F.when(
        _starts_with_object(payload) & _has_no_trailing_content(payload),
        F.try_parse_json(payload),
    )


def _starts_with_object(payload: Column) -> Column:
    return F.ltrim(payload, F.lit(" \t\r\n")).startswith("{")


def _has_no_trailing_content(payload: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parsers ignore trailing content.

    The fast path passes if the only closing brace is the last character. Otherwise the payload must parse when
    wrapped in an array and when wrapped in an object; no trailing content is valid in both.
    """
    valid_in_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    valid_in_object = F.try_parse_json(
        F.concat(F.lit('{"value":'), payload, F.lit("}"))
    ).isNotNull()
    before_brace = F.substring_index(payload, "}", 1)
    return (F.octet_length(before_brace) == F.octet_length(payload) - 1) | (
        valid_in_array & valid_in_object
    )


def _parse(messages: DataFrame, topic: str) -> DataFrame:
    """Add three parsed representations of the payload.

    `_typed` (struct) is null unless the payload is an object, `_loose` (variant) unless a field was mistyped, and
    `_sent` (raw field text) unless a string field may have contained a number.
    """
    fields = [
        (name, _wire_type(dtype)) for name, dtype in get_declared_fields(topic).items()
    ]
    wire_schema = StructType([StructField(name, dtype) for name, dtype in fields]).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    # Reference fields by position, because Spark cannot distinguish names that differ only in case.
    ordinal_schema = StructType(
        [StructField(f"f{i}", dtype) for i, (_, dtype) in enumerate(fields)]
    )
    ordinal_schema.add(_CORRUPT_RECORD_COLUMN, StringType())

    payload = F.col("payload")
    parsed = messages.withColumn(
        "_parsed",
        F.from_json(payload, wire_schema, _STRICT_JSON_OPTIONS).cast(ordinal_schema),
    )
    is_corrupt = F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNotNull()
    string_cols = [
        F.col(f"_parsed.f{i}")
        for i, (_, dtype) in enumerate(fields)
        if isinstance(dtype, StringType)
    ]
    # A number that overflows a double is rendered as a quoted infinity.
    needs_raw_text = reduce(
        operator.or_,
        [_starts_like_number(col) | col.endswith('Infinity"') for col in string_cols],
    )
    parsed = parsed.withColumn(
        "_variant", F.when(is_corrupt, parse_json_object(payload))
    )
    parsed = parsed.withColumn(
        "_sent", F.when(needs_raw_text, _extract_raw_fields(payload))
    )
    is_object = F.when(is_corrupt, F.col("_variant").isNotNull()).otherwise(
        _has_no_trailing_content(payload)
    )
    result = F.struct(
        F.when(is_object, F.col("_parsed")).alias("_typed"),
        F.col("_variant").alias("_loose"),
        "_sent",
    )
    return parsed.withColumn("_outcome", evaluate_once(result)).select(
        *messages.columns, "_outcome.*"
    )


def _extract_raw_fields(payload: Column) -> Column:
    """Serialize each top-level field as a newline, its quoted name, a tab and the raw tokens of its value."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        ends_field = (F.least(acc["depth"], depth) == 0) | (
            (depth == 1) & (token == ",")
        )
        output_token = (
            F.when(ends_field, "\n")
            .when((depth == 1) & (token == ":"), "\t")
            .otherwise(token)
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], output_token).alias("text")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(payload, F.lit(_JSON_TOKEN), 0),
        initial_state,
        append_token,
    )["text"]


def _starts_like_number(text: Column) -> Column:
    return (text != "") & F.lit(_NUMBER_START_CHARS).contains(F.substring(text, 1, 1))


def _wire_type(dtype: DataType) -> DataType:
    return LongType() if isinstance(dtype, TimestampType) else dtype


def _typed_values(topic: str) -> dict[str, Column]:
    return {
        name: F.col(f"_typed.f{i}") for i, name in enumerate(get_declared_fields(topic))
    }


def _get_variant_value(name: str, as_type: str = "variant") -> Column:
    return F.try_variant_get("_loose", f"$.{name}", as_type)


def _decode_values(topic: str) -> dict[str, Column]:
    field_types = get_declared_fields(topic)
    return {
        name: _decode_value(name, field_types[name], value)
        for name, value in _typed_values(topic).items()
    }


def _decode_value(name: str, dtype: DataType, typed_value: Column) -> Column:
    if isinstance(dtype, StringType):
        raw_suffix = F.substring_index("_sent", f'\n"{name}"\t', -1)
        return F.when(
            _starts_like_number(raw_suffix), F.substring_index(raw_suffix, "\n", 1)
        ).otherwise(typed_value)

    # If the last value of a duplicate key is mistyped, the typed parser retains an earlier value.
    last_type = F.schema_of_variant(_get_variant_value(name))
    if isinstance(dtype, DoubleType):
        is_last_valid = last_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    elif isinstance(dtype, BooleanType):
        is_last_valid = last_type == "BOOLEAN"
    else:
        is_last_valid = (last_type == "BIGINT") & (
            _get_variant_value(name, "bigint") == typed_value
        )
    value = F.when(F.col("_loose").isNull() | is_last_valid, typed_value)

    if isinstance(dtype, DoubleType):
        return F.when(F.abs(typed_value) < math.inf, value)
    return from_epoch_millis(value) if isinstance(dtype, TimestampType) else value
