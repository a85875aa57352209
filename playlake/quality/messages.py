"""Audits of the raw topics. Each takes a mapping of topic name to message DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import all_not_null
from playlake.functions.time import hours
from playlake.operators.joins import union_with_label
from playlake.operators.ordered import with_previous
from playlake.sources.payloads import (
    get_declared_fields,
    decode,
    find_decode_errors,
    parse_json_object,
)

Topics = dict[str, DataFrame]

# Variant type name prefix -> JSON type. All other variant types are numbers.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}

# Gap detection splits each broker partition into buckets of 2^16 offsets.
_OFFSET_SLICE_BITS = 16


def find_malformed_messages(topics: Topics) -> DataFrame:
    """Return messages with decode errors, along with their partition, offset and first matching failure reason."""
    malformed = union_with_label(
        {
            topic: find_decode_errors(messages, topic)
            for topic, messages in topics.items()
        },
        "topic",
    )
    return malformed.select(
        "topic", "partition_no", "offset_no", "reason", "bad_fields", "payload"
    )


def quarantine(topics: Topics, path: str) -> DataFrame:
    """Write malformed messages to a new directory, partitioned by topic and reason, for repair and replay."""
    malformed = find_malformed_messages(topics)
    malformed.hint("rebalance", "topic", "reason").write.partitionBy(
        "topic", "reason"
    ).parquet(path)
    return (
        malformed.sparkSession.read.schema(malformed.schema)
        .parquet(path)
        .select(*malformed.columns)
    )


def detect_schema_drift(topics: Topics) -> DataFrame:
    """Profile each top-level field and JSON type: whether it is declared, message count, and first and last seen."""
    return union_with_label(
        {topic: _profile_fields(messages, topic) for topic, messages in topics.items()},
        "topic",
    )


def _profile_fields(messages: DataFrame, topic: str) -> DataFrame:
    parsed = messages.select(
        "broker_ts", parse_json_object(F.col("payload")).alias("object")
    )
    fields = parsed.lateralJoin(
        messages.sparkSession.tvf.variant_explode(F.col("object").outer())
    )
    json_types = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    variant_type = F.substring(F.schema_of_variant("value"), 1, 2)
    json_type = F.coalesce(F.try_element_at(json_types, variant_type), F.lit("number"))
    return (
        fields.select(
            F.col("key").alias("field_name"), json_type.alias("json_type"), "broker_ts"
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name")
            .isin(list(get_declared_fields(topic)))
            .alias("declared"),
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def find_offset_gaps(topics: Topics) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    offsets = union_with_label(
        {topic: messages.drop("payload") for topic, messages in topics.items()}, "topic"
    )
    offset_bucket = F.shiftright("offset_no", _OFFSET_SLICE_BITS)
    previous_offset = F.col("previous.offset_no")
    current_offset = F.col("offset_no")
    return (
        with_previous(
            offsets,
            ["topic", "partition_no"],
            ["offset_no"],
            offset_bucket,
            ["offset_no", "broker_ts"],
        )
        .filter(previous_offset + 1 < current_offset)
        .select(
            "topic",
            "partition_no",
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - previous_offset - 1).alias("missing"),
            F.col("previous.broker_ts").alias("before_ts"),
            F.col("broker_ts").alias("after_ts"),
        )
    )


def count_late_arrivals(
    topics: Topics, landing_interval_ms: int = 120_000, load_hour: int = 1
) -> DataFrame:
    """Count early and late messages per topic and event date, and those that missed the nightly load.

    A message is late if it reaches the broker more than `landing_interval_ms` after its event time.
    """
    events = union_with_label(
        {
            topic: decode(messages, topic, keep=("broker_ts",)).select(
                "ts", "broker_ts"
            )
            for topic, messages in topics.items()
        },
        "topic",
    )
    delay_ms = F.unix_millis("broker_ts") - F.unix_millis("ts")
    load_time = F.date_trunc("day", "ts") + hours(24 + load_hour)
    return (
        events.filter(all_not_null("ts"))
        .groupBy("topic", F.to_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay_ms < 0).alias("early"),
            F.count_if(delay_ms > landing_interval_ms).alias("late"),
            F.count_if(F.col("broker_ts") >= load_time).alias("missed_load"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )
