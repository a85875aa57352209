"""Repair event values that strict decoding cannot parse."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, TimestampType

from playlake.functions.events import all_not_null
from playlake.functions.planning import evaluate_once
from playlake.functions.time import from_epoch_millis
from playlake.schemas import ARRIVAL_COLUMNS, EVENT_SCHEMAS
from playlake.sources.payloads import decode, parse_json_object, get_json_field_names

_YEAR_SECONDS = 366 * 86_400


def repair(messages: DataFrame, topic: str) -> DataFrame:
    """Return one event per message, with arrival metadata and a comma-separated list of `repaired` columns.

    A null column is filled from a JSON field whose name differs only in case, underscores, hyphens or spaces, or
    that encodes a number, boolean or timestamp as a string. An epoch timestamp is read as seconds if that puts it
    within a year of `broker_ts`, and as milliseconds otherwise. All other successfully decoded values are unchanged.
    """
    fields = EVENT_SCHEMAS[topic].fields
    payload_map = F.try_variant_get(
        parse_json_object(F.col("payload")), "$", "map<string,string>"
    )
    entries = F.when(
        ~all_not_null(*[field.name for field in fields]), F.map_entries(payload_map)
    )
    events = decode(messages, topic, keep=(*ARRIVAL_COLUMNS, "payload")).withColumn(
        "_entries", evaluate_once(entries)
    )

    fixes = {
        field.name: F.when(F.isnull(field.name), _parse_leniently(topic, field))
        for field in fields
    }
    raw_epoch = F.unix_millis(F.coalesce("ts", fixes["ts"]))
    is_in_seconds = F.abs(raw_epoch - F.unix_seconds("broker_ts")) <= _YEAR_SECONDS
    fixes["ts"] = F.when(is_in_seconds, F.timestamp_seconds(raw_epoch)).otherwise(
        fixes["ts"]
    )

    fix = F.col("_fix")
    return events.withColumn(
        "_fix", evaluate_once(F.struct(*[fixes[name].alias(name) for name in fixes]))
    ).select(
        *ARRIVAL_COLUMNS,
        F.concat_ws(
            ",", *[F.when(fix[name].isNotNull(), name) for name in sorted(fixes)]
        ).alias("repaired"),
        *[F.coalesce(fix[name], name).alias(name) for name in fixes],
    )


def _parse_leniently(topic: str, field: StructField) -> Column:
    json_name = get_json_field_names(topic, field.name)[0].lower()
    matching_entries = F.filter(
        "_entries",
        lambda entry: F.translate(F.lower(entry["key"]), "_- ", "") == json_name,
    )
    return F.array_min(
        F.transform(
            matching_entries, lambda entry: _cast_from_text(entry["value"], field)
        )
    )


def _cast_from_text(text: Column, field: StructField) -> Column:
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, TimestampType):
        # Require at least 9 digits for an epoch, since a shorter number could be a year or a date.
        epoch_ts = F.when(
            text.rlike(r"^\d{9,}\z"), from_epoch_millis(text.try_cast("bigint"))
        )
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d"), value).otherwise(epoch_ts)
    validity_checks = {
        BooleanType(): text.isin("true", "false"),
        DoubleType(): F.abs(value) < math.inf,
    }
    return F.when(validity_checks.get(field.dataType, F.lit(True)), value)
