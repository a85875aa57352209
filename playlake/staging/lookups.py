"""Load the song catalog and the state lookup table from CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import salted_join, skew_join
from playlake.operators.ranking import top_k_per_group
from playlake.schemas import SONG_SCHEMA, STATE_SCHEMA
from playlake.sources.csv_lines import BAD_HEADER, parse_by_header, parse_lines
from playlake.sources.table import Table
from playlake.workspace import materialize, materialize_with_metrics

# Alternative header names that providers use for catalog columns.
_HEADER_ALIASES = {
    "musical_key": "key",
    "release_year": "year",
    "song_hotness": "song_hotttnesss",
}


class IngestResult(NamedTuple):
    """Result of an ingestion: the input `lines` with their status, and whether the catalog was loaded."""

    lines: DataFrame
    is_loaded: bool


def load_state_codes(lines: DataFrame, table: Table, trim: bool = False) -> None:
    """Overwrite the state lookup table. Spaces around codes and names are preserved unless `trim` is set."""
    states = parse_lines(lines, STATE_SCHEMA).filter(F.col("fault").isNull())
    table.replace(
        states.select(
            *[F.trim(name).alias(name) if trim else name for name in STATE_SCHEMA.names]
        )
    )


def load_song_catalog(lines: DataFrame, catalog: Table, quarantine: Table) -> None:
    """Parse lines in `SONG_SCHEMA` column order, overwrite the catalog with the valid rows and quarantine the rest."""
    parsed, _ = _quarantine_invalid_rows(parse_lines(lines, SONG_SCHEMA), quarantine)
    catalog.replace(_select_valid_songs(parsed))


def ingest_song_files(
    lines: DataFrame,
    catalog: Table,
    quarantine: Table,
    header_optional: bool = False,
    merge: bool = False,
) -> IngestResult:
    """Load files with varying layouts, mapping columns by header. With `merge`, upsert as in `upsert_song_catalog`.

    Each data line gets a `status`: 'accepted', 'bad_line' or, if its file's header is missing or lacks a column,
    'bad_header'. Rejected lines are quarantined. The catalog is left unchanged if any header is invalid
    or no line is accepted. With `header_optional`, headerless lines are parsed in `SONG_SCHEMA` column order.
    """
    parsed = parse_by_header(lines, SONG_SCHEMA, _HEADER_ALIASES, header_optional)
    parsed, metrics = _quarantine_invalid_rows(
        _flag_missing_song_ids(parsed) if merge else parsed, quarantine
    )
    should_load = metrics["good"] > 0 and metrics["unheaded"] == 0
    if should_load and merge:
        _upsert_songs(parsed, catalog)
    elif should_load:
        catalog.replace(_select_valid_songs(parsed))

    is_valid = F.col("fault").isNull()
    status = (
        F.when(is_valid, "accepted")
        .when(F.col("fault") == BAD_HEADER, BAD_HEADER)
        .otherwise("bad_line")
    )
    values = [F.when(is_valid, F.col(name)).alias(name) for name in SONG_SCHEMA.names]
    return IngestResult(
        parsed.select("line_no", "header_line_no", status.alias("status"), *values),
        should_load,
    )


def upsert_song_catalog(
    lines: DataFrame, catalog: Table, quarantine: Table
) -> DataFrame:
    """Upsert songs into the catalog by `song_id` and return the catalog with each row's `action`.

    The last valid line per ID replaces all existing rows for that ID and is marked 'inserted', 'updated' or
    'unchanged'. Existing songs absent from the input are marked 'kept'. Lines without an ID are also quarantined.
    """
    parsed, _ = _quarantine_invalid_rows(
        _flag_missing_song_ids(parse_lines(lines, SONG_SCHEMA)), quarantine
    )
    existing = catalog.read()
    actions = materialize(
        _classify_upsert_actions(existing, _upsert_songs(parsed, catalog))
    )
    return salted_join(catalog.read(), actions, ["song_id"], "left").fillna(
        {"action": "kept"}
    )


def _flag_missing_song_ids(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "fault", F.coalesce("fault", F.when(F.col("song_id").isNull(), "no_song_id"))
    )


def _quarantine_invalid_rows(
    parsed: DataFrame, quarantine: Table
) -> tuple[DataFrame, dict]:
    """Quarantine invalid rows and return all parsed rows, materialized to avoid reparsing, with their metrics.

    The metrics count valid rows (`good`) and rows with a missing or invalid header (`unheaded`).
    """
    is_invalid = F.col("fault").isNotNull()
    parsed, metrics = materialize_with_metrics(
        parsed.withColumn("line_text", F.when(is_invalid, F.col("line_text"))),
        good=F.count_if(~is_invalid),
        unheaded=F.count_if(F.col("fault") == BAD_HEADER),
    )
    quarantine.replace(
        parsed.filter(is_invalid).select("line_no", "line_text", "fault")
    )
    return parsed, metrics


def _select_valid_songs(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("fault").isNull()).select(*SONG_SCHEMA.names)


def _upsert_songs(parsed: DataFrame, catalog: Table) -> DataFrame:
    """Upsert the last valid row for each `song_id` into the catalog and return the upserted rows."""
    deduplicated = top_k_per_group(
        parsed.filter(F.col("fault").isNull()), ["song_id"], [F.desc("line_no")], 1
    )
    incoming = materialize(_select_valid_songs(deduplicated))
    unmatched = salted_join(
        catalog.read(), incoming.select("song_id"), ["song_id"], "left_anti"
    )
    catalog.replace(unmatched.unionByName(incoming))
    return incoming


def _classify_upsert_actions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    row_struct = F.struct(*SONG_SCHEMA.names)
    compared = (
        skew_join(
            existing.distinct(),
            incoming.select("song_id", row_struct.alias("delivered")),
            ["song_id"],
        )
        .groupBy("song_id")
        .agg(F.bool_and(row_struct == F.col("delivered")).alias("same"))
    )
    action = (
        F.when(F.col("same"), "unchanged")
        .when(~F.col("same"), "updated")
        .otherwise("inserted")
    )
    return incoming.join(compared, "song_id", "left").select(
        "song_id", action.alias("action")
    )
