"""Reference implementations of the data quality audits in DuckDB SQL, assuming the UTC time zone."""

from playlake.plans.sql import STAR_SQL
from playlake.schemas import EVENT_SCHEMAS, LISTENS, TOPICS
from playlake.sources.payloads import get_declared_fields
from playlake.sources.sql import (
    DECODED_LISTENS_SQL,
    clean_name_sql,
    for_each_topic_sql,
    json_field_sql,
    objects_sql,
)
from playlake.staging.sql import long_text_sql


def _malformed_messages_sql(topic: str) -> str:
    bad_field_exprs = [
        f"if(json_type(doc, '$.{name}') <> 'NULL' AND ({json_field_sql(name, data_type.simpleString())}) IS NULL, "
        f"'{name}', NULL)"
        for name, data_type in sorted(get_declared_fields(topic).items())
    ]
    return f"""
    SELECT '{topic}' AS topic, partition_no, offset_no,
           CASE WHEN payload IS NULL OR payload = '' THEN 'empty' WHEN doc IS NULL THEN 'not_object'
                WHEN bad_fields IS NOT NULL THEN 'bad_field' WHEN (doc ->> '$.ts') IS NULL THEN 'no_ts' END AS reason,
           bad_fields, payload
    FROM (SELECT *, nullif(concat_ws(',', {", ".join(bad_field_exprs)}), '') AS bad_fields FROM ({objects_sql(topic)}))
    WHERE reason IS NOT NULL
    """


def _field_profile_sql(topic: str) -> str:
    return f"""
    SELECT '{topic}' AS topic, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           field_name IN {tuple(get_declared_fields(topic))} AS declared, count(*) AS messages,
           min(broker_ts)::TIMESTAMP AS first_seen, max(broker_ts)::TIMESTAMP AS last_seen
    FROM (
        SELECT *, json_type(doc, '/' || field_name) AS kind
        FROM (SELECT broker_ts, doc, unnest(list_distinct(json_keys(doc))) AS field_name FROM ({objects_sql(topic)}))
    )
    GROUP BY ALL
    """


def _rule_violations_sql(topic: str) -> str:
    return f"""
    SELECT '{topic}' AS topic, rule_name, failed_rows, total_rows
    FROM (
        SELECT count(*) AS total_rows, count(*) - count(ts) AS null_ts, count(*) - count(user_id) AS null_user,
               count(*) FILTER (ts < '2023-10-01' OR ts >= '2024-12-31 01:00:00') AS outside_calendar,
               count(*) - count(*) FILTER (level IN ('free', 'paid')) AS bad_level,
               count(*) - count(*) FILTER (state IN (SELECT state_code FROM state_codes)) AS unknown_state,
               count(*) - count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS bad_position,
               count(*) FILTER ({long_text_sql(topic)}) AS long_text,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {topic})) AS repeated_row
        FROM {topic}
    ) UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))
    """


def _recovered_value_sql(name: str, data_type: str) -> str:
    integer_expr = (
        rf"if(regexp_full_match(v, '\s*[+-]?\d+\s*'), TRY_CAST(v AS {data_type}), NULL)"
    )
    is_valid_epoch = (
        r"regexp_full_match(v, '\d{9,}') AND TRY_CAST(v AS BIGINT) <= 253402300799999"
    )
    epoch_expr = f"epoch_ms(if({is_valid_epoch}, TRY_CAST(v AS BIGINT), NULL))"
    value_expr = {
        "string": "v",
        "double": "if(isfinite(TRY_CAST(v AS DOUBLE)), TRY_CAST(v AS DOUBLE), NULL)",
        "timestamp": rf"if(regexp_matches(v, '^\d{{4}}-\d\d-\d\d'), TRY_CAST(v AS TIMESTAMPTZ)::TIMESTAMP, {epoch_expr})",
    }.get(data_type, integer_expr)
    is_matching_key = f"translate(lower(k), '_- ', '') = '{name.replace('_', '')}'"
    return f"if({name} IS NULL, min({value_expr}) FILTER ({is_matching_key}), NULL) AS fix_{name}"


_LISTEN_FIELDS = {
    field.name: field.dataType.simpleString() for field in EVENT_SCHEMAS[LISTENS]
}

LISTEN_REPAIR_SQL = f"""
WITH fields AS (
    SELECT partition_no, offset_no, k, doc ->> ('/' || k) AS v
    FROM (SELECT *, unnest(json_keys(doc)) AS k FROM ({objects_sql(LISTENS)}))
),
recovered AS (
    SELECT e.*, {", ".join(_recovered_value_sql(name, data_type) for name, data_type in _LISTEN_FIELDS.items())}
    FROM ({DECODED_LISTENS_SQL}) e JOIN fields USING (partition_no, offset_no)
    GROUP BY e.partition_no, e.offset_no, broker_ts, {", ".join(_LISTEN_FIELDS)}
)
SELECT broker_ts, partition_no, offset_no,
       concat_ws(',', {", ".join(f"if(fix_{n} IS NULL, NULL, '{n}')" for n in sorted(_LISTEN_FIELDS))}) AS repaired,
       {", ".join(f"coalesce(fix_{name}, {name}) AS {name}" for name in _LISTEN_FIELDS)}
FROM (
    SELECT * REPLACE (
        if(abs(sent - floor(epoch(broker_ts))) <= 366 * 86400, epoch_ms(1000 * sent), fix_ts) AS fix_ts
    )
    FROM (SELECT *, epoch_ms(coalesce(ts, fix_ts)) AS sent FROM recovered)
)
WHERE repaired <> ''
"""

PAYLOAD_QUARANTINE_SQL = " UNION ALL ".join(map(_malformed_messages_sql, TOPICS))

PAYLOAD_SCHEMA_DRIFT_SQL = " UNION ALL ".join(map(_field_profile_sql, TOPICS))

STAGING_VALIDATION_SQL = " UNION ALL ".join(map(_rule_violations_sql, TOPICS))

TOPIC_OFFSET_GAPS_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, partition_no, lag(offset_no) OVER log + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER log - 1 AS missing, lag(broker_ts) OVER log AS before_ts, broker_ts AS after_ts
FROM {decoded}
WINDOW log AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing > 0
""")

LATE_ARRIVAL_REPORT_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, ts::DATE AS event_date, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 120000) AS late,
       count(*) FILTER (broker_ts >= ts::DATE + INTERVAL 25 HOUR) AS missed_load, max(delay) AS max_delay_ms
FROM (SELECT ts, broker_ts, epoch_us(broker_ts) // 1000 - epoch_ms(ts) AS delay FROM {decoded} WHERE ts IS NOT NULL)
GROUP BY 2
""")

LISTEN_PAGE_VIEW_RECONCILIATION_SQL = """
WITH heard AS (SELECT ts, [user_id, session_id, item_in_session] AS ids, count(*) AS l FROM listen_events GROUP BY ALL),
viewed AS (
    SELECT ts, [user_id, session_id, item_in_session] AS ids, count(*) AS v
    FROM page_view_events
    WHERE page = 'NextSong'
    GROUP BY ALL
)
SELECT ts::DATE AS event_date, count(l + v) AS in_both, count(*) - count(v) AS only_listens,
       count(*) - count(l) AS only_page_views, coalesce(sum(l - 1), 0)::BIGINT AS surplus_listens,
       coalesce(sum(v - 1), 0)::BIGINT AS surplus_page_views
FROM heard FULL JOIN viewed USING (ts, ids)
WHERE ts IS NOT NULL
GROUP BY 1
"""

_HASHED_KEYS = {
    "dim_users": "user_key",
    "dim_artists": "artist_key",
    "dim_songs": "song_key",
    "dim_location": "location_key",
}

DIMENSION_KEY_AUDIT_SQL = STAR_SQL + " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, {key} AS key_value, count(*) AS row_count, count(DISTINCT d) AS distinct_rows
    FROM {dimension} d
    GROUP BY 2
    HAVING count(*) > 1
    """ for dimension, key in _HASHED_KEYS.items())

LISTEN_MATCH_AUDIT_SQL = f"""
{STAR_SQL}
SELECT audit.*, (SELECT count(*) FROM wide_streams WHERE ts::DATE = event_date) AS wide_rows
FROM (
    SELECT ts::DATE AS event_date, count(DISTINCT listen_no) AS listens,
           count(DISTINCT listen_no) FILTER (user_key IS NULL) AS no_user,
           count(DISTINCT listen_no) FILTER (artist_key IS NULL) AS no_artist,
           count(DISTINCT listen_no) FILTER (song_key IS NULL) AS no_song,
           count(DISTINCT listen_no) FILTER (location_key IS NULL) AS no_location,
           count(DISTINCT listen_no) FILTER (date_key IS NULL) AS no_date,
           count(DISTINCT listen_no) FILTER (
               (user_key || artist_key || song_key || location_key || date_key) IS NULL
           ) AS dropped,
           count(DISTINCT listen_no) FILTER (copies > 1) AS multiplied, count(*) AS fact_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY listen_no) AS copies FROM matches)
    GROUP BY 1
) audit
"""

LEVEL_ATTRIBUTION_AUDIT_SQL = f"""
{STAR_SQL}
SELECT event_date, level, credited_level, count(*) AS listens
FROM (
    SELECT DISTINCT ON (listen_no) ts::DATE AS event_date, l.level, u.level AS credited_level
    FROM listens l
    JOIN dim_users u ON u.user_id = l.user_id AND row_activation_date <= ts::DATE AND ts::DATE < row_expiration_date
    WHERE l.user_id <> 0
    ORDER BY coalesce(u.level = l.level, false) DESC, row_activation_date DESC, user_key
)
GROUP BY ALL
"""

CALENDAR_COVERAGE_SQL = f"""
{STAR_SQL}
SELECT *, (SELECT count(*) FROM listens WHERE date_trunc('hour', ts) = date_hour) AS listens FROM dim_datetime
"""

# DuckDB computes Levenshtein distance over bytes, so each pair of titles is first mapped to single-byte characters.
UNMATCHED_SONG_SUGGESTIONS_SQL = f"""
WITH catalog AS (SELECT {clean_name_sql("artist_name")} AS name, title, song_id FROM songs),
missed AS (
    SELECT artist, song, count(*) AS plays
    FROM listen_events ANTI JOIN catalog ON name = {clean_name_sql("artist")} AND title = song
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
),
spelled AS (
    SELECT artist, song, song_id,
           regexp_extract_all(trim(lower(nfc_normalize(song)), ' '), '(?s).') AS played,
           regexp_extract_all(trim(lower(nfc_normalize(title)), ' '), '(?s).') AS listed
    FROM missed
    JOIN catalog ON trim(lower(nfc_normalize(name)), ' ') = trim(lower(nfc_normalize({clean_name_sql("artist")})), ' ')
    WHERE song_id IS NOT NULL AND title IS NOT NULL
),
measured AS (
    SELECT artist, song, song_id AS suggested_song_id, levenshtein(
        coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN played], ''), ''),
        coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN listed], ''), '')
    )::INT AS distance
    FROM (SELECT *, list_sort(list_distinct(played || listed)) AS letters FROM spelled)
)
SELECT *
FROM missed
LEFT JOIN (
    SELECT DISTINCT ON (artist, song) * FROM measured WHERE distance <= 2 ORDER BY distance, suggested_song_id
) USING (artist, song)
"""

ARTIST_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE aliases AS (
    SELECT DISTINCT artist_id, nullif({clean_name_sql("artist_name")}, '') AS name
    FROM songs
    WHERE artist_id IS NOT NULL
),
reach (origin, reached) AS (
    SELECT artist_id, artist_id FROM aliases
    UNION
    SELECT origin, b.artist_id FROM reach JOIN aliases a ON a.artist_id = reached JOIN aliases b ON b.name = a.name
)
SELECT origin AS artist_id, max(reached) AS cluster_id, count(DISTINCT reached) AS cluster_ids,
       count(DISTINCT name) AS cluster_names
FROM reach JOIN aliases ON aliases.artist_id = reached
GROUP BY origin
"""
