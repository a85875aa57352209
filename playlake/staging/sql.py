"""DuckDB reference queries defining the expected output of each load and maintenance job. They assume UTC."""

from pyspark.sql.types import StringType

from playlake.schemas import (
    EVENT_SCHEMAS,
    LISTENS,
    LOGINS,
    PAGE_VIEWS,
    SONG_SCHEMA,
    TOPICS,
)
from playlake.sources.sql import (
    DECODED_LISTENS_SQL,
    DELIVERED_SONGS_SQL,
    DELIVERED_STATES_SQL,
    csv_fields_sql,
    csv_value_sql,
    for_each_topic_sql,
    lake_rows_sql,
)


def long_text_sql(topic: str) -> str:
    """Build a SQL predicate that is true if any string column of an event exceeds 255 code points."""
    lengths = [
        f"length({field.name})"
        for field in EVENT_SCHEMAS[topic]
        if isinstance(field.dataType, StringType)
    ]
    return f"greatest(0, {', '.join(lengths)}) > 255"


DECODE_LISTEN_EVENTS_SQL = lake_rows_sql(LISTENS)

DECODE_PAGE_VIEW_EVENTS_SQL = lake_rows_sql(PAGE_VIEWS)

DECODE_AUTH_EVENTS_SQL = lake_rows_sql(LOGINS)

DAILY_STAGING_LOAD_SQL = """
SELECT topic, ts::TIMESTAMP AS ts, user_id, session_id, item_in_session, level, state, detail,
       month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour
FROM (
    SELECT 'listen_events' AS topic, song AS detail, * FROM listen_events
    UNION ALL BY NAME SELECT 'page_view_events' AS topic, page AS detail, * FROM page_view_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, success::VARCHAR AS detail, * FROM auth_events
)
WHERE ts::DATE = DATE '2024-11-30'
"""

DATABASE_STAGING_APPEND_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, hour(ts)::INT AS hour,
           count(*) FILTER (NOT too_long) AS loaded, count(*) FILTER (too_long) AS rejected,
           count(DISTINCT user_id) FILTER (NOT too_long) AS users,
           (max(ts) FILTER (NOT too_long))::TIMESTAMP AS last_ts
    FROM (SELECT *, {long_text_sql(topic)} AS too_long FROM {topic})
    WHERE ts::DATE = DATE '2024-11-30'
    GROUP BY 2
    """ for topic in TOPICS)

STAGING_LATE_MERGE_SQL = f"""
WITH arrived AS (
    SELECT ts, level,
           row_number() OVER (
               PARTITION BY ts, user_id, session_id, item_in_session ORDER BY broker_ts, partition_no, offset_no
           ) = 1 AND NOT EXISTS (
               SELECT 1 FROM listen_events l
               WHERE l.ts::TIMESTAMP = m.ts AND l.user_id IS NOT DISTINCT FROM m.user_id
                 AND l.session_id IS NOT DISTINCT FROM m.session_id
                 AND l.item_in_session IS NOT DISTINCT FROM m.item_in_session
           ) AS is_new
    FROM ({DECODED_LISTENS_SQL}) m
)
SELECT ts::DATE AS event_date, count(*) FILTER (fate = 'staged') AS rows_before,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate <> 'skipped') AS rows_after,
       count(*) FILTER (fate <> 'skipped' AND level = 'paid') AS paid_rows
FROM (
    SELECT ts::TIMESTAMP AS ts, level, 'staged' AS fate FROM listen_events
    UNION ALL SELECT ts, level, CASE WHEN is_new THEN 'inserted' ELSE 'skipped' END FROM arrived
)
WHERE ts IS NOT NULL
GROUP BY 1
"""

STALE_DAY_RELOAD_SQL = f"""
SELECT ts::DATE AS event_date, count(*) FILTER (is_staged) AS rows_before, count(*) AS rows_after
FROM (
    SELECT ts::TIMESTAMP AS ts, true AS is_staged FROM listen_events
    UNION ALL SELECT ts, false FROM ({DECODED_LISTENS_SQL})
)
WHERE ts IS NOT NULL
GROUP BY 1
HAVING rows_before < rows_after
"""

SONG_CATALOG_LOAD_SQL = f"SELECT * EXCLUDE (line_no) FROM ({DELIVERED_SONGS_SQL})"

STATE_CODES_LOAD_SQL = f"SELECT * EXCLUDE (line_no) FROM ({DELIVERED_STATES_SQL})"

_SONG_CHANGED_PREDICATE = " OR ".join(
    f"s.{name} IS DISTINCT FROM d.{name}" for name in SONG_SCHEMA.names
)

SONG_CATALOG_UPSERT_SQL = f"""
WITH delivered AS (
    SELECT * EXCLUDE (line_no) FROM ({DELIVERED_SONGS_SQL})
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY line_no DESC) = 1
)
SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = d.song_id) THEN 'inserted'
               WHEN EXISTS (SELECT 1 FROM songs s WHERE s.song_id = d.song_id AND ({_SONG_CHANGED_PREDICATE})) THEN 'updated'
               ELSE 'unchanged' END AS action
FROM delivered d
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM songs ANTI JOIN delivered USING (song_id)
"""

LAKE_INSPECTION_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, row_number() OVER (ORDER BY ts, session_id, item_in_session, user_id)::INT AS position,
       ts::TIMESTAMP AS ts, session_id, item_in_session, user_id,
       year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, count(*) OVER () AS total_rows
FROM {topic}
QUALIFY position <= 20
""")

# File counts are omitted because they depend on how the writes were split across tasks.
COMPACTED_DAYS_SQL = """
SELECT ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts
FROM listen_events
GROUP BY 1
"""

CLOSED_ACCOUNT_ERASURE_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, ts::DATE AS event_date, count(closed_id) AS rows_removed,
       count(DISTINCT closed_id) AS users_removed, count(*) - count(closed_id) AS rows_kept
FROM {topic}
LEFT JOIN (SELECT DISTINCT user_id AS closed_id FROM page_view_events WHERE page = 'Close Account' AND user_id <> 0)
    ON user_id = closed_id
GROUP BY 2
""")

_VALUES_BY_HEADER = [
    csv_value_sql(
        f"if(status = 'accepted', fields[list_position(names, '{field.name}')], NULL)",
        field,
    )
    for field in SONG_SCHEMA
]

CATALOG_FILE_INTAKE_SQL = f"""
WITH lines AS (
    SELECT *, coalesce(list_contains(fields, 'song_id'), false) AS is_header FROM ({csv_fields_sql("song_csv_lines")})
),
headers AS (
    SELECT line_no AS header_line_no, [
        CASE f WHEN 'key' THEN 'musical_key' WHEN 'year' THEN 'release_year' WHEN 'song_hotttnesss' THEN 'song_hotness'
               ELSE f END
        FOR f IN fields
    ] AS names
    FROM lines WHERE is_header
)
SELECT line_no, header_line_no, status, {", ".join(_VALUES_BY_HEADER)}
FROM (
    SELECT *, CASE WHEN names IS NULL OR NOT list_has_all(names, {SONG_SCHEMA.names}) THEN 'bad_header'
                   WHEN len(fields) = len(names) THEN 'accepted' ELSE 'bad_line' END AS status
    FROM lines ASOF LEFT JOIN headers ON line_no > header_line_no
    WHERE NOT is_header
)
"""

LAKE_RETENTION_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, ts::DATE AS event_date, level, state,
       count(*) FILTER (ts < '2024-11-26') AS expired_rows, count(*) - expired_rows AS kept_rows
FROM {topic}
GROUP BY 2, 3, 4
""")
