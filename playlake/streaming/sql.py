"""DuckDB batch queries that define the expected output of each streaming job. All assume the UTC time zone."""

from playlake.schemas import LISTENS, LOGINS, PAGE_VIEWS
from playlake.sources.sql import (
    DECODED_LISTENS_SQL,
    DECODED_PAGE_VIEWS_SQL,
    clean_name_sql,
    for_each_topic_sql,
    lake_rows_sql,
)

INGEST_LISTEN_STREAM_SQL = lake_rows_sql(LISTENS)

INGEST_PAGE_VIEW_STREAM_SQL = lake_rows_sql(PAGE_VIEWS)

INGEST_AUTH_STREAM_SQL = lake_rows_sql(LOGINS)

INGEST_FLAT_STREAM_SQL = f"""
SELECT year, month, day, hour, count(*) AS row_count,
       count(session_id) AS with_session, count(user_id) AS with_user, count(zip) AS with_zip
FROM ({INGEST_LISTEN_STREAM_SQL})
GROUP BY ALL
"""

INGEST_ALL_TOPICS_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
       count(*) AS row_count, count(DISTINCT user_id) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM {decoded}
GROUP BY ALL
""")

BROKER_SUBSCRIPTION_SQL = for_each_topic_sql("""
SELECT '{topic}' AS topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS messages, max(broker_ts) AS last_broker_ts,
       max(offset_no) - min(offset_no) + 1 - count(*) AS lost_offsets
FROM {decoded}
GROUP BY partition_no
""")

STREAM_LISTEN_DEDUP_SQL = f"""
SELECT DISTINCT ts, user_id, session_id, item_in_session, artist, song, level
FROM ({DECODED_LISTENS_SQL})
WHERE ts IS NOT NULL
"""

STREAM_ENRICH_LISTENS_SQL = f"""
WITH listens AS (SELECT *, {clean_name_sql("artist")} AS artist_name FROM ({DECODED_LISTENS_SQL})),
catalog AS (SELECT {clean_name_sql("artist_name")} AS name, title, artist_id, song_id FROM songs)
SELECT partition_no, offset_no, ts, user_id, artist_name, song,
       (SELECT max(artist_id) FROM catalog WHERE name = artist_name) AS artist_id,
       (SELECT max(song_id) FROM catalog WHERE name = artist_name AND title = song) AS song_id,
       coalesce(state_name, 'NA') AS state_name
FROM listens LEFT JOIN state_codes ON state = state_code
WHERE ts IS NOT NULL
"""

STREAM_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', ts::TIMESTAMP) AS hour_start, level, count(*) AS views,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT user_id) AS users
FROM page_view_events
WHERE ts IS NOT NULL
GROUP BY ALL
"""

STREAM_TRENDING_SONGS_SQL = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, ts::TIMESTAMP) - to_hours(6 * back) AS window_start,
           artist, song, count(*) AS plays
    FROM (SELECT *, unnest(range(4)) AS back FROM listen_events)
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, artist, song)::INT AS position,
       artist, song, plays
FROM counts
QUALIFY position <= 10
"""

STREAM_LISTENING_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, ts, level, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS paused
    FROM listen_events
    WHERE user_id <> 0 AND ts IS NOT NULL
)
SELECT user_id, min(ts)::TIMESTAMP AS start_ts, max(ts)::TIMESTAMP AS end_ts,
       count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM marked)
GROUP BY user_id, sitting
"""

STREAM_CURRENT_USER_UPSERT_SQL = f"""
SELECT user_id, level, last_name, city, state, min(ts) OVER (PARTITION BY user_id) AS first_ts, ts AS last_ts,
       count(*) OVER (PARTITION BY user_id) AS messages
FROM ({DECODED_PAGE_VIEWS_SQL})
WHERE user_id <> 0 AND ts <= broker_ts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, partition_no DESC, offset_no DESC) = 1
"""

STREAM_LOGIN_TO_LISTEN_SQL = """
SELECT a.user_id, a.session_id, a.ts::TIMESTAMP AS login_ts,
       min(l.ts)::TIMESTAMP AS first_listen_ts, count(DISTINCT l.ts) AS listens
FROM auth_events a
LEFT JOIN listen_events l
    ON l.user_id = a.user_id AND l.session_id = a.session_id AND l.ts BETWEEN a.ts AND a.ts + INTERVAL 10 MINUTE
WHERE a.success AND a.user_id IS NOT NULL AND a.session_id IS NOT NULL AND a.ts IS NOT NULL
GROUP BY ALL
"""

STREAM_FAILED_LOGIN_ALERTS_SQL = """
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, ts::TIMESTAMP) - to_minutes(5 * back) AS window_start,
       count(DISTINCT ts) FILTER (NOT success) AS failures,
       (min(ts) FILTER (NOT success))::TIMESTAMP AS first_failure_ts,
       (max(ts) FILTER (NOT success))::TIMESTAMP AS last_failure_ts,
       coalesce(max(ts) FILTER (success) > min(ts) FILTER (NOT success), false) AS got_in
FROM (SELECT *, unnest(range(2)) AS back FROM auth_events)
WHERE user_id <> 0 AND ts IS NOT NULL
GROUP BY 1, 2
HAVING failures >= 5
"""
