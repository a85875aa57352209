"""The star schema in DuckDB SQL, defined model by model with plain windows and joins. Assumes the UTC time zone."""

from playlake.functions.keys import NULL_MARKER
from playlake.sources.sql import (
    DECODED_LISTENS_SQL,
    DELIVERED_SONGS_SQL,
    DELIVERED_STATES_SQL,
    clean_name_sql,
    for_each_topic_sql,
)


def _surrogate_key_sql(*parts: str) -> str:
    return (
        "md5(concat_ws('-', "
        + ", ".join(f"coalesce(({part})::VARCHAR, '{NULL_MARKER}')" for part in parts)
        + "))"
    )


def _coordinate_sql(column: str) -> str:
    text = rf"regexp_replace({column}::VARCHAR, '\.0$', '')"
    return f"replace(replace(replace({text}, '-nan', 'nan'), 'nan', 'NaN'), 'inf', 'Infinity')"


def star_sql(
    listens: str = "FROM listen_events",
    songs: str = "FROM songs",
    states: str = "FROM state_codes",
    last_hour: str = "2024-12-31 00:00:00",
) -> str:
    """Return a WITH clause that defines the seven models as CTEs over the given source queries.

    It also defines `matches`: the fact rows with each listen's row number and the columns used to rank its matches.
    """
    return f"""
WITH listens AS MATERIALIZED (
    SELECT * REPLACE (ts::TIMESTAMP AS ts), {clean_name_sql("artist")} AS clean_artist,
           row_number() OVER () AS listen_no
    FROM ({listens})
),
catalog AS ({songs}),
states AS ({states}),
user_states AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level, registration, ts
    FROM listens
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
level_changes AS (
    SELECT *, level <> lag(level, 1, 'NA') OVER (
        PARTITION BY user_id, first_name, last_name, gender ORDER BY ts, level, registration
    ) AS changed
    FROM user_states
    WHERE user_id <> 0
),
level_runs AS (
    SELECT * EXCLUDE (ts, changed), min(ts)::DATE AS row_activation_date
    FROM (
        SELECT *,
               count(*) FILTER (changed) OVER (PARTITION BY user_id, first_name, last_name, gender ORDER BY ts) AS run
        FROM level_changes
    )
    GROUP BY ALL
),
dim_users AS (
    SELECT {_surrogate_key_sql("user_id", "row_activation_date", "level")} AS user_key, *
    FROM (
        SELECT * EXCLUDE (run),
               coalesce(
                   lead(row_activation_date) OVER (person ORDER BY run, row_activation_date, level, registration),
                   DATE '9999-12-31'
               ) AS row_expiration_date,
               (run = max(run) OVER person)::INT AS current_row
        FROM level_runs
        WINDOW person AS (PARTITION BY user_id, first_name, last_name, gender)
        UNION ALL
        SELECT * EXCLUDE (ts), min(ts)::DATE, DATE '9999-12-31', 1 FROM user_states WHERE user_id IN (0, 1) GROUP BY ALL
    )
),
dim_artists AS (
    SELECT {_surrogate_key_sql("artist_id")} AS artist_key, *
    FROM (
        SELECT max(artist_id) AS artist_id, max(artist_latitude) AS latitude, max(artist_longitude) AS longitude,
               max(artist_location) AS location, {clean_name_sql("artist_name")} AS name
        FROM catalog
        GROUP BY artist_name
        UNION ALL SELECT repeat('N', 15), 0, 0, 'NA', 'NA'
    )
),
dim_songs AS (
    SELECT {_surrogate_key_sql("song_id")} AS song_key, *
    FROM (
        SELECT song_id, {clean_name_sql("artist_name")} AS artist_name, duration, musical_key, key_confidence,
               loudness, song_hotness, tempo, title, release_year
        FROM catalog
        UNION ALL SELECT repeat('N', 19), 'NA', 0, -1, -1, -1, -1, -1, 'NA', 0
    )
),
dim_location AS (
    SELECT {_surrogate_key_sql(_coordinate_sql("latitude"), _coordinate_sql("longitude"), "city", "state_name")} AS location_key, *
    FROM (
        SELECT DISTINCT city, coalesce(state_code, 'NA') AS state_code, coalesce(state_name, 'NA') AS state_name,
               if(lat = 0, 0, lat) AS latitude, if(lon = 0, 0, lon) AS longitude
        FROM listens LEFT JOIN states ON state = state_code
        UNION ALL SELECT 'NA', 'NA', 'NA', 0, 0
    )
),
dim_datetime AS (
    SELECT epoch(date_hour)::BIGINT AS date_key, date_hour, dayofweek(date_hour)::INT AS day_of_week,
           day(date_hour)::INT AS day_of_month, week(date_hour)::INT AS week_of_year, month(date_hour)::INT AS month,
           year(date_hour)::INT AS year, isodow(date_hour) > 5 AS weekend_flag
    FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '{last_hour}', INTERVAL 1 HOUR) AS hours (date_hour)
),
matches AS (
    SELECT user_key, artist_key, song_key, date_key, location_key, ts,
           listen_no, coalesce(u.level = l.level, false) AS same_level, row_activation_date
    FROM listens l
    LEFT JOIN dim_users u
        ON u.user_id = l.user_id AND row_activation_date <= ts::DATE AND ts::DATE < row_expiration_date
    LEFT JOIN dim_artists a ON a.name = clean_artist
    LEFT JOIN dim_songs s ON s.artist_name = clean_artist AND s.title = l.song
    LEFT JOIN dim_datetime d ON d.date_hour = date_trunc('hour', ts)
    LEFT JOIN dim_location p ON p.city = l.city AND p.state_code = l.state AND p.latitude = lat AND p.longitude = lon
),
fact_streams AS (SELECT user_key, artist_key, song_key, date_key, location_key, ts FROM matches),
wide_streams AS (
    SELECT user_key, first_name, last_name, gender, level, user_id, current_row AS current_user_row,
           artist_key, a.latitude AS artist_latitude, a.longitude AS artist_longitude, a.name AS artist_name,
           song_key, duration AS song_duration, tempo, title AS song_name,
           date_key, date_hour, day_of_month, day_of_week,
           location_key, city, state_name AS state, p.latitude, p.longitude, ts
    FROM fact_streams
    JOIN dim_users USING (user_key)
    JOIN dim_artists a USING (artist_key)
    JOIN dim_songs USING (song_key)
    JOIN dim_datetime USING (date_key)
    JOIN dim_location p USING (location_key)
)
"""


STAR_SQL = star_sql()

_TIMESTAMPED_MESSAGES = f"SELECT * FROM ({DECODED_LISTENS_SQL}) WHERE ts IS NOT NULL"
_ALL_LISTENS = f"SELECT * REPLACE (ts::TIMESTAMP AS ts) FROM listen_events UNION ALL BY NAME {_TIMESTAMPED_MESSAGES}"

DIM_USERS_SQL = f"{STAR_SQL} SELECT * FROM dim_users"

DIM_ARTISTS_SQL = f"{STAR_SQL} SELECT * FROM dim_artists"

DIM_SONGS_SQL = f"{STAR_SQL} SELECT * FROM dim_songs"

DIM_LOCATION_SQL = f"{STAR_SQL} SELECT * FROM dim_location"

DIM_DATETIME_SQL = f"{STAR_SQL} SELECT * FROM dim_datetime"

FACT_STREAMS_SQL = f"{STAR_SQL} SELECT * FROM fact_streams"

WIDE_STREAMS_SQL = f"{STAR_SQL} SELECT * FROM wide_streams"

DIM_USERS_MERGE_SQL = f"{star_sql(_ALL_LISTENS)} SELECT * FROM dim_users"

FACT_STREAMS_INCREMENTAL_SQL = f"{star_sql(_ALL_LISTENS, last_hour='2025-12-31 23:00:00')} SELECT * FROM fact_streams"

FACT_STREAMS_ONE_PER_LISTEN_SQL = f"""
{star_sql(states="SELECT trim(state_code, ' ') AS state_code, state_name FROM state_codes")}
SELECT first(user_key ORDER BY same_level DESC, row_activation_date DESC, user_key) AS user_key,
       coalesce(min(artist_key), md5(repeat('N', 15))) AS artist_key,
       coalesce(min(song_key), md5(repeat('N', 19))) AS song_key,
       date_key, coalesce(min(location_key), md5('0-0-NA-NA')) AS location_key, ts
FROM matches
GROUP BY listen_no, date_key, ts
"""

_FIRST_COLUMNS = {
    "dim_users": "user_key",
    "dim_artists": "artist_key",
    "dim_songs": "song_key",
    "dim_location": "location_key",
    "dim_datetime": "date_key",
    "fact_streams": "user_key",
    "wide_streams": "user_key",
}

WAREHOUSE_REFRESH_SQL = STAR_SQL + " UNION ALL ".join(f"""
    SELECT '{model}' AS model, '{"view" if model == "wide_streams" else "table"}' AS kind, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {model})) AS distinct_rows,
           count(DISTINCT {key}) AS distinct_keys
    FROM {model}
    """ for model, key in _FIRST_COLUMNS.items())

TOPICS_TO_DASHBOARD_SQL = f"""
{star_sql(_TIMESTAMPED_MESSAGES, DELIVERED_SONGS_SQL, DELIVERED_STATES_SQL)}
SELECT *
FROM (
    SELECT ts::DATE AS play_date, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT user_id) AS active_users
    FROM wide_streams
    GROUP BY 1
)
JOIN (
    SELECT DISTINCT ON (play_date) *
    FROM (
        SELECT ts::DATE AS play_date, artist_name AS top_artist, song_name AS top_song, count(*) AS top_song_plays
        FROM wide_streams
        GROUP BY ALL
    )
    ORDER BY top_song_plays DESC, top_artist, top_song
) USING (play_date)
"""

DASHBOARD_EXTRACT_SQL = f"""
{STAR_SQL}
SELECT ts::DATE AS play_date, count(*) AS row_count, count(DISTINCT user_id) AS listeners,
       sum(nulls)::BIGINT AS null_values,
       sum(length(concat(first_name, last_name, artist_name, song_name, city, state)))::BIGINT AS text_length,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, 25 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS nulls FROM wide_streams)
GROUP BY 1
"""

_MATCHES_PER_LISTEN = """
SELECT listen_no, any_value(ts)::DATE AS event_date, count(*) AS fact_rows,
       count(user_key || artist_key || song_key || location_key || date_key) > 0 AS shown,
       list_sort(list_distinct(list(COLUMNS('artist_key|song_key|location_key'))))
FROM matches
GROUP BY listen_no
"""

_LISTENS_IN_ORDER = "FROM listen_events ORDER BY ALL"

WAREHOUSE_RESTATEMENT_SQL = f"""
SELECT old.event_date, count(*) AS listens,
       count(*) FILTER (new.shown > old.shown) AS gained, count(*) FILTER (new.shown < old.shown) AS lost,
       count(*) FILTER (old.artist_key <> new.artist_key) AS artist_changed,
       count(*) FILTER (old.song_key <> new.song_key) AS song_changed,
       count(*) FILTER (old.location_key <> new.location_key) AS location_changed,
       sum(old.fact_rows)::BIGINT AS fact_rows_before, sum(new.fact_rows)::BIGINT AS fact_rows_after
FROM ({star_sql(_LISTENS_IN_ORDER)} {_MATCHES_PER_LISTEN}) AS old
JOIN ({star_sql(_LISTENS_IN_ORDER, DELIVERED_SONGS_SQL, DELIVERED_STATES_SQL)} {_MATCHES_PER_LISTEN}) AS new
    USING (listen_no)
GROUP BY 1
"""

_IS_OPEN_ACCOUNT = """
(user_id IN (SELECT user_id FROM page_view_events WHERE page = 'Close Account' AND user_id <> 0)) IS NOT TRUE
"""

_MODEL_ROWS = """
SELECT 'dim_users' AS table_name, row_activation_date AS event_date FROM dim_users
UNION ALL SELECT 'dim_location', NULL FROM dim_location
UNION ALL SELECT 'fact_streams', ts::DATE FROM fact_streams
"""

_EVENT_ROWS = for_each_topic_sql(f"""
SELECT unnest(['lake', 'staging']) AS layer, '{{topic}}' AS table_name, ts::DATE AS event_date,
       1 AS was_there, ({_IS_OPEN_ACCOUNT})::INT AS stays
FROM {{topic}}
""")

WAREHOUSE_ERASURE_SQL = f"""
SELECT layer, table_name, event_date, sum(was_there - stays)::BIGINT AS rows_removed, sum(stays)::BIGINT AS rows_kept
FROM (
    {_EVENT_ROWS}
    UNION ALL SELECT 'warehouse', *, 1, 0 FROM ({STAR_SQL} {_MODEL_ROWS})
    UNION ALL SELECT 'warehouse', *, 0, 1 FROM ({star_sql(f"FROM listen_events WHERE {_IS_OPEN_ACCOUNT}")} {_MODEL_ROWS})
)
GROUP BY ALL
"""
