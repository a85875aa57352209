"""DuckDB reference queries for the exact reports. All queries assume the UTC time zone."""

from playlake.plans.sql import STAR_SQL
from playlake.sources.sql import clean_name_sql


def distance_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return a SQL expression for the haversine distance between two coordinates, in km."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)
    )))"""


MOST_PLAYED_SONGS_SQL = f"""
{STAR_SQL}
SELECT row_number() OVER (ORDER BY plays DESC, artist_name, song_name)::INT AS position, *
FROM (SELECT artist_name, song_name, count(*) AS plays FROM wide_streams GROUP BY ALL)
QUALIFY position <= 10
"""

ACTIVE_USERS_SQL = f"""
{STAR_SQL}
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start,
       count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM (SELECT unnest(['hour', 'day']) AS grain, ts, user_id FROM wide_streams)
GROUP BY ALL
"""

USER_DEMOGRAPHICS_SQL = f"""
{STAR_SQL}
SELECT gender, level, state, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM wide_streams GROUP BY ALL
"""

PLAYS_GEO_ROLLUP_SQL = f"""
{STAR_SQL}
SELECT (3 - grouping(state) - grouping(city) - grouping(level))::INT AS depth, state, city, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       coalesce(sum(song_duration) FILTER (song_duration > 0 AND isfinite(song_duration)), 0) / 3600 AS hours
FROM wide_streams
GROUP BY ROLLUP (state, city, level)
HAVING count(*) > 0
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_name, song)::INT AS position
    FROM (
        SELECT date_trunc('week', ts)::DATE AS week_start, {clean_name_sql("artist")} AS artist_name, song,
               count(*) AS plays, count(DISTINCT user_id) AS listeners
        FROM listen_events
        WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY ALL
    )
)
SELECT c.week_start, c.position, c.artist_name, c.song, c.plays, c.listeners, p.position AS previous_position,
       count(*) OVER (PARTITION BY c.artist_name, c.song ORDER BY c.week_start)::INT AS weeks_on_chart
FROM ranked c
LEFT JOIN ranked p ON p.week_start = c.week_start - 7 AND p.artist_name = c.artist_name AND p.song = c.song
WHERE c.position <= 40
"""

TOP_ARTISTS_BY_STATE_SQL = f"""
WITH counts AS (
    SELECT coalesce(state_code, 'NA') AS state_code, coalesce(state_name, 'NA') AS state_name,
           {clean_name_sql("artist")} AS artist_name, count(*) AS plays
    FROM listen_events LEFT JOIN state_codes ON state = state_code
    WHERE artist IS NOT NULL
    GROUP BY ALL
)
SELECT state_code, state_name, row_number() OVER (place ORDER BY plays DESC, artist_name)::INT AS position,
       artist_name, plays, plays / sum(plays) OVER place AS share,
       plays / sum(plays) OVER place / (sum(plays) OVER (PARTITION BY artist_name) / sum(plays) OVER ()) AS lift
FROM counts
WINDOW place AS (PARTITION BY state_code, state_name)
QUALIFY position <= 5
"""

AUDIO_TASTE_BY_SEGMENT_SQL = f"""
WITH features AS (
    SELECT {clean_name_sql("artist_name")} AS name, title,
           (max(release_year) FILTER (release_year > 0) // 10 * 10)::INT AS decade,
           max(tempo) FILTER (tempo > 0 AND isfinite(tempo)) AS tempo,
           max(loudness) FILTER (isfinite(loudness)) AS loudness
    FROM songs
    GROUP BY 1, 2
)
SELECT gender, level, decade, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY gender, level) AS share,
       avg(tempo) AS mean_tempo, avg(loudness) AS mean_loudness
FROM listen_events JOIN features ON name = {clean_name_sql("artist")} AND title = song
GROUP BY gender, level, decade
"""

ARTIST_AUDIENCE_REACH_SQL = f"""
WITH homes AS (
    SELECT {clean_name_sql("artist_name")} AS artist_name,
           max(artist_latitude) AS home_lat, max(artist_longitude) AS home_lon
    FROM songs
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY 1
)
SELECT artist_name, count(*) AS plays, count(*) FILTER (km <= 500) AS local_plays, avg(km) AS mean_km, max(km) AS max_km
FROM (
    SELECT artist_name, {distance_km_sql("home_lat", "home_lon", "lat", "lon")} AS km
    FROM listen_events JOIN homes ON artist_name = {clean_name_sql("artist")}
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
GROUP BY 1
"""

USER_LISTENING_PROFILE_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE user_id <> 0 AND ts IS NOT NULL),
favourites AS (
    SELECT DISTINCT ON (user_id) *
    FROM (SELECT user_id, artist AS top_artist, count(*) AS n FROM plays WHERE artist IS NOT NULL GROUP BY ALL)
    ORDER BY n DESC, top_artist
)
SELECT user_id, count(*) AS plays, count(DISTINCT ts::DATE) AS active_days,
       min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts,
       coalesce(sum(duration) FILTER (duration > 0 AND duration <= 3600), 0) / 60 AS minutes,
       count(DISTINCT artist) AS artists, top_artist, coalesce(n, 0) AS top_artist_plays
FROM plays LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_artist, n
"""

_ACTIVE_DAYS = "SELECT DISTINCT user_id, ts::DATE AS d FROM listen_events WHERE user_id <> 0 AND ts IS NOT NULL"

ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS ({_ACTIVE_DAYS})
SELECT activity_date, count(DISTINCT user_id) FILTER (d = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (d > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT d AS activity_date FROM active)
JOIN active ON d BETWEEN activity_date - 27 AND activity_date
GROUP BY 1
"""

COHORT_RETENTION_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week
        FROM listen_events
        WHERE user_id <> 0 AND registration BETWEEN 0 AND 4102444800000
        GROUP BY 1
    )
)
SELECT cohort_week, ((date_trunc('week', ts)::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM listen_events JOIN members USING (user_id)
WHERE ts::DATE >= cohort_week
GROUP BY 1, 2, 3
"""

LISTENING_STREAKS_SQL = f"""
WITH marked AS (SELECT *, d - lag(d) OVER (PARTITION BY user_id ORDER BY d) - 1 AS idle FROM ({_ACTIVE_DAYS})),
streaks AS (
    SELECT user_id, count(*) AS n, min(d) AS first_day, max(d) AS last_day, nullif(max(idle), 0) AS idle
    FROM (SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY user_id ORDER BY d) AS streak FROM marked)
    GROUP BY user_id, streak
)
SELECT user_id, count(*) AS streaks, max(n)::INT AS longest_days,
       first(first_day ORDER BY n DESC, first_day) AS longest_start,
       first(last_day ORDER BY n DESC, first_day) AS longest_end, max(idle)::INT AS longest_break
FROM streaks
GROUP BY 1
"""

DAILY_SUBSCRIBER_BASE_SQL = """
WITH seen AS (
    SELECT ts::DATE AS d, paid, lag(paid) OVER history AS was_paid, lead(ts::DATE) OVER history AS next_d
    FROM (
        SELECT user_id, ts, bool_or(level = 'paid') AS paid
        FROM listen_events
        WHERE user_id <> 0 AND ts IS NOT NULL AND level IN ('free', 'paid')
        GROUP BY ALL
    )
    WINDOW history AS (PARTITION BY user_id ORDER BY ts)
),
moves AS (
    SELECT d AS activity_date, count(*) FILTER (was_paid IS NULL) AS new_users,
           count(*) FILTER (paid AND NOT was_paid) AS upgrades, count(*) FILTER (was_paid AND NOT paid) AS downgrades
    FROM seen
    GROUP BY 1
)
SELECT moves.*, count(*) FILTER (paid) AS paid_users, count(*) FILTER (NOT paid) AS free_users
FROM moves JOIN seen ON d <= activity_date AND activity_date < coalesce(next_d, 'infinity'::DATE)
GROUP BY ALL
"""

UPGRADE_FUNNEL_SQL = """
WITH views AS (SELECT user_id AS viewer, ts, page, level FROM page_view_events WHERE user_id <> 0 AND ts IS NOT NULL),
entered AS (SELECT viewer AS user_id, min(ts) AS t1 FROM views WHERE page = 'NextSong' AND level = 'free' GROUP BY 1),
viewed AS (
    SELECT *, (SELECT min(ts) FROM views WHERE viewer = user_id AND page = 'Upgrade' AND ts > t1) AS t2 FROM entered
),
submitted AS (
    SELECT *, (SELECT min(ts) FROM views WHERE viewer = user_id AND page = 'Submit Upgrade' AND ts > t2) AS t3
    FROM viewed
),
played AS (
    SELECT *, (
        SELECT min(ts) FROM views WHERE viewer = user_id AND page = 'NextSong' AND level = 'paid' AND ts > t3
    ) AS t4
    FROM submitted
)
SELECT date_trunc('week', t1)::DATE AS entry_week, count(t1) AS entered, count(t2) AS viewed, count(t3) AS submitted,
       count(t4) AS played_paid, avg((epoch_us(t3) - epoch_us(t1)) / 3.6e9) AS mean_hours_to_submit
FROM played
GROUP BY 1
"""

UPGRADE_LAST_SONG_SQL = """
WITH upgrades AS (
    SELECT DISTINCT user_id, ts::TIMESTAMP AS upgrade_ts
    FROM page_view_events
    WHERE user_id <> 0 AND ts IS NOT NULL AND page = 'Submit Upgrade'
),
plays AS (
    SELECT DISTINCT user_id AS listener, ts::TIMESTAMP AS ts, artist, song
    FROM listen_events
    WHERE artist IS NOT NULL AND song IS NOT NULL
),
paired AS (
    SELECT *, ts >= upgrade_ts - INTERVAL 24 HOUR AS is_recent
    FROM upgrades LEFT JOIN plays ON listener = user_id AND ts BETWEEN upgrade_ts - INTERVAL 168 HOUR AND upgrade_ts
)
SELECT user_id, upgrade_ts, max(ts) FILTER (is_recent) AS listen_ts,
       first(artist ORDER BY ts DESC, artist, song) FILTER (is_recent) AS artist,
       first(song ORDER BY ts DESC, artist, song) FILTER (is_recent) AS song, count(ts) AS plays_last_week
FROM paired
GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = """
SELECT user_id, session_id, min(ts)::TIMESTAMP AS start_ts, max(ts)::TIMESTAMP AS end_ts, count(*) AS views,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       (list(page ORDER BY ts, item_in_session, page) FILTER (page IS NOT NULL))[1] AS entry_page,
       (list(page ORDER BY ts, item_in_session, page) FILTER (page IS NOT NULL))[-1] AS exit_page,
       count(*) FILTER (page = 'Submit Upgrade') > 0 AS upgraded
FROM (SELECT DISTINCT * FROM page_view_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = """
WITH views AS (
    SELECT user_id, session_id, page, lag(page) OVER visit AS before, lead(page) OVER visit AS after
    FROM (
        SELECT DISTINCT user_id, session_id, ts, item_in_session, page
        FROM page_view_events
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    )
    WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session, page)
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT (user_id, session_id)) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM (
    SELECT user_id, session_id, page AS from_page, after AS to_page FROM views
    UNION ALL SELECT user_id, session_id, NULL, page FROM views WHERE before IS NULL
)
GROUP BY 1, 2
"""

CLIENT_ERROR_RATES_SQL = r"""
SELECT ts::DATE AS event_date,
       coalesce(nullif(regexp_extract(user_agent, '^[^(]*\(([A-Za-z]*)', 1), ''), 'unknown') AS platform,
       count(status) AS requests, count(*) FILTER (status // 100 = 4) AS client_errors,
       count(*) FILTER (status // 100 = 5) AS server_errors,
       (client_errors + server_errors) / nullif(requests, 0) AS error_rate,
       count(success) AS logins, count(*) FILTER (NOT success) AS failed_logins,
       failed_logins / nullif(logins, 0) AS login_failure_rate
FROM (SELECT * FROM page_view_events UNION ALL BY NAME SELECT * FROM auth_events)
WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

LISTENING_HEATMAP_SQL = """
SELECT (cell // 24)::INT AS day_of_week, (cell % 24)::INT AS hour, cell // 24 IN (0, 6) AS weekend_flag,
       count(ts) AS plays, count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners,
       count(ts) / greatest(sum(count(ts)) OVER (), 1) AS share
FROM range(168) AS week (cell) LEFT JOIN listen_events ON cell = dayofweek(ts) * 24 + hour(ts)
GROUP BY cell
"""

SONG_SKIP_RATES_SQL = """
WITH plays AS (
    SELECT DISTINCT user_id, session_id, ts, artist, song, duration
    FROM listen_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT artist, song, count(*) AS measured_plays, count(*) FILTER (heard < 30) AS skips,
       skips / measured_plays AS skip_rate, avg(least(heard / duration, 1)) AS mean_completion
FROM (
    SELECT p.*, (epoch_us(n.ts) - epoch_us(p.ts)) / 1e6 AS heard
    FROM plays p ASOF JOIN plays n ON n.user_id = p.user_id AND n.session_id = p.session_id AND p.ts < n.ts
)
WHERE artist IS NOT NULL AND song IS NOT NULL AND duration > 0 AND duration <= 3600
GROUP BY 1, 2
"""

PEAK_CONCURRENT_PLAYS_SQL = """
WITH loads AS (
    SELECT date_trunc('second', ts::TIMESTAMP) + to_seconds(elapsed) AS instant, count(*) AS playing
    FROM (
        SELECT ts, unnest(range(ceil(duration)::INT)) AS elapsed
        FROM (SELECT DISTINCT user_id, session_id, ts, duration FROM listen_events)
        WHERE ts IS NOT NULL AND duration > 0 AND duration <= 3600
    )
    GROUP BY 1
)
SELECT date_trunc('hour', instant) AS hour_start, max(playing) AS peak_plays,
       first(instant ORDER BY playing DESC, instant) AS peak_ts, sum(playing)::BIGINT AS play_seconds
FROM loads
GROUP BY 1
"""
