"""The exact discovery jobs stated by brute force in DuckDB's SQL; meant for small tables only."""

from playlake.reports.sql import distance_km_sql

_SESSION_ARTISTS = """
SELECT DISTINCT [user_id, session_id] AS visit, artist
FROM listen_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist IS NOT NULL
"""

ARTIST_LINKS_SQL = f"""
WITH heard AS (SELECT *, count(*) OVER (PARTITION BY artist) AS sessions FROM ({_SESSION_ARTISTS}))
SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
       count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM heard a JOIN heard b ON b.visit = a.visit AND b.artist <> a.artist
GROUP BY a.artist, b.artist, a.sessions, b.sessions
HAVING count(*) >= 2
"""

RELATED_ARTISTS_SQL = f"""
SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist)::INT AS position,
       related_artist, shared_sessions, similarity
FROM ({ARTIST_LINKS_SQL})
QUALIFY position <= 10
"""

FREQUENT_ARTIST_SETS_SQL = f"""
WITH RECURSIVE heard AS ({_SESSION_ARTISTS}),
subsets AS (
    SELECT visit, [artist] AS artists FROM heard
    UNION ALL
    SELECT visit, list_append(artists, artist) FROM subsets JOIN heard USING (visit)
    WHERE artist > artists[-1] AND len(artists) < 4
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS sessions,
       count(*) / (SELECT count(DISTINCT visit) FROM heard) AS support
FROM subsets
WHERE len(artists) > 1
GROUP BY artists
HAVING count(*) >= 10
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH hops AS (
    SELECT *, lag(ts) OVER trail AS from_ts, lag(lat) OVER trail AS from_lat, lag(lon) OVER trail AS from_lon
    FROM (SELECT user_id, ts, lat, lon FROM listen_events UNION SELECT user_id, ts, lat, lon FROM auth_events)
    WHERE user_id <> 0 AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, lat, lon)
)
SELECT user_id, count(*) AS jumps, max(km) AS max_km,
       min(ts)::TIMESTAMP AS first_jump_ts, max(ts)::TIMESTAMP AS last_jump_ts
FROM (SELECT *, {distance_km_sql("from_lat", "from_lon", "lat", "lon")} AS km FROM hops)
WHERE km > 500 AND km > 900 * ((epoch_us(ts) - epoch_us(from_ts)) / 3.6e9)
GROUP BY 1
"""

# Every qualifying pair. The job itself may miss a few of them.
ALL_SIMILAR_LISTENERS_SQL = """
WITH libraries AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (
        SELECT DISTINCT user_id, artist, song
        FROM listen_events
        WHERE user_id <> 0 AND artist IS NOT NULL AND song IS NOT NULL
    )
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM libraries a JOIN libraries b ON a.artist = b.artist AND a.song = b.song AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.6
"""
