"""Check that sketches, random walks and community detection match brute force within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playlake.discovery import queries as discovery
from playlake.discovery.sql import ALL_SIMILAR_LISTENERS_SQL, ARTIST_LINKS_SQL
from playlake.reports import queries as reports
from playlake.reports import sketches
from playlake.reports.sql import PAGE_TRANSITIONS_SQL
from tests import brute_force
from tests.builders import on
from tests.compare import assert_rows_equal, fetch_rows


@on("awkward", "small")
def test_approx_active_users_are_within_five_percent(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT (grain, period, grouping(state) = 1, state), count(DISTINCT user_id)
           FROM (SELECT *, date_trunc(grain, ts)::DATE AS period
                 FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM listen_events))
           WHERE user_id <> 0 AND ts IS NOT NULL GROUP BY grain, period, ROLLUP (state)""",
    )
    estimates = {
        row[:4]: row.users
        for row in reports.approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(dict(exact), rel=0.05, abs=2)


@on("awkward", "small")
def test_audience_overlap_covers_all_top_artist_pairs(spark, data_dir):
    audiences = fetch_rows(
        data_dir,
        """SELECT artist, list(DISTINCT user_id) FROM listen_events WHERE user_id <> 0 AND artist IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, artist LIMIT 50""",
    )
    exact = [
        (a, b, len({*x, *y}), len({*x} & {*y}))
        for a, x in audiences
        for b, y in audiences
        if a < b
    ]
    assert_rows_equal(reports.approx_audience_overlap(spark, data_dir), exact)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    # Artist 0's listeners are members 1 to 300,000, and artist 1's are members 200,001 to 500,000.
    artist_index = (F.col("id") >= 300_000).cast("int")
    listens = spark.range(600_000).select(
        (F.col("id") - 100_000 * artist_index + 1).alias("user_id"),
        artist_index.cast("string").alias("artist"),
        F.timestamp_seconds(artist_index * 86_400).alias("ts"),
        F.lit("AA").alias("state"),
    )
    overlap = sketches.estimate_audience_overlap(
        sketches.build_artist_audience_sketches(listens)
    ).first()
    assert overlap[2:] == pytest.approx((500_000, 100_000), abs=25_000)
    for row in sketches.estimate_active_users(
        sketches.build_daily_member_sketches(listens)
    ).collect():
        assert row.users == pytest.approx(
            300_000 if row.grain == "day" else 500_000, rel=0.05
        )


@on("awkward", "medium")
def test_heavy_hitter_songs_match_exact_query(spark, data_dir):
    exact_sql = """SELECT artist, song, count(*) AS plays, sum(count(*)) OVER () AS total FROM listen_events
               WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2 QUALIFY plays * 500 >= total"""
    assert_rows_equal(
        reports.approx_heavy_songs(spark, data_dir), fetch_rows(data_dir, exact_sql)
    )


def test_heavy_hitter_is_not_evicted_by_subsequent_long_tail(spark):
    title = F.when(F.col("id") < 200, "Hit").otherwise(F.col("id").cast("string"))
    listens = spark.range(100_000, numPartitions=4).select(
        F.lit("Ann").alias("artist"), title.alias("song")
    )
    assert_rows_equal(
        sketches.find_heavy_hitter_songs(listens), [("Ann", "Hit", 200, 100_000)]
    )


@on("awkward", "medium")
def test_session_duration_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT (week, if(user_id = 0, 'guest', 'member')), list(seconds ORDER BY seconds)
             FROM (SELECT user_id, date_trunc('week', min(ts))::DATE AS week,
                          (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
                   FROM page_view_events WHERE COLUMNS('^(user_id|session_id|ts)$') IS NOT NULL
                   GROUP BY user_id, session_id)
             GROUP BY 1"""
    groups = dict(fetch_rows(data_dir, sql))
    rows = reports.approx_session_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*group, len(durations)) for group, durations in groups.items()],
    )
    for row in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((q - 0.005) * row.sessions)
            max_rank = math.ceil((q + 0.005) * row.sessions)
            assert estimate in groups[row[:2]][max(min_rank - 1, 0) : max_rank]


@on("awkward", "small")
def test_upgrade_probabilities_satisfy_markov_chain_equations(spark, data_dir):
    pages = {
        row.page: row
        for row in reports.page_upgrade_probability(spark, data_dir).collect()
    }
    views = Counter()
    probs = defaultdict(float)
    steps = defaultdict(lambda: 1.0)
    for page, next_page, count, _, transition_prob in fetch_rows(
        data_dir, PAGE_TRANSITIONS_SQL
    ):
        views[page] += count
        if next_page is not None:
            probs[page] += transition_prob * pages[next_page].upgrade_probability
            steps[page] += transition_prob * pages[next_page].expected_moves
    probs["Submit Upgrade"], steps["Submit Upgrade"] = 1.0, 0.0
    del views[None]
    assert_rows_equal(
        pages.values(),
        [(page, count, probs[page], steps[page]) for page, count in views.items()],
    )


@on("awkward", "small")
def test_song_pagerank_matches_brute_force_within_tolerance(spark, data_dir):
    plays = fetch_rows(
        data_dir,
        """SELECT (artist, song), lead((artist, song)) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist, song)
           FROM (SELECT DISTINCT user_id, session_id, ts, artist, song FROM listen_events)
           WHERE COLUMNS(*) IS NOT NULL""",
    )
    songs = list({title for title, _ in plays})
    edges = [
        (title, next_title)
        for title, next_title in plays
        if next_title not in (None, title)
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))

    rows = discovery.song_flow_rank(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(*title, in_degree[title], out_degree[title]) for title in songs],
    )
    assert {row[:2]: row.score for row in rows} == pytest.approx(
        brute_force.pagerank(songs, Counter(edges)), rel=1e-3
    )
    assert sum(row.score for row in rows) == pytest.approx(1)


@on("awkward", "tiny", "small", "medium")
def test_communities_are_connected_and_match_sequential_louvain_modularity(
    spark, data_dir
):
    edges = {
        (a, b): weight for a, b, weight, _ in fetch_rows(data_dir, ARTIST_LINKS_SQL)
    }
    rows = discovery.artist_communities(spark, data_dir).collect()
    community = {row.artist: row.community for row in rows}

    internal_edges = [(a, b if community[a] == community[b] else a) for a, b in edges]
    component_ids = brute_force.components(internal_edges)
    degree, components = Counter(), defaultdict(set)
    for (artist, _), weight in edges.items():
        degree[artist] += weight
        components[component_ids[artist]].add(artist)
    assert_rows_equal(
        rows,
        [
            (a, degree[a], min(nodes), len(nodes))
            for nodes in components.values()
            for a in nodes
        ],
    )
    assert (
        brute_force.modularity(edges, community)
        >= brute_force.modularity(edges, brute_force.louvain(edges)) - 0.05
    )


@on("awkward", "medium")
def test_similar_listeners_have_no_false_positives_and_high_recall(spark, data_dir):
    exact = set(fetch_rows(data_dir, ALL_SIMILAR_LISTENERS_SQL))
    actual = discovery.similar_listeners(spark, data_dir).collect()
    assert set(actual) <= exact
    assert len(actual) == len(set(actual)) >= len(exact) - math.ceil(0.05 * len(exact))
