"""Next-song prediction and personalized song recommendations.

Both are neighbourhood models over song-to-song transitions. Their cost is linear in the number of listens,
whereas scoring a matrix factorization model would require a cross join of members and songs.
"""

import math
from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.discovery.flow import (
    NEXT_SONG_KEY,
    build_transition_edges,
    count_song_transitions,
    to_undirected,
)
from playlake.functions.events import SONG_KEY, is_member, all_not_null
from playlake.functions.time import timestamp_literal
from playlake.operators.joins import skew_join, union_all
from playlake.operators.ranking import rank_by_count, top, top_k_per_group
from playlake.workspace import materialize, materialize_with_metrics

# Next-song prior strengths, as transition pseudo-counts, for the artist's top songs and the global top songs.
_ARTIST_PRIOR = 2.0
_POPULARITY_PRIOR = 3.0

_RANKS_PER_ROW = 1024

# Edges are bucketed into tiers by normalized weight. The initial search depth affects performance, not results.
_TIER_RATIO = 4.0
_INITIAL_DEPTH = 2

# Members are scored in blocks of about this many library entries (member-song pairs). A library that is too large
# for a block is partitioned by song instead.
BLOCK_ENTRIES = 200_000
LARGE_LIBRARY_SIZE = 20_000

# Maps library rows with `depth` and `margin` columns to candidate scores. The result must include at least every
# candidate within `margin` of the member's k-th highest score.
_Scorer = Callable[[DataFrame], DataFrame]


def predict_next_songs(listens: DataFrame, cutoff: datetime, k: int = 5) -> DataFrame:
    """Predict the top `k` next songs for every song with an outgoing transition before `cutoff`.

    `score` estimates the transition probability. It is the observed frequency, smoothed with priors over the
    artist's top songs and the global top songs. These also fill the remaining positions for songs with few
    observed successors.
    """
    transitions = materialize(
        count_song_transitions(listens.filter(F.col("ts") < timestamp_literal(cutoff)))
    )
    songs, metrics = materialize_with_metrics(
        transitions.groupBy(*SONG_KEY).agg(
            F.sum("count").alias("plays"),
            F.sum(F.when(all_not_null("next_song"), F.col("count"))).alias("steps"),
        ),
        plays=F.sum("plays"),
    )
    source_songs = songs.filter(all_not_null("steps")).select(*SONG_KEY, "steps")
    popularity_order = [F.desc("plays"), *SONG_KEY]

    artist_plays = songs.groupBy("artist").agg(F.sum("plays").alias("artist_plays"))
    artist_top_songs = top_k_per_group(songs, ["artist"], popularity_order, k + 1).join(
        artist_plays, "artist"
    )
    artist_prior = artist_top_songs.select(
        "artist",
        F.col("artist").alias("next_artist"),
        F.col("song").alias("next_song"),
        (_ARTIST_PRIOR * F.col("plays") / F.col("artist_plays")).alias("count"),
    )
    prior_entry = F.struct(
        *SONG_KEY, _POPULARITY_PRIOR * F.col("plays") / F.lit(metrics["plays"])
    )
    popularity_prior = (
        top(songs, popularity_order, k + 1).agg(F.collect_list(prior_entry)).scalar()
    )

    combined_counts = union_all(
        [
            transitions.filter(all_not_null("next_song")),
            skew_join(source_songs.drop("steps"), artist_prior, ["artist"]),
            source_songs.withColumn("hits", popularity_prior).select(
                *SONG_KEY, F.inline("hits").alias(*NEXT_SONG_KEY, "count")
            ),
        ]
    )
    is_different_song = (F.col("artist") != F.col("next_artist")) | (
        F.col("song") != F.col("next_song")
    )
    weight = _round_score(F.sum("count")).alias("weight")
    weights = (
        combined_counts.filter(is_different_song)
        .groupBy(*SONG_KEY, *NEXT_SONG_KEY)
        .agg(weight)
    )
    top_k = top_k_per_group(
        weights, SONG_KEY, [F.desc("weight"), *NEXT_SONG_KEY], k
    ).join(source_songs, list(SONG_KEY))
    score = F.col("weight") / (F.col("steps") + _ARTIST_PRIOR + _POPULARITY_PRIOR)
    return top_k.select(*SONG_KEY, "position", *NEXT_SONG_KEY, score.alias("score"))


def recommend_songs(
    listens: DataFrame,
    cutoff: datetime,
    k: int = 10,
    block_entries: int = BLOCK_ENTRIES,
    long_library: int = LARGE_LIBRARY_SIZE,
) -> DataFrame:
    """Recommend `k` songs to each member, excluding songs they played before `cutoff`.

    The graph has an edge between every two songs that members played consecutively. A song's `score` is the
    probability of reaching it in one random-walk step from a randomly chosen play in the member's history, plus
    its share of all library entries. The top `k` is exact, although the many low-weight edges of popular songs
    are traversed only when they can affect the result.
    """
    history = listens.filter(
        is_member()
        & all_not_null(*SONG_KEY)
        & (F.col("ts") < timestamp_literal(cutoff))
    )
    play_counts = materialize(
        history.groupBy("user_id", *SONG_KEY).agg(F.count("*").alias("plays"))
    )
    # A song's node ID is its rank by listener count, so the n most popular songs have IDs 1 to n.
    songs, song_metrics = materialize_with_metrics(
        rank_by_count(
            play_counts.groupBy(*SONG_KEY).count(), "count", SONG_KEY, "node"
        ),
        songs=F.count("*"),
        entries=F.sum("count"),
    )
    popularity = songs.select(
        "node", (F.col("count") / F.lit(song_metrics["entries"])).alias("popularity")
    )
    edges = materialize(
        skew_join(
            _build_tiered_edges(
                build_transition_edges(count_song_transitions(history), songs)
            ),
            popularity,
            ["node"],
        )
    )

    members, member_metrics = materialize_with_metrics(
        play_counts.groupBy("user_id").agg(
            F.count("*").alias("songs_heard"), F.sum("plays").alias("all_plays")
        ),
        longest=F.zeroifnull(F.max("songs_heard")),
    )
    # Give each member twice as many popular candidates as needed to guarantee `k` unheard songs.
    members = members.withColumn(
        "last_popular",
        F.least(2 * (F.col("songs_heard") + k), F.lit(song_metrics["songs"])),
    )
    is_large_library = F.col("songs_heard") > long_library
    preference = (F.col("plays") / F.col("all_plays")).alias("taste")
    library = skew_join(skew_join(play_counts, songs, SONG_KEY), members, ["user_id"])
    library = library.select(
        "user_id",
        "songs_heard",
        "last_popular",
        F.col("node").alias("source"),
        preference,
    )
    adjacency_lists = materialize(_build_adjacency_lists(edges))
    max_tiers = adjacency_lists.groupBy("source").agg(F.max("tier").alias("last_tier"))
    library = materialize(
        skew_join(library, max_tiers, ["source"], "left").fillna(0, "last_tier")
    )
    block_scorer = _make_block_scorer(
        adjacency_lists,
        popularity,
        k,
        math.ceil((song_metrics["entries"] or 1) / block_entries),
    )

    def score_libraries(entries: DataFrame) -> DataFrame:
        if member_metrics["longest"] <= long_library:
            return block_scorer(entries)
        popular_candidates = skew_join(
            _get_popular_candidates(members.filter(is_large_library)),
            popularity,
            ["node"],
        )
        return block_scorer(entries.filter(~is_large_library)).unionByName(
            _score_candidates(
                entries.filter(is_large_library), edges, popular_candidates
            )
        )

    popularity_bounds = skew_join(
        members.select("user_id", F.col("last_popular").alias("node")),
        popularity,
        ["node"],
    )
    top_k = _top_k_unheard(
        library,
        edges,
        popularity_bounds.select("user_id", F.col("popularity").alias("others")),
        score_libraries,
        k,
    )
    return skew_join(top_k, songs, ["node"]).select(
        "user_id", "position", *SONG_KEY, "score"
    )


def _build_tiered_edges(transitions: DataFrame) -> DataFrame:
    """Build undirected edges, each with its `share` of the source's total weight and its `tier`.

    Shares in tier t are at most 1 / 4 ** t.
    """
    edges = materialize(to_undirected(transitions))
    source_totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = F.col("weight") / F.col("total")
    tier = F.floor(F.log(_TIER_RATIO, 1 / share)).cast("int")
    return skew_join(edges, source_totals, ["source"]).select(
        "source",
        F.col("target").alias("node"),
        share.alias("share"),
        tier.alias("tier"),
    )


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect edges into `nodes` and `shares` arrays per source and tier, chunking tiers that can be large."""
    num_chunks = F.ceil(F.pow(F.lit(_TIER_RATIO), F.col("tier") + 1) / _RANKS_PER_ROW)
    adjacency_lists = edges.groupBy(
        "source", "tier", F.pmod(F.xxhash64("node"), num_chunks)
    ).agg(F.sort_array(F.collect_list(F.struct("share", "node"))).alias("links"))
    return adjacency_lists.select(
        "source",
        "tier",
        F.col("links.node").alias("nodes"),
        F.col("links.share").alias("shares"),
    )


def _top_k_unheard(
    library: DataFrame,
    edges: DataFrame,
    popularity_bounds: DataFrame,
    scorer: _Scorer,
    k: int,
) -> DataFrame:
    """Compute each member's exact top `k` unheard songs in three passes.

    Based on Cao and Wang, "Efficient Top-K Query Calculation" (2004). A member's preference weights (`taste`) sum
    to 1, so the total that edges beyond a given tier add to a score is bounded by the largest share among them.
    """
    # Use the high-weight edges to get a lower bound on the gap between the k-th score and any song that is neither
    # a neighbour nor a popular candidate.
    initial_scores = scorer(
        library.withColumns({"depth": F.lit(_INITIAL_DEPTH), "margin": F.lit(0.0)})
    )
    score_gap = F.greatest(F.col("last_score") - F.col("others"), F.lit(1e-30))
    depth = F.greatest(
        F.ceil(F.log(_TIER_RATIO, 2 / score_gap)) - 1, F.lit(_INITIAL_DEPTH)
    ).cast("int")
    depths = materialize(
        _get_kth_scores(initial_scores, k)
        .join(popularity_bounds, "user_id")
        .select("user_id", depth.alias("depth"))
    )

    # Edges that contribute less than half of that gap cannot add a new song, only reorder closely scored candidates.
    library = skew_join(library, depths, ["user_id"])
    margin = F.pow(F.lit(_TIER_RATIO), -1 - F.col("depth")) + 1e-11
    partial_scores = materialize(scorer(library.withColumn("margin", margin)))
    upper_bound = F.col("score") + margin
    thresholds = _get_kth_scores(partial_scores, k).join(depths, "user_id")
    candidates = materialize(
        skew_join(
            partial_scores,
            thresholds,
            ["user_id"],
            "left_semi",
            where=upper_bound >= F.col("last_score"),
        )
    )

    pending_entries = library.filter(F.col("last_tier") > F.col("depth"))
    edge_lookups = skew_join(pending_entries, candidates.drop("score"), ["user_id"])
    remaining_edges = skew_join(
        edge_lookups, edges, ["source", "node"], where=F.col("tier") > F.col("depth")
    )
    contributions = candidates.unionByName(
        remaining_edges.select(
            "user_id", "node", (F.col("taste") * F.col("share")).alias("score")
        )
    )
    exact_scores = contributions.groupBy("user_id", "node").agg(
        _round_score(F.sum("score")).alias("score")
    )
    return top_k_per_group(exact_scores, ["user_id"], [F.desc("score"), "node"], k)


def _make_block_scorer(
    adjacency_lists: DataFrame, popularity: DataFrame, k: int, num_blocks: int
) -> _Scorer:
    """Build a scorer like `_score_candidates` that aggregates and prunes each member's candidates within one task.

    This avoids shuffling the full candidate set. Each adjacency list is fetched once per block, regardless of how
    many members in the block use it.
    """
    # Popularity is a decreasing step function of node ID, with fewer than sqrt(2 n) levels for n library entries.
    level_rows = sorted(
        popularity.groupBy("popularity").agg(F.max("node")).collect(), reverse=True
    )
    popularity_levels = np.array([row[0] for row in level_rows])
    level_max_nodes = np.array([row[1] for row in level_rows])

    def score_block(library: pa.Table, adjacency: pa.Table) -> pa.Table:
        library = library.sort_by([("user_id", "ascending"), ("source", "ascending")])
        adjacency = adjacency.sort_by([("source", "ascending"), ("tier", "ascending")])
        user_ids, sources, preferences, depths, margins, max_popular_ranks = (
            library[name].to_numpy()
            for name in (
                "user_id",
                "source",
                "taste",
                "depth",
                "margin",
                "last_popular",
            )
        )
        nodes, shares = (
            pc.list_flatten(adjacency[name]).to_numpy() for name in ("nodes", "shares")
        )
        offsets = np.append(
            0, pc.list_value_length(adjacency["nodes"]).to_numpy().cumsum()
        )
        num_tiers = depths.max() + 1
        source_tier_keys = (
            adjacency["source"].to_numpy() * num_tiers + adjacency["tier"].to_numpy()
        )
        end_offsets = offsets[
            source_tier_keys.searchsorted(sources * num_tiers + depths, "right")
        ]
        edge_counts = (
            end_offsets - offsets[source_tier_keys.searchsorted(sources * num_tiers)]
        )

        results = []
        user_starts = np.unique(user_ids, return_index=True)[1]
        for user_rows in map(slice, user_starts, [*user_starts[1:], len(user_ids)]):
            edge_idx = np.repeat(
                end_offsets[user_rows] - edge_counts[user_rows].cumsum(),
                edge_counts[user_rows],
            ) + np.arange(edge_counts[user_rows].sum())
            candidates, inverse = np.unique(
                np.append(
                    nodes[edge_idx], np.arange(max_popular_ranks[user_rows.start]) + 1
                ),
                return_inverse=True,
            )
            walk_scores = np.bincount(
                inverse[: len(edge_idx)],
                np.repeat(preferences[user_rows], edge_counts[user_rows])
                * shares[edge_idx],
                len(candidates),
            )
            is_unheard = ~np.isin(candidates, sources[user_rows])
            candidates, scores = (
                candidates[is_unheard],
                (
                    walk_scores
                    + popularity_levels[level_max_nodes.searchsorted(candidates)]
                )[is_unheard],
            )
            kth_score = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
            within_margin = scores + margins[user_rows.start] >= kth_score
            results.append(
                (
                    np.full(within_margin.sum(), user_ids[user_rows.start]),
                    candidates[within_margin],
                    scores[within_margin],
                )
            )
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*results)],
            ["user_id", "node", "score"],
        )

    def score_libraries(library: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("user_id"), F.lit(num_blocks))
        depth = F.least("depth", "last_tier")
        library = library.select(
            block.alias("block"),
            "user_id",
            "source",
            "taste",
            depth.alias("depth"),
            "margin",
            "last_popular",
        )
        block_sources = materialize(
            library.groupBy("block", "source").agg(F.max("depth").alias("depth"))
        )
        block_adjacency = skew_join(
            block_sources,
            adjacency_lists.hint("merge"),
            ["source"],
            where=F.col("tier") <= F.col("depth"),
        )
        cogrouped = library.groupBy("block").cogroup(
            block_adjacency.drop("depth").groupBy("block")
        )
        return cogrouped.applyInArrow(
            score_block, "user_id bigint, node bigint, score double"
        )

    return score_libraries


def _score_candidates(
    library: DataFrame, edges: DataFrame, popular_candidates: DataFrame
) -> DataFrame:
    """Score each unheard song that is popular or adjacent to the member's library, using tiers up to `depth`."""
    library_tiers = library.withColumn(
        "tier", F.explode(F.sequence(F.lit(0), F.least("depth", "last_tier")))
    )
    neighbours = skew_join(
        library_tiers, edges.hint("merge"), ["source", "tier"]
    ).select(
        "user_id",
        "node",
        "popularity",
        (F.col("taste") * F.col("share")).alias("reach"),
    )
    heard_songs = library.select(
        "user_id", F.col("source").alias("node"), F.lit(True).alias("is_heard")
    )
    return (
        neighbours.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(heard_songs, allowMissingColumns=True)
        .groupBy("user_id", "node")
        .agg(
            (F.zeroifnull(F.sum("reach")) + F.max("popularity")).alias("score"),
            F.count("is_heard").alias("heard"),
        )
        .filter(F.col("heard") == 0)
        .drop("heard")
    )


def _get_kth_scores(scores: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(scores, ["user_id"], [F.desc("score")], k)
    return top_k.groupBy("user_id").agg(F.min("score").alias("last_score"))


def _get_popular_candidates(members: DataFrame) -> DataFrame:
    """Generate node IDs 1 to `last_popular` for each member, in chunks to avoid skew from very large libraries."""
    max_rank = F.col("last_popular")
    chunks = members.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.repartition("user_id", "first").select(
        "user_id", F.explode(ranks).alias("node")
    )


def _round_score(score: Column) -> Column:
    """Round a score to 12 decimal places so that floating-point summation order does not affect tie-breaking."""
    return F.rint(score * 1e12) / 1e12
