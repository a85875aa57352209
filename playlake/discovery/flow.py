"""Song-to-song transitions within listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SESSION_KEY, SONG_KEY, all_not_null
from playlake.functions.time import epoch_hour
from playlake.operators.joins import skew_join
from playlake.operators.ordered import with_next
from playlake.operators.pagerank import pagerank
from playlake.workspace import materialize

NEXT_SONG_KEY = ("next_artist", "next_song")


def count_song_transitions(listens: DataFrame) -> DataFrame:
    """Return the `count` of distinct plays, grouped by song and the next song in the session.

    The next song is null for plays that ended their session or were followed by the same song again.
    """
    plays = (
        listens.filter(all_not_null(*SESSION_KEY, "ts", *SONG_KEY))
        .select(*SESSION_KEY, "ts", *SONG_KEY)
        .distinct()
    )
    next_song = F.when(F.col("next") != F.struct(*SONG_KEY), F.col("next"))
    return (
        with_next(plays, SESSION_KEY, ["ts", *SONG_KEY], epoch_hour("ts"), SONG_KEY)
        .groupBy(
            *SONG_KEY,
            *[
                next_song[name].alias(alias)
                for name, alias in zip(SONG_KEY, NEXT_SONG_KEY)
            ]
        )
        .count()
    )


def build_song_graph(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized nodes (songs with `plays` and a `node` id) and edges (`source`, `target`, `weight`)."""
    transitions = materialize(count_song_transitions(listens))
    songs = transitions.groupBy(*SONG_KEY).agg(F.sum("count").alias("plays"))
    songs = materialize(songs.withColumn("node", F.monotonically_increasing_id()))
    return songs, materialize(build_transition_edges(transitions, songs))


def build_transition_edges(transitions: DataFrame, songs: DataFrame) -> DataFrame:
    """Convert the output of `count_song_transitions` to weighted edges between the `node` ids in `songs`."""
    node_ids = songs.select(*SONG_KEY, "node")
    edges = skew_join(
        transitions.filter(all_not_null(*NEXT_SONG_KEY)),
        node_ids.toDF(*SONG_KEY, "source"),
        SONG_KEY,
    )
    edges = skew_join(edges, node_ids.toDF(*NEXT_SONG_KEY, "target"), NEXT_SONG_KEY)
    return edges.select("source", "target", F.col("count").alias("weight"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, summing the forward and reverse weights."""
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return (
        edges.select(both_directions, "weight")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_song_pagerank(listens: DataFrame) -> DataFrame:
    """Compute each song's weighted in-degree, weighted out-degree and PageRank `score` in the transition graph."""
    songs, edges = build_song_graph(listens)
    ranked = songs.join(pagerank(songs.select("node"), edges), "node")
    for endpoint, name in (("target", "in_steps"), ("source", "out_steps")):
        ranked = ranked.join(
            edges.groupBy(F.col(endpoint).alias("node")).agg(
                F.sum("weight").alias(name)
            ),
            "node",
            "left",
        )
    return ranked.fillna(0, ["in_steps", "out_steps"]).select(
        *SONG_KEY, "in_steps", "out_steps", "score"
    )
