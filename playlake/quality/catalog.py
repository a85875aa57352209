"""Audits of the song catalog: missing songs and duplicate artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SONG_KEY, all_not_null
from playlake.functions.text import clean_artist_name, normalize_text
from playlake.operators.components import connected_components
from playlake.operators.edit_distance import join_within_distance
from playlake.operators.joins import skew_join
from playlake.session import run_concurrently
from playlake.workspace import materialize


def suggest_songs(
    listens: DataFrame, songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return played songs missing from the catalog, each with the closest fuzzy match by the same artist, if any.

    Names and titles are normalized first, and titles must be within `max_distance` edits. The lowest `song_id`
    breaks ties.
    """
    catalog = songs.select(
        clean_artist_name("artist_name").alias("name"),
        F.col("title").alias("song"),
        "song_id",
    )
    play_counts = (
        listens.filter(all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("plays"))
    )
    join_keys = ["name", "song"]
    unmatched_songs = skew_join(
        play_counts.withColumn("name", clean_artist_name("artist")),
        catalog.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    ).withColumns(
        {"name": normalize_text("name"), "played_title": normalize_text("song")}
    )
    catalog_titles = (
        catalog.filter(all_not_null(*join_keys, "song_id"))
        .select(
            normalize_text("name").alias("name"),
            normalize_text("song").alias("title"),
            "song_id",
        )
        .groupBy("name", "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    unmatched_songs, catalog_titles = run_concurrently(
        listens.sparkSession, materialize, [unmatched_songs, catalog_titles]
    )

    best_match = F.min(F.struct("distance", "song_id"))
    suggestions = (
        join_within_distance(
            unmatched_songs,
            catalog_titles,
            ["name"],
            "played_title",
            "title",
            max_distance,
        )
        .groupBy(*SONG_KEY)
        .agg(
            best_match["song_id"].alias("suggested_song_id"),
            best_match["distance"].alias("distance"),
        )
    )
    return unmatched_songs.select(*play_counts.columns).join(
        suggestions, list(SONG_KEY), "left"
    )


def cluster_artist_ids(songs: DataFrame) -> DataFrame:
    """Cluster artist ids connected by shared names, returning each id with its cluster and the cluster's size."""
    name = clean_artist_name("artist_name")
    aliases = songs.filter(all_not_null("artist_id")).select(
        "artist_id", F.when(name != "", name).alias("name")
    )
    aliases = materialize(aliases.distinct())

    # Linking each id to the max id with the same name gives the same connected components as linking all pairs.
    max_id_by_name = (
        aliases.filter(all_not_null("name"))
        .groupBy("name")
        .agg(F.max("artist_id").alias("anchor"))
    )
    edges = skew_join(aliases, max_id_by_name, ["name"], "left").select(
        "artist_id", "anchor"
    )
    labels = connected_components(edges).toDF("artist_id", "label")

    artists = (
        edges.groupBy("artist_id")
        .agg(F.count_if(F.col("artist_id") == F.col("anchor")).alias("anchored_names"))
        .join(labels, "artist_id", "left")
        .withColumn("cluster_id", F.coalesce("label", "artist_id"))
    )
    cluster_sizes = artists.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_ids"),
        F.sum("anchored_names").alias("cluster_names"),
    )
    return skew_join(
        artists.select("artist_id", "cluster_id"), cluster_sizes, ["cluster_id"]
    )
