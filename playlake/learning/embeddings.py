"""Song embeddings using Fast Random Projection (FastRP; Chen et al., 2019).

Each song is initialized with a random +/-1 vector, which is iteratively replaced by the normalized weighted mean
of its neighbours' vectors. Songs with similar neighbourhoods get similar embeddings. The vectors stay distributed
in a DataFrame, whereas Spark's Word2Vec holds the whole vocabulary in each process.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.discovery.flow import build_song_graph, to_undirected
from playlake.functions.events import SONG_KEY
from playlake.functions.time import timestamp_literal
from playlake.operators.joins import skew_join
from playlake.workspace import materialize


def embed_songs(
    listens: DataFrame,
    cutoff: datetime,
    dimensions: int = 32,
    min_plays: int = 5,
    hops: int = 3,
) -> DataFrame:
    """Compute an L2-normalized `embedding` for each song with at least `min_plays` plays before `cutoff`.

    Songs below the threshold contribute as neighbours but are excluded from the output.
    """
    songs, transitions = build_song_graph(
        listens.filter(F.col("ts") < timestamp_literal(cutoff))
    )
    self_loops = songs.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(1).alias("weight"),
    )
    edges = materialize(to_undirected(transitions).unionByName(self_loops))

    random_signs = F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)),
        lambda dim: F.when(F.xxhash64(*SONG_KEY, dim) < 0, -1.0).otherwise(1.0),
    )
    vectors = songs.select(
        "node", random_signs.alias("vector"), F.col("plays").alias("degree")
    )
    for _ in range(hops):
        # Down-weight high-degree songs: they co-occur with most songs and carry little signal about any one of them.
        scaled_weight = F.col("weight") / F.sqrt("degree")
        weighted_sum = F.array(
            *[F.sum(scaled_weight * F.col("vector")[dim]) for dim in range(dimensions)]
        )
        vectors = materialize(
            skew_join(edges, vectors.withColumnRenamed("node", "target"), ["target"])
            .groupBy(F.col("source").alias("node"))
            .agg(weighted_sum.alias("vector"), F.sum("weight").alias("degree"))
            .withColumn("vector", _l2_normalize(F.col("vector")))
        )

    # Fall back to the initial random vector if the neighbour vectors sum to exactly zero.
    embedding = F.coalesce("vector", _l2_normalize(random_signs)).alias("embedding")
    return (
        songs.filter(F.col("plays") >= min_plays)
        .join(vectors, "node")
        .select(*SONG_KEY, "plays", embedding)
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm, returning null for a zero vector."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.when(
            squared_norm > 0, F.transform(vector, lambda x: x / F.sqrt(squared_norm))
        ),
    )
