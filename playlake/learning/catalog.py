"""Song catalogue models: clustering by audio features and imputing the provider's missing popularity ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SONG_KEY, finite_or_null, all_not_null
from playlake.functions.text import clean_artist_name
from playlake.learning.linear import fit_ridge_regression
from playlake.operators.joins import salted_join
from playlake.workspace import materialize, materialize_with_metrics

_AUDIO_FEATURES = ("tempo", "loudness", "duration", "key_confidence")

# Convergence threshold: the maximum fraction of songs that may be closer to another cluster's centroid.
_MAX_REASSIGNED_FRACTION = 0.02

# Inclusive valid range of each catalogue column. Values outside it are treated as missing.
_VALID_RANGES = {
    "tempo": (1, 400),
    "loudness": (-100, 20),
    "duration": (1, 3600),
    "key_confidence": (0, 1),
    "release_year": (1850, 2100),
}


def cluster_by_audio_features(
    songs: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means on standardised audio features and return each song's `cluster_no` and `distance` to its centroid."""
    valid_songs = songs.select(
        "song_id",
        *[finite_or_null(name, above=0).alias(name) for name in ("tempo", "duration")],
        *[finite_or_null(name).alias(name) for name in ("loudness", "key_confidence")],
    ).filter(all_not_null("song_id", *_AUDIO_FEATURES))
    points = _standardise_features(
        valid_songs.groupBy("song_id").agg(
            *[F.max(name).alias(name) for name in _AUDIO_FEATURES]
        )
    )
    centroids = sorted(
        map(
            list,
            points.select(*_AUDIO_FEATURES)
            .distinct()
            .limit(num_clusters + 1)
            .collect(),
        )
    )
    if not centroids:
        return points.select(
            "song_id", F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )
    if len(centroids) <= num_clusters:
        return _refine_clusters(points, centroids, len(centroids))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.02).fit(
        points.select(array_to_vector(F.array(*_AUDIO_FEATURES)).alias("features"))
    )
    return _refine_clusters(
        points, [centre.tolist() for centre in model.clusterCenters()], num_clusters
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Convert features to z-scores, or 0 if constant. Max-abs scaling first keeps the variance from overflowing."""
    features, max_abs = materialize_with_metrics(
        features, **{name: F.max(F.abs(name)) for name in _AUDIO_FEATURES}
    )
    scaled = features.withColumns(
        {name: F.col(name) / (max_abs[name] or 1.0) for name in _AUDIO_FEATURES}
    )
    stats = scaled.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in _AUDIO_FEATURES]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_AUDIO_FEATURES, stats)
    ]
    return scaled.withColumns(dict(zip(_AUDIO_FEATURES, z_scores)))


def _refine_clusters(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> DataFrame:
    """Run k-means iterations until no cluster is empty and almost no songs would be reassigned.

    Spark ML stops when centroid movement falls below its tolerance, which guarantees neither condition.
    """
    while True:
        assigned = points.withColumn(
            "cluster_no", _nearest_centroid(centroids)["cluster_no"]
        )
        means = [
            list(row[1:])
            for row in sorted(
                assigned.groupBy("cluster_no").avg(*_AUDIO_FEATURES).collect()
            )
        ]
        reassigned_fraction, farthest_point = (
            assigned.withColumn("nearest", _nearest_centroid(means))
            .agg(
                F.avg((F.col("nearest.cluster_no") != F.col("cluster_no")).cast("int")),
                F.max_by(F.array(*_AUDIO_FEATURES), "nearest.squared"),
            )
            .first()
        )
        if (
            len(means) == num_clusters
            and reassigned_fraction <= _MAX_REASSIGNED_FRACTION
        ):
            distance = F.sqrt(
                F.array(*map(_squared_distance, means))[F.col("cluster_no")]
            )
            return assigned.select("song_id", "cluster_no", distance.alias("distance"))
        centroids = [*means, farthest_point][:num_clusters]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    candidates = [
        F.struct(
            _squared_distance(centre).alias("squared"),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centre in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _squared_distance(centre: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_AUDIO_FEATURES, centre)
        )
    )


def estimate_hotness(songs: DataFrame, listens: DataFrame) -> DataFrame:
    """Return each song's known popularity (0 to 1) and a ridge regression estimate from play counts and song features.

    A 3/16 split of the songs, selected by the hash of `song_id`, is marked `held_out` for model evaluation.
    """
    play_counts = (
        listens.filter(all_not_null(*SONG_KEY))
        .groupBy(
            clean_artist_name("artist").alias("name"), F.col("song").alias("title")
        )
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    catalog = songs.filter(all_not_null("song_id")).withColumn(
        "name", clean_artist_name("artist_name")
    )

    def max_in_range(name: str, low: float, high: float) -> Column:
        return F.max(F.when(F.col(name).between(low, high), F.col(name)))

    song_features = materialize(
        salted_join(catalog, play_counts, ["name", "title"], "left")
        .groupBy("song_id")
        .agg(
            max_in_range("song_hotness", 0, 1).alias("known_hotness"),
            (F.md5("song_id") < "3").alias("held_out"),
            *[F.zeroifnull(F.max(name)).alias(name) for name in ("plays", "listeners")],
            *[
                max_in_range(name, *bounds).alias(name)
                for name, bounds in _VALID_RANGES.items()
            ],
        )
    )
    feature_cols = [
        F.log1p("plays"),
        F.log1p("listeners"),
        *[F.zeroifnull(name) for name in _VALID_RANGES],
        *[F.isnull(name).cast("int") for name in _VALID_RANGES],
    ]
    training_set = song_features.filter(
        all_not_null("known_hotness") & ~F.col("held_out")
    )
    prediction = fit_ridge_regression(
        training_set, feature_cols, F.col("known_hotness"), default=0.5
    )
    clipped_prediction = F.least(F.greatest(prediction, F.lit(0.0)), F.lit(1.0))
    return song_features.select(
        "song_id",
        "known_hotness",
        "held_out",
        clipped_prediction.alias("estimated_hotness"),
    )
