"""Anomaly detection for accounts with bot-like behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import SONG_KEY, is_member, all_not_null
from playlake.workspace import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on a feature's spread, on the log scale. Without it, when most accounts have the same value,
# any deviation from it would get an infinite z-score.
_MIN_SPREAD = 0.25


def score_accounts(
    listens: DataFrame, logins: DataFrame, review_threshold: float = 4.0
) -> DataFrame:
    """Return each member's behaviour features, `anomaly_score`, `main_reason` and `needs_review` flag.

    Each feature is log-transformed and converted to a robust z-score using the median and interquartile range
    of all members, so that bots cannot skew the baseline. The anomaly score is the L2 norm of the z-scores,
    clipped at zero because unusually low activity is not suspicious.
    """
    accounts = materialize(_build_behaviour_features(listens, logins))
    feature_cols = [
        name for name in accounts.columns if name not in ("user_id", "plays")
    ]
    quartiles = accounts.agg(
        *[
            F.percentile_approx(F.log1p(name), [0.25, 0.5, 0.75])
            for name in feature_cols
        ]
    ).first()

    def clipped_z_score(
        name: str, q1: float = 0, median: float = 0, q3: float = 0
    ) -> Column:
        return F.greatest(
            (F.log1p(name) - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD),
            F.lit(0.0),
        )

    z_scores = {
        name: clipped_z_score(name, *(values or []))
        for name, values in zip(feature_cols, quartiles)
    }
    score = F.sqrt(sum(value**2 for value in z_scores.values()))
    top_feature = F.greatest(
        *[
            F.struct(value.alias("by"), F.lit(name).alias("name"))
            for name, value in z_scores.items()
        ]
    )
    return accounts.withColumns(
        {
            "anomaly_score": score,
            "main_reason": F.when(score > 0, top_feature["name"]),
            "needs_review": score > review_threshold,
        }
    )


def _build_behaviour_features(listens: DataFrame, logins: DataFrame) -> DataFrame:
    """Return each member's play count and one column per feature. Retried events are deduplicated.

    City and failed-login counts are daily maximums, since lifetime totals would flag every long-term listener.
    """
    day = F.to_date("ts").alias("day")
    plays = listens.filter(is_member() & all_not_null("ts")).select(
        "user_id", "ts", "city", F.xxhash64(*SONG_KEY).alias("track")
    )
    activity_stats = (
        plays.distinct()
        .groupBy("user_id", day)
        .agg(
            F.count("*").alias("plays"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))"))).alias("hours"),
            F.count_distinct("city").alias("cities"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.avg("plays").alias("plays_per_day"),
            F.avg("hours").alias("hours_per_day"),
            F.max("cities").alias("cities"),
        )
    )
    song_counts = plays.groupBy("user_id").agg(F.count_distinct("track").alias("songs"))
    failed_logins = (
        logins.filter(is_member() & all_not_null("ts"))
        .groupBy("user_id", day)
        .agg(F.count_distinct(F.when(~F.col("success"), F.col("ts"))).alias("failures"))
        .groupBy("user_id")
        .agg(F.max("failures").alias("failed_logins"))
    )
    listen_features = activity_stats.join(song_counts, "user_id").withColumn(
        "plays_per_song", F.col("plays") / F.col("songs")
    )
    return (
        listen_features.drop("songs").join(failed_logins, "user_id", "full").fillna(0)
    )
