"""Joins and unions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.workspace import materialize


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
    hot: Column | None = None,
) -> DataFrame:
    """Equi-join `df` to `lookup` so that Spark can split a hot key in `df` across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A lookup that was just aggregated by the join key does not, because it is already partitioned, so the hot
    key would stay in one task. Also joining on a hash of the keys forces a shuffle of the lookup.
    Spark still broadcasts a lookup whose runtime size is under the broadcast threshold.

    Spark detects skew by compressed partition size, so it misses large numbers of identical rows. If `df` may
    contain these, pass `hot` from `hot_keys`: those keys are salted by input partition, so they stay distributed.

    `how` is an inner, left, semi or anti join, and `where` is an additional join condition. The join keys must
    have the same name and type on both sides, and no other column name may appear on both.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    mismatched_keys = [key for key in keys if df_types[key] != lookup_types[key]]
    if mismatched_keys:
        raise TypeError(f"Join keys differ in type: {', '.join(mismatched_keys)}")

    if hot is not None:
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Salt by partition ID because, unlike a random number, it is deterministic across task retries.
        salted = df.withColumn(
            "_salt", F.when(hot, F.spark_partition_id() % num_salts).otherwise(0)
        )
        exploded = lookup.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.when(hot, num_salts - 1).otherwise(0))),
        )
        return skew_join(
            salted,
            exploded,
            [*keys, "_salt"],
            how,
            where=where,
            nulls_match=nulls_match,
        ).drop("_salt")

    aliases = {key: f"_lookup_{key}" for key in keys}
    equal = F.equal_null if nulls_match else operator.eq
    conditions = [F.hash(*keys) == F.hash(*aliases.values())]
    conditions += [equal(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    events: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `skew_join` to stored events that may contain duplicates.

    Scans `events` for hot keys unless the lookup is small enough to broadcast.
    """
    hot = None if fits_broadcast(lookup) else hot_keys(events, {"join": keys})["join"]
    return skew_join(events, lookup, keys, how, hot=hot)


def hot_keys(
    df: DataFrame, key_sets: dict[str, Sequence[str]], min_fraction: float = 0.01
) -> dict[str, Column]:
    """Return a predicate for each named key set that matches every key with at least `min_fraction` of the rows.

    One scan covers all key sets. Each predicate lists at most 1 / `min_fraction` hashes and may have false positives.
    """
    if not key_sets:
        return {}
    hashes = {name: F.hash(*keys) for name, keys in key_sets.items()}
    frequent = (
        df.select(*hashes.values())
        .toDF(*hashes)
        .freqItems(list(hashes), min_fraction)
        .first()
    )
    return {
        name: key_hash.isin(hot_hashes)
        for (name, key_hash), hot_hashes in zip(hashes.items(), frequent)
    }


def filter_to_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], max_keys: int
) -> DataFrame:
    """Filter `lookup` to the `max_keys` most frequent keys in `df`, excluding ties that straddle the cutoff.

    Keys are counted by hash to avoid shuffling strings from `df`. Keys whose hashes collide count as one.
    """
    key_hash = F.hash(*keys).alias("_hash")
    key_counts = materialize(df.groupBy(key_hash).agg(F.count("*").alias("uses")))
    # Safe to collect: a histogram of counts that sum to n has fewer than sqrt(2n) bins.
    histogram = sorted(key_counts.groupBy("uses").count().collect(), reverse=True)
    cumulative_keys = accumulate(row["count"] for row in histogram)
    cutoff = next(
        (
            row["uses"]
            for row, total in zip(histogram, cumulative_keys)
            if total > max_keys
        ),
        0,
    )
    frequent = key_counts.filter(F.col("uses") > cutoff)
    return (
        lookup.select("*", key_hash).join(frequent, "_hash", "left_semi").drop("_hash")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the session's broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_threshold(df.sparkSession)
    )


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], item_col: str, tile_size: int = 256
) -> DataFrame:
    """Self-join a prefiltered `df` on `keys`, returning all pairs `first` < `second` of `item_col` values.

    Each key's rows are split into tiles of about `tile_size` rows. Joining on both key and tile distributes
    a hot key across many tasks.
    """
    key_counts = df.groupBy(*keys).count().filter(F.col("count") > 1)
    num_tiles = F.ceil(F.col("count") / tile_size)
    sized = skew_join(df.select(*keys, item_col), key_counts, keys)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = sized.select(*keys, all_tiles.alias("_tile"), F.col(item_col).alias("first"))
    right = sized.select(
        *keys,
        F.pmod(F.xxhash64(item_col), num_tiles).alias("_tile"),
        F.col(item_col).alias("second"),
    )
    pairs = left.join(right.hint("merge"), [*keys, "_tile"])
    return pairs.filter(F.col("first") < F.col("second")).drop("_tile")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column that holds the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
