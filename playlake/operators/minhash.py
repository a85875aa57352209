"""Set similarity join: generate candidate pairs with MinHash LSH, then verify them with exact counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join, tiled_self_join
from playlake.workspace import materialize

_HASHES_PER_BAND = 5

# Signatures are computed in chunks of about this many items, so that a very large set does not cause a straggler task.
_CHUNK_SIZE = 1024


def find_similar_sets(
    df: DataFrame,
    id_col: str,
    item_cols: Sequence[str],
    threshold: float,
    min_size: int = 1,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return set pairs `first` < `second` with Jaccard `similarity` >= `threshold`, and their `shared` item count.

    `df` has distinct rows of `id_col` and `item_cols`. The reported values are exact, with no false positives.
    The false negative rate is `miss_rate` for pairs at the threshold, and much lower for more similar pairs.
    """
    df = materialize(df)
    sizes = materialize(
        df.groupBy(id_col)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )

    band_miss_rate = 1 - threshold**_HASHES_PER_BAND
    num_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
    buckets = materialize(
        _build_lsh_buckets(skew_join(df, sizes, [id_col]), id_col, item_cols, num_bands)
    )

    smaller = F.least("first.size", "second.size")
    larger = F.greatest("first.size", "second.size")
    candidates = (
        tiled_self_join(materialize(_deduplicate_buckets(buckets)), ["bucket"], "set")
        .filter(smaller / larger >= threshold)
        .select(
            *[F.col(side)[id_col].alias(side) for side in ("first", "second")],
            (smaller + larger).alias("sizes")
        )
        .distinct()
    )

    first_items = skew_join(
        df.withColumnRenamed(id_col, "first"), candidates, ["first"]
    )
    shared_items = skew_join(
        first_items,
        df.withColumnRenamed(id_col, "second"),
        ["second", *item_cols],
        "left_semi",
    )
    shared_count = F.count("*")
    return (
        shared_items.groupBy("first", "second", "sizes")
        .agg(
            shared_count.alias("shared"),
            (shared_count / (F.col("sizes") - shared_count)).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
        .drop("sizes")
    )


def _build_lsh_buckets(
    df: DataFrame, id_col: str, item_cols: Sequence[str], num_bands: int
) -> DataFrame:
    min_hashes = [
        F.min(F.xxhash64("item_hash", "band", F.lit(i)))
        for i in range(_HASHES_PER_BAND)
    ]
    return (
        df.select(id_col, "size", F.xxhash64(*item_cols).alias("item_hash"))
        .repartition(id_col, F.pmod("item_hash", F.ceil(F.col("size") / _CHUNK_SIZE)))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy(id_col, "size", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .select("bucket", F.struct(id_col, "size").alias("set"))
    )


def _deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and deduplicate the rest by membership, so identical sets aren't paired in every band."""
    stats = buckets.groupBy("bucket").agg(
        F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set")).alias("roster")
    )
    unique_buckets = (
        stats.filter(F.col("sets") > 1)
        .groupBy("sets", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return skew_join(buckets, unique_buckets, ["bucket"], "left_semi")
