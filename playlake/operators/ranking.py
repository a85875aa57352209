"""Top-k lists and full rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.ordered import with_running_aggregates


def top(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, with a 1-based rank in `position`. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `position`.

    Spark also applies the limit before the shuffle, so even a very large group shuffles at most `k` rows per
    map task. This holds for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def rank_by_count(
    df: DataFrame, count_col: str, keys: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank all rows from 1 by descending `count_col`, without a single-partition sort.

    `keys` must uniquely identify a row. Ties are broken by a hash of the keys, which splits the long tail of
    equal counts into 256 slices.
    """
    hashed = df.withColumns({"_fewer": -F.col(count_col), "_tie": F.xxhash64(*keys)})
    slice_by = F.struct("_fewer", F.shiftright("_tie", 56).alias("_tie"))
    ranked = with_running_aggregates(
        hashed, [], ["_fewer", "_tie", *keys], slice_by, sums={rank_col: F.lit(1)}
    )
    return ranked.drop("_fewer", "_tie")
