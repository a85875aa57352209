"""Frequent itemset mining and item similarity, with exact counts for baskets of any size.

Only small baskets, of at most `small_size` items, are collected into one row and exploded into pairs. Oversized
baskets go through a prefix filter: a pair that shares m baskets shares one that is not among the m - 1 largest
of either item. Each item's m - 1 largest baskets are therefore deferred: candidate pairs are generated without
them, and the deferred baskets are only probed for those candidates. A very large basket thus costs one lookup
per candidate instead of work quadratic in its size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join, tiled_self_join, union_all
from playlake.operators.ranking import top_k_per_group
from playlake.workspace import materialize, materialize_with_metrics

SMALL_BASKET_SIZE = 64
LARGE_BASKET_SIZE = 1024


def find_frequent_pairs(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
    small_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the pairs `first` < `second` that share at least `min_support` baskets, with the count in `baskets`.

    `basket_items` has distinct rows of `basket_cols` and `item`. It is read several times, so materialize it first.
    """
    return _filter_by_support(
        _generate_pair_occurrences(
            basket_items, [], basket_cols, min_support, small_size
        ),
        [],
        min_support,
    )


def find_similar_items(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
    k: int,
    small_size: int = SMALL_BASKET_SIZE,
    large_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return the top `k` frequent pairs for each `item` by Jaccard `similarity`, as `partner` and `position`.

    Frequent pairs are defined as in `find_frequent_pairs`. Ties are broken by ascending partner. A few baskets
    above `large_size` can make nearly all pairs frequent, but among items in the same large baskets, the least
    frequent are the most similar to any item. Pairs that share only large baskets are therefore counted only if
    they include one of the k + 1 least frequent items (the leaders). No other such pair can rank in the top `k`.
    """
    item_counts = basket_items.groupBy("item").count()

    def select_leaders(large_basket_items: DataFrame) -> DataFrame:
        hashes = large_basket_items.groupBy("item").agg(
            F.bit_xor(F.xxhash64(*basket_cols)).alias("giants")
        )
        return top_k_per_group(
            hashes.join(item_counts, "item"), ["giants"], ["count", "item"], k + 1
        ).select("item")

    occurrences = _generate_pair_occurrences(
        basket_items,
        [],
        basket_cols,
        min_support,
        small_size,
        large_size,
        select_leaders,
    )
    both_directions = F.stack(F.lit(2), "first", "second", "second", "first").alias(
        "item", "partner"
    )
    pairs = _filter_by_support(occurrences, [], min_support).select(
        both_directions, "baskets"
    )
    for side in ("partner", "item"):
        pairs = skew_join(pairs, item_counts.toDF(side, f"{side}_baskets"), [side])

    union_size = F.col("item_baskets") + F.col("partner_baskets") - F.col("baskets")
    scored = pairs.withColumn("similarity", F.col("baskets") / union_size)
    top_pairs = top_k_per_group(scored, ["item"], [F.desc("similarity"), "partner"], k)
    return top_pairs.select("item", "position", "partner", "baskets", "similarity")


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
    max_size: int,
    small_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return itemsets of 2 to `max_size` sorted `items` whose support count, `baskets`, is at least `min_support`.

    Itemsets grow level by level, as in Eclat: the frequent itemsets with a given prefix are the frequent pairs
    among that prefix's frequent extensions. Spark's FP-growth needs each basket in one row and has no limit on
    itemset size, so ten sessions that share thirty artists would produce a billion itemsets.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    basket_items = skew_join(basket_items, frequent_items, ["item"], "left_semi")
    prefix, levels = [], []
    for size in range(2, max_size + 1):
        occurrences = _generate_pair_occurrences(
            materialize(basket_items), prefix, basket_cols, min_support, small_size
        )
        itemsets = materialize(_filter_by_support(occurrences, prefix, min_support))
        item_cols = [*prefix, "first", "second"]
        levels.append(itemsets.select(F.array(*item_cols).alias("items"), "baskets"))

        prefix = [*prefix, f"item_{size - 1}"]
        extensions = skew_join(occurrences, itemsets, item_cols, "left_semi")
        basket_items = extensions.withColumnsRenamed(
            {"first": prefix[-1], "second": "item"}
        )
    return union_all(levels)


def _filter_by_support(
    occurrences: DataFrame, prefix: Sequence[str], min_support: int
) -> DataFrame:
    counts = occurrences.groupBy(*prefix, "first", "second").agg(
        F.count("*").alias("baskets")
    )
    return counts.filter(F.col("baskets") >= min_support)


def _generate_pair_occurrences(
    basket_items: DataFrame,
    prefix: Sequence[str],
    basket_cols: Sequence[str],
    min_support: int,
    small_size: int,
    large_size: float = math.inf,
    select_leaders: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per basket and item pair, complete for every pair that reaches `min_support` under its prefix.

    A pair that shares only baskets above `large_size` is omitted unless `select_leaders` returns one of its items.
    """
    keys = [*prefix, *basket_cols]
    sizes = basket_items.groupBy(*keys).agg(F.count("*").alias("size"))
    oversized_keys, metrics = materialize_with_metrics(
        sizes.filter(F.col("size") > small_size), longest=F.max("size")
    )
    if not metrics["longest"]:
        return _expand_small_baskets(basket_items, keys)

    oversized = skew_join(basket_items, oversized_keys, keys)
    largest = top_k_per_group(
        oversized, [*prefix, "item"], [F.desc("size"), *basket_cols], min_support - 1
    )
    oversized = materialize(
        skew_join(oversized, largest.drop("size"), basket_items.columns, "left")
    )
    in_largest = F.col("position").isNotNull()
    is_large = F.col("size") > large_size
    deferred = oversized.filter(in_largest | is_large).select(*basket_items.columns)
    probes = oversized.filter(~in_largest & ~is_large).select(*basket_items.columns)

    small_basket_items = skew_join(basket_items, oversized_keys, keys, "left_anti")
    pairs = _expand_small_baskets(small_basket_items, keys).unionByName(
        tiled_self_join(probes, keys, "item")
    )
    raw_candidates = pairs
    if metrics["longest"] > large_size:
        leader_pairs = _pair_with_leaders(
            oversized.filter(~in_largest & is_large),
            select_leaders(oversized.filter(is_large)),
            keys,
        )
        raw_candidates = pairs.unionByName(leader_pairs)
    candidates = materialize(
        raw_candidates.select(*prefix, "first", "second").distinct()
    )

    def find_deferred(side: str, other_side: str, other_items: DataFrame) -> DataFrame:
        matches = skew_join(
            candidates, deferred.withColumnRenamed("item", side), [*prefix, side]
        )
        return skew_join(
            matches,
            other_items.withColumnRenamed("item", other_side),
            [*keys, other_side],
            "left_semi",
        )

    return union_all(
        [
            pairs,
            find_deferred("first", "second", probes.unionByName(deferred)),
            find_deferred("second", "first", probes),
        ]
    )


def _expand_small_baskets(basket_items: DataFrame, keys: Sequence[str]) -> DataFrame:
    baskets = basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return baskets.select("*", F.posexplode("items").alias("index", "first")).select(
        *keys, "first", F.explode(later_items).alias("second")
    )


def _pair_with_leaders(
    basket_items: DataFrame, leaders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    leader_items = skew_join(basket_items, leaders, ["item"], "left_semi").select(
        *keys, F.col("item").alias("leader")
    )
    pairs = skew_join(
        basket_items.repartition("item"), leader_items, keys, hot=F.lit(True)
    )
    pair_cols = [
        F.least("item", "leader").alias("first"),
        F.greatest("item", "leader").alias("second"),
    ]
    return pairs.filter(F.col("item") != F.col("leader")).select(*keys, *pair_cols)
