"""Detect benchmark contamination in training documents with size-partitioned MinHash, in pure Spark SQL.

A 30-shingle item inside a 30,000-shingle document has a Jaccard similarity of 0.001, too low for a fixed-length
signature to detect. Following Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016), sets are therefore
partitioned by size, and each partition is tuned using its bounds. A document's signature is its k smallest shingle
hashes, where k is derived from its partition's upper bound. The number of hashes an item must share with a signature
is derived from the lower bound of the item's partition. Candidates are then verified against the shingle text.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.frames import (
    min_required_count,
    to_fraction,
    let,
    store,
    store_with_metrics,
    select_texts,
)

# Ratio of a size partition's upper bound to its lower bound.
_SIZE_PARTITION_RATIO = 1.25
# Per-entry overhead of a join's hash table, excluding the text itself.
_ENTRY_BYTES = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    false_negative_rate: float = 1e-4,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for documents containing at least `threshold` of an item's shingles.

    A shingle is `width` consecutive words. Words are lowercased runs of letters and digits, so punctuation and line
    breaks do not affect matching. A shorter text forms a single shingle that only matches the same words; a text that
    is null or has no words matches nothing. Containment values are exact. A pair exactly at the threshold is missed
    with probability at most `false_negative_rate`, and pairs above it far less often.

    Rows with the same `doc_id` are treated as one document, and the best-matching text is used for each `item_id`.
    Documents with a null id are dropped, other columns are ignored, and the result is empty if either input is. The
    benchmark is broadcast if its estimated size is at most `broadcast_bytes`; otherwise a sort-merge join is used.
    """
    min_containment = to_fraction(threshold)
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            _shingles(width, _join_words).alias("shingles"),
            _shingles(width, F.xxhash64).alias("hashes"),
        )
    )
    min_overlap = min_required_count(min_containment, F.size("shingles"))
    index_bytes = (
        F.octet_length(F.array_join("shingles", ""))
        + F.size("shingles").cast("long") * _ENTRY_BYTES
    )
    items, metrics = store_with_metrics(
        items.withColumn("needed", min_overlap), bytes=F.zeroifnull(F.sum(index_bytes))
    )
    items = items.filter(F.col("needed") > 0).withColumn(
        "lower_bound", _lower_bound(F.col("needed"))
    )
    with_join_hint = (
        F.broadcast
        if metrics["bytes"] <= broadcast_bytes
        else lambda df: df.hint("merge")
    )

    # Sample at a rate high enough that a signature is unlikely to miss every shingle of the shortest item.
    lower_bounds = [
        row.lower_bound for row in items.select("lower_bound").distinct().collect()
    ] or [1]
    rate = 1 - false_negative_rate ** (1 / min(lower_bounds))
    hits_by_bound = [
        _min_signature_hits(bound, rate, false_negative_rate) for bound in lower_bounds
    ]
    min_hits = F.map_from_arrays(F.lit(lower_bounds), F.lit(hits_by_bound))[
        F.col("lower_bound")
    ]

    texts = select_texts(documents)
    index = items.select(
        "item", min_hits.alias("least_hits"), F.explode("hashes").alias("hash")
    )
    # With a plain explode, Spark would infer a size filter and compute every signature twice.
    doc_hashes = compute_signatures(texts, width, rate).select(
        "doc_id", F.explode_outer("signature").alias("hash")
    )
    hits = (
        doc_hashes.join(with_join_hint(index), "hash")
        .groupBy("doc_id", "item", "least_hits")
        .count()
    )
    candidates = store(
        hits.filter(F.col("count") >= F.col("least_hits")).select("doc_id", "item")
    )

    candidate_docs = texts.join(candidates, "doc_id", "semi").select(
        "doc_id", _shingles(width, _join_words).alias("shingles")
    )
    doc_shingles = candidate_docs.select(
        "doc_id", F.explode_outer("shingles").alias("shingle")
    )
    matches = doc_shingles.join(
        with_join_hint(items.select("item", F.explode("shingles").alias("shingle"))),
        "shingle",
    )
    overlaps = matches.groupBy("doc_id", "item").agg(
        F.count_distinct("shingle").alias("shared")
    )
    item_sizes = items.select(
        "item", "item_id", "needed", F.size("shingles").alias("size")
    )
    verified = overlaps.join(candidates, ["doc_id", "item"], "semi").join(
        with_join_hint(item_sizes), "item"
    )
    verified = verified.filter(F.col("shared") >= F.col("needed"))
    return verified.groupBy("doc_id", "item_id").agg(
        F.max(F.col("shared") / F.col("size")).alias("containment")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Summarise `find_contamination` per row as `doc_id`, `contaminated`, `n_items` and max `containment` (or 0)."""
    matches = find_contamination(documents, benchmark, **options).groupBy("doc_id")
    matches = matches.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    flagged = (
        select_texts(documents)
        .join(matches, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def compute_signatures(texts: DataFrame, width: int, rate: float) -> DataFrame:
    """Return each `doc_id`, its size partition's `upper_bound` and a `signature` of about `rate` times that length."""
    hash_sets = texts.select(
        "doc_id", F.sort_array(_shingles(width, F.xxhash64)).alias("hashes")
    )
    partition = F.ceil(
        F.log(_SIZE_PARTITION_RATIO, F.greatest(F.size("hashes"), F.lit(1)))
    )
    upper_bound = F.ceil(F.pow(F.lit(_SIZE_PARTITION_RATIO), partition))
    signature = F.slice("hashes", 1, F.ceil(upper_bound * rate).cast("int"))
    return hash_sets.select(
        "doc_id", upper_bound.alias("upper_bound"), signature.alias("signature")
    )


def _lower_bound(size: Column) -> Column:
    return F.floor(
        F.pow(F.lit(_SIZE_PARTITION_RATIO), F.floor(F.log(_SIZE_PARTITION_RATIO, size)))
    ).cast("int")


def _min_signature_hits(shared: int, rate: float, false_negative_rate: float) -> int:
    """Return the hits to require: the `false_negative_rate` quantile of Binomial(`shared`, `rate`), at least 1."""
    if rate == 1:
        return shared
    cdf = 0.0
    for hits in range(shared):
        log_binomial_coeff = (
            math.lgamma(shared + 1)
            - math.lgamma(hits + 1)
            - math.lgamma(shared - hits + 1)
        )
        cdf += math.exp(
            log_binomial_coeff
            + hits * math.log(rate)
            + (shared - hits) * math.log1p(-rate)
        )
        if cdf > false_negative_rate:
            return max(hits, 1)
    return shared


def _shingles(width: int, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct shingles of `text`, applying `encode` to each shingle's array of words."""

    def build_shingles(words: Column) -> Column:
        count = F.greatest(F.size(words) - width + 1, F.least(F.size(words), F.lit(1)))
        return F.transform(
            F.slice(words, 1, count), lambda _, i: encode(F.slice(words, i + 1, width))
        )

    return F.array_distinct(
        let(
            F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0),
            build_shingles,
        )
    )


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")
