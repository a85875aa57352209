"""Exact Jaccard join on word n-grams, computed as a blocked product of the document-n-gram matrix and its transpose.

Each entry of the product is the overlap between two documents. To reach threshold t, a document with n n-grams needs
an overlap of at least t * n. This bound prunes almost all of the product before it is computed:

1. Drop rows with too many n-grams that occur in no other row. The leading columns are enough to detect this.
2. Apply a prefix filter: two rows can only match if they share one of their (1 - t) * n + 1 rarest n-grams.
3. Assign each row a primary block, using a prefix n-gram as the blocking key. Multiply each block, in tiles of
   bounded size, by itself and by its secondary rows: rows of smaller blocks that share a prefix n-gram with it.
4. Multiply a large block by one of its slices first. Rows that this connects need not be compared with each other,
   so a cluster of near-duplicates takes time linear in its size.

Identical sets are deduplicated into one matrix row. Each tile emits a spanning forest instead of all matching pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    pack_lists,
    mix_hashes,
    split_words,
    unpack_lists,
)
from playlake.llm.frames import (
    min_required_count,
    to_fraction,
    map_batches,
    map_groups,
    store,
    store_with_metrics,
    select_texts,
)
from playlake.llm.sparse import count_overlaps, label_components
from playlake.operators.components import connected_components
from playlake.operators.joins import salted_join, skew_join, union_all

_SETS_SCHEMA = "doc_id long, digest binary, size long, ngrams array<long>"
_LINKS_SCHEMA = "row long, doc_id long, root long, links long"
_PROBE_SCHEMA = "row long, doc_id long, root long, block long, size long, shared int, resides boolean"
_TILE = ["block", "left", "right"]
_TILE_ROWS = 1024


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tile_size: int = 400_000,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents whose word n-gram sets are linked by a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words forms a single
    n-gram; a text that is null or has no words matches nothing. N-grams are compared by their 64-bit hashes.

    Returns `doc_id`, `n_shingles` (the set size) and `component_id` (the smallest id in the connected component) for
    each row. `count_links` adds `n_links`, the number of other rows it matches, at the cost of multiplying every tile.

    Repeated rows count as duplicates; different texts with the same id can merge their components. Rows with a null
    id are dropped, other columns are ignored, and empty input gives no rows. A slice holds about `tile_size` n-grams.
    """
    min_similarity = to_fraction(threshold)
    texts = select_texts(documents)
    # Scan enough columns that a mostly unique row clearly exceeds its allowed 1 - t fraction of unmatched n-grams.
    column_fraction = min(1.6 * float(1 - min_similarity), 1.0)
    ngram_sets = store(
        map_batches(
            texts,
            partial(_build_ngram_sets, width=width, columns=column_fraction),
            _SETS_SCHEMA,
        )
    )

    distinct_sets = _prune_by_min_overlap(ngram_sets, min_similarity).groupBy("digest")
    distinct_sets = store(
        distinct_sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    matrix = map_batches(
        texts.join(distinct_sets, "doc_id", "semi"),
        partial(_build_ngram_sets, width=width),
        _SETS_SCHEMA,
    )
    matrix = matrix.join(distinct_sets, ["digest", "doc_id"]).dropDuplicates(
        ["digest", "doc_id"]
    )
    matrix = store(matrix.withColumn("row", F.monotonically_increasing_id()))

    rows = store(_assign_blocks(matrix, min_similarity))
    multiply = _multiply_all if count_links else _multiply_until_connected
    edges = multiply(
        _build_block_memberships(rows, min_similarity), rows, min_similarity, tile_size
    )

    # Components are labelled by their largest node, so reverse the id order with a bitwise NOT to get the smallest.
    components = connected_components(
        edges.select(F.bitwise_not("doc_id"), F.bitwise_not("root")).toDF("a", "b")
    )
    components = components.select(
        F.bitwise_not("node").alias("doc_id"), F.bitwise_not("component").alias("root")
    )
    assignments = matrix.join(components, "doc_id", "left")
    assignments = assignments.select(
        "digest", "row", "copies", F.coalesce("root", "doc_id").alias("root")
    )
    output_columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    ]
    if count_links:
        assignments = assignments.join(
            edges.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
        output_columns.append(
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links")
        )
    return salted_join(
        ngram_sets.drop("ngrams"), assignments, ["digest"], "left"
    ).select(*output_columns)


def _build_ngram_sets(batch: pa.RecordBatch, width: int, columns: float = 1.0) -> dict:
    """Return each set's size and digest, and its n-grams in the leading `columns` fraction of the hash space."""
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    words = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad short texts to the length of one n-gram.
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
    )
    offsets = lengths_to_offsets(lengths + padding)
    ngrams = mix_hashes(hashes)
    for position in range(1, width):
        ngrams = mix_hashes(ngrams[:-1] + hashes[position:])

    max_hash = np.uint64(min(int(columns * 2**64), 2**64 - 1))
    digests, sizes, selected = [], [], []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_ngrams = np.sort(ngrams[start : max(end - width + 1, start)])
        distinct = sorted_ngrams[run_start_mask(sorted_ngrams)]
        digests.append(xxhash.xxh3_128_digest(distinct))
        sizes.append(len(distinct))
        selected.append(distinct[: distinct.searchsorted(max_hash, side="right")])
    selected = pack_lists(
        np.concatenate(selected).view(np.int64),
        lengths_to_offsets([len(ngrams) for ngrams in selected]),
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": digests,
        "size": sizes,
        "ngrams": selected,
    }


def _prune_by_min_overlap(ngram_sets: DataFrame, share: Fraction) -> DataFrame:
    """Keep documents that can still reach the minimum overlap after discounting n-grams unique to them."""
    postings = ngram_sets.select("doc_id", F.explode("ngrams").alias("ngram"))
    frequencies = postings.groupBy("ngram").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("doc_id")
    )
    misses = (
        frequencies.filter(F.col("rows") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("missed"))
    )
    non_empty = ngram_sets.filter(F.col("size") > 0).select("doc_id", "digest", "size")
    # Rows with the same id share a combined limit on unmatched n-grams, which errs on the side of keeping them.
    limits = non_empty.groupBy("doc_id").agg(
        (F.sum("size") - min_required_count(share, F.min("size"))).alias("allowed")
    )
    return non_empty.join(
        misses.join(limits, "doc_id").filter(F.col("missed") > F.col("allowed")),
        "doc_id",
        "anti",
    )


def _assign_blocks(matrix: DataFrame, share: Fraction) -> DataFrame:
    """Return rows that share enough n-grams, with only those n-grams (rarest first), a `prefix` length and a `block`.

    Frequencies are bucketed by powers of two, with ties broken by hash. The blocking key is the first n-gram in the
    prefix's highest frequency bucket; near-duplicates and texts made of the same boilerplate usually share it.
    """
    postings = matrix.select("row", F.explode("ngrams").alias("ngram"))
    tiers = (
        postings.groupBy("ngram")
        .agg(F.floor(F.log2(F.count("*"))).alias("tier"))
        .filter(F.col("tier") > 0)
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("tier", "ngram"))).alias(
        "shared"
    )
    rows = skew_join(postings, tiers, ["ngram"]).groupBy("row").agg(sorted_ngrams)
    rows = rows.join(matrix.select("row", "doc_id", "size", "copies"), "row")

    prefix_length = (
        F.size("shared") - min_required_count(share, F.col("size")) + 1
    ).cast("int")
    rows = rows.withColumns(
        {"prefix": prefix_length, "ngrams": F.col("shared.ngram")}
    ).filter(F.col("prefix") > 0)
    block_key_position = F.array_position(
        "shared.tier", F.element_at("shared.tier", F.col("prefix"))
    ).cast("int")
    return rows.withColumn("block", F.element_at("ngrams", block_key_position)).drop(
        "shared"
    )


def _find_candidate_blocks(rows: DataFrame, share: Fraction) -> DataFrame:
    """Pair each `row` with every larger `block` that shares one of its prefix n-grams and passes the size filter."""
    block_sizes = rows.groupBy("block").agg(F.count("*").alias("population"))
    prefixes = rows.select(
        "row", "block", "size", F.slice("ngrams", 1, F.col("prefix")).alias("ngrams")
    )
    postings = (
        skew_join(prefixes, block_sizes, ["block"])
        .withColumn("ngram", F.explode("ngrams"))
        .drop("ngrams")
    )
    block_index = postings.groupBy(
        "ngram",
        F.col("block").alias("host"),
        F.col("population").alias("host_population"),
    )
    block_index = block_index.agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )

    is_larger = F.array("host_population", "host") > F.array("population", "block")
    size_filter = (F.col("largest") >= min_required_count(share, F.col("size"))) & (
        F.col("size") >= min_required_count(share, F.col("smallest"))
    )
    candidates = skew_join(
        postings, block_index, ["ngram"], where=is_larger & size_filter
    )
    return candidates.select("row", F.col("host").alias("block")).distinct()


def _build_block_memberships(rows: DataFrame, share: Fraction) -> DataFrame:
    """Return (`row`, `block`) pairs with the row's `size` and `shared` n-gram count; `resides` marks primary blocks."""
    primary_members = rows.select("row", "block", F.lit(True).alias("resides"))
    members = primary_members.unionByName(
        _find_candidate_blocks(rows, share).withColumn("resides", F.lit(False))
    )
    return store(
        members.join(
            rows.select("row", "size", F.size("ngrams").alias("shared")), "row"
        )
    )


def _multiply_all(
    members: DataFrame, rows: DataFrame, share: Fraction, tile_size: int
) -> DataFrame:
    tiles = _tiles(members, rows, share, tile_size, first_slice_only=False)
    return store(
        map_groups(tiles, _TILE, partial(_multiply_tile, share=share), _LINKS_SCHEMA)
    )


def _multiply_until_connected(
    members: DataFrame, rows: DataFrame, share: Fraction, tile_size: int
) -> DataFrame:
    """Return (`doc_id`, `root`) edges with the same connected components as the full similarity graph.

    Rows still disconnected after probing the first slice are primary in a second pass, and the rest are secondary.
    """
    tiles = _tiles(members, rows, share, tile_size, first_slice_only=True)
    probed = map_groups(tiles, _TILE, partial(_probe_tile, share=share), _PROBE_SCHEMA)
    probed, metrics = store_with_metrics(probed, apart=F.count_if("resides"))
    forests = [probed]
    if metrics["apart"]:
        forests.append(
            _multiply_all(
                probed.select(members.columns).dropna(), rows, share, tile_size
            )
        )
    return union_all(forest.select("doc_id", "root") for forest in forests)


def _tiles(
    members: DataFrame,
    rows: DataFrame,
    share: Fraction,
    tile_size: int,
    first_slice_only: bool,
) -> DataFrame:
    """Replicate each row, tagged with its `slice`, to every tile (`block`, `left`, `right`) that needs it.

    A block's primary rows are hash-partitioned into `own` slices, and its secondary rows into additional ones. A tile
    pairs a primary slice with itself or with a later slice.
    """

    def count_slices(condition: Column) -> Column:
        weight = F.least(
            F.greatest(F.col("size") / tile_size, F.lit(1 / _TILE_ROWS)), F.lit(1.0)
        )
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)))

    is_primary = F.col("resides")
    n_primary = F.col("own")
    n_secondary = F.col("visiting")
    slice_id = F.col("slice")
    blocks = members.groupBy("block").agg(
        count_slices(is_primary), count_slices(~is_primary), F.count("*"), F.min("size")
    )
    blocks = blocks.toDF("block", "own", "visiting", "members", "smallest").filter(
        (F.col("members") > 1) & (n_primary > 0)
    )
    can_match = F.col("shared") >= min_required_count(
        share / (1 + share), F.col("size") + F.col("smallest")
    )
    assigned_slice = F.when(is_primary, F.pmod(F.xxhash64("row"), n_primary)).otherwise(
        n_primary + F.pmod(F.xxhash64("row"), n_secondary)
    )
    members = skew_join(members, blocks, ["block"], where=can_match).withColumn(
        "slice", assigned_slice
    )

    n_tiles = F.when(is_primary, n_primary + n_secondary).otherwise(n_primary)
    if first_slice_only:
        n_tiles = F.when(slice_id == 0, n_tiles).otherwise(1)
    assignments = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        "row",
        "block",
        n_primary,
        slice_id,
        F.least(slice_id, "partner").alias("left"),
        F.greatest(slice_id, "partner").alias("right"),
    )
    return assignments.join(
        rows.select("row", "doc_id", "size", "copies", "ngrams"), "row"
    )


def _multiply_tile(tile: pa.RecordBatch, share: Fraction) -> dict:
    """Return each matched row in the tile with its matching document count and the smallest id in its component."""
    tile = tile.sort_by("doc_id")
    slice_ids = tile["slice"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = _find_tile_edges(
        tile, *[slice_ids == tile[side][0].as_py() for side in ("left", "right")], share
    )
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    linked_indices = np.flatnonzero(link_counts)
    return {
        "row": tile["row"].take(linked_indices),
        "doc_id": tile["doc_id"].take(linked_indices),
        "root": tile["doc_id"].take(
            label_components(len(tile), src, dst)[linked_indices]
        ),
        "links": link_counts[linked_indices].astype(np.int64),
    }


def _probe_tile(tile: pa.RecordBatch, share: Fraction) -> dict:
    """Compare a tile's rows with the block's first slice and return each with the smallest id in its component.

    `resides` is true if the row is disconnected from the first slice's largest component, which is the same in all of
    the block's probe tiles. It is null for rows that need no further comparisons.
    """
    tile = tile.sort_by([("doc_id", "ascending"), ("row", "ascending")])
    is_first = tile["slice"].to_numpy() == 0
    inner_edges = _find_tile_edges(tile, is_first, is_first, share)
    cross_edges = _find_tile_edges(tile, is_first, ~is_first, share)
    largest_component = np.bincount(
        label_components(len(tile), *inner_edges)[is_first], minlength=1
    ).argmax()
    roots = label_components(
        len(tile), *np.concatenate([inner_edges, cross_edges], axis=1)
    )
    is_disconnected = (roots != roots[largest_component]) | ~is_first[largest_component]
    return {name: tile[name] for name in ("row", "doc_id", "block", "size")} | {
        "root": tile["doc_id"].take(roots),
        "shared": pc.list_value_length(tile["ngrams"]),
        "resides": pa.array(
            is_disconnected, mask=is_first | (tile["own"].to_numpy() == 1)
        ),
    }


def _find_tile_edges(
    tile: pa.RecordBatch, is_left: np.ndarray, is_right: np.ndarray, share: Fraction
) -> np.ndarray:
    """Return the endpoint indices of each edge between two slices of a tile, or within a single slice."""
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    sizes = tile["size"].to_numpy()
    if not (len(left) and len(right)):
        return np.empty((2, 0), int)
    overlaps = count_overlaps(
        unpack_lists(tile["ngrams"].take(left)),
        unpack_lists(tile["ngrams"].take(right)),
    )
    is_match = (
        overlaps * share.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * share.numerator
    )
    src, dst = np.nonzero(np.triu(is_match, 1) if left[0] == right[0] else is_match)
    return np.stack([left[src], right[dst]])
