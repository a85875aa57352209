"""Exact substring deduplication: remove every repeated passage in a corpus using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, and arbitrary sharding would miss cross-shard repeats. Instead,
each minimum-length window gets an anchor (a minimizer): the smallest hash among its fixed-length substrings. Identical
windows have identical anchors. Consecutive windows with the same anchor form a chunk (the `piece` column), and chunks
are partitioned by anchor, so all occurrences of a window end up in the same suffix array. Anchor hashes are used only
for partitioning; matches are determined by comparing bytes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.planning import evaluate_once
from playlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    pack_lists,
    ranges,
    offsets_to_row_indices,
    mix_hashes,
    unpack_bytes,
)
from playlake.llm.frames import let, map_batches, map_groups, store, store_with_metrics
from playlake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from playlake.operators.joins import skew_join, union_all
from playlake.workspace import make_unique_name

# Sized so that a batch of window hashes fits in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15


def find_repeats(
    documents: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Mark all bytes in each `text` covered by a substring of `min_length` bytes that also occurs elsewhere.

    Occurrences may be in the same document and may overlap, but never cross a document boundary. All occurrences are
    marked, based on the original input rather than the text left after removal. For each row, returns `doc_id`,
    `n_bytes`, the maximal marked `spans` as (`start`, `end`), and the remaining bytes as `kept`.

    Null text is treated as empty. Duplicate rows count as repeats of each other, rows with a null `doc_id` are dropped,
    other columns are ignored, and empty input returns no rows. Each suffix array covers about `shard_bytes`.
    """
    with_spans = _with_repeat_spans(
        documents.select(F.col("doc_id").cast("long"), "text"),
        "spans",
        min_length,
        shard_bytes,
    )
    remaining_bytes = F.array_join(_bytes_outside_spans(F.col("spans")), "").cast(
        "binary"
    )
    return with_spans.select(
        "doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def without_repeats(
    documents: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans identified by `find_repeats` from `text`, preserving all other columns.

    A character split by a span boundary is removed entirely. Documents left empty or whitespace-only by the removal
    are dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    spans_col = make_unique_name("spans")
    spans = F.col(spans_col)
    segments = F.transform(
        _bytes_outside_spans(spans),
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd")),
    )
    text = F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    deduplicated = _with_repeat_spans(
        documents, spans_col, min_length, shard_bytes
    ).withColumn("text", evaluate_once(text))
    return deduplicated.filter((F.size(spans) == 0) | F.col("text").rlike(r"\S")).drop(
        spans_col
    )


def _with_repeat_spans(
    documents: DataFrame, name: str, min_length: int, shard_bytes: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long")
    documents = documents.filter(F.col("doc_id").isNotNull())
    source_id = _digest(F.concat_ws(" ", "doc_id", F.xxhash64(_text_bytes())))
    sources = documents.select(
        source_id.alias("source"), _text_bytes().alias("body")
    ).filter(F.length("body") >= min_length)
    anchor_lengths = sorted(
        {math.ceil(min_length / 3), min_length - min_length // 12, min_length}
    )
    spans = store(
        _merge_ranges(
            _repeated_ranges(sources, min_length, anchor_lengths, shard_bytes)
        )
    )

    join_key = make_unique_name("source")
    with_spans = (
        documents.withColumn(join_key, source_id)
        .join(spans.toDF(join_key, name), join_key, "left")
        .drop(join_key)
    )
    return with_spans.withColumn(name, F.coalesce(name, F.array()))


def _repeated_ranges(
    sources: DataFrame, window: int, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping (`source`, `start`, `end`) ranges that cover exactly the repeated windows.

    Identical chunks are deduplicated before building the suffix arrays. A skewed anchor whose distinct chunks exceed
    one shard, such as a common line appearing in many contexts, is split recursively using longer anchors.
    """
    anchor_length, *longer_lengths = anchor_lengths
    occurrences = store(
        _chunks_with_shared_anchors(
            sources.select("source", "body"), window, anchor_length
        )
    )
    chunk_counts = occurrences.groupBy("anchor", "body").agg(
        F.count("*").alias("copies")
    )
    chunks = store(
        chunk_counts.withColumns(
            {"piece": _digest(F.col("body")), "length": F.length("body")}
        )
    )

    anchors = chunks.groupBy("anchor").agg(
        F.sum("length").alias("bytes"), F.count("*").alias("pieces")
    )
    is_skewed = (F.col("bytes") > shard_bytes) & F.lit(bool(longer_lengths))
    anchors, metrics = store_with_metrics(
        anchors.filter(F.col("pieces") > 1),
        sortable_bytes=F.sum(F.when(~is_skewed, F.col("bytes"))),
        crowded=F.count_if(is_skewed),
    )

    range_dfs = [
        chunks.filter(F.col("copies") > 1).select(
            "piece", F.lit(0).alias("start"), F.col("length").alias("end")
        )
    ]
    if metrics["sortable_bytes"]:
        shard_id = F.pmod(
            F.xxhash64("anchor"),
            F.lit(math.ceil(metrics["sortable_bytes"] / shard_bytes)),
        )
        sortable_chunks = skew_join(
            chunks, anchors.filter(~is_skewed), ["anchor"], "semi"
        )
        # Pin the partition count: Spark would coalesce by compressed size, which understates the cost of this sort.
        n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = sortable_chunks.select(
            shard_id.alias("shard"), "piece", "body"
        ).repartition(n_partitions, "shard")
        search = partial(_search_shard, window=window)
        range_dfs.append(
            map_groups(shards, ["shard"], search, "piece binary, start int, end int")
        )
    if metrics["crowded"]:
        skewed_chunks = skew_join(chunks, anchors.filter(is_skewed), ["anchor"], "semi")
        skewed_chunks = store(
            skewed_chunks.select(F.col("piece").alias("source"), "body")
        )
        range_dfs.append(
            _repeated_ranges(skewed_chunks, window, longer_lengths, shard_bytes).toDF(
                "piece", "start", "end"
            )
        )

    matches = skew_join(
        occurrences.select("source", "at", "piece"), union_all(range_dfs), ["piece"]
    )
    return matches.select(
        "source",
        *[(F.col("at") + F.col(bound)).alias(bound) for bound in ("start", "end")]
    )


def _chunks_with_shared_anchors(
    sources: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return chunks whose anchor repeats. Most anchors are unique, so counting first avoids shuffling their bytes."""
    split_batch = partial(
        _split_at_anchor_changes, window=window, anchor_length=anchor_length
    )
    chunk_ranges = store(
        map_batches(
            sources,
            split_batch,
            "source binary, cuts array<struct<anchor: long, at: int, length: int>>",
        )
    )
    chunk_ranges = chunk_ranges.select("source", F.inline("cuts"))
    shared_anchors = chunk_ranges.groupBy("anchor").count().filter(F.col("count") > 1)
    candidates = skew_join(chunk_ranges, shared_anchors, ["anchor"], "semi").groupBy(
        "source"
    )
    candidates = store(
        candidates.agg(
            F.array_distinct(F.collect_list(F.array("anchor", "at", "length"))).alias(
                "cuts"
            )
        )
    )

    def extract_chunks(body: Column) -> Column:
        def extract_chunk(chunk_range: Column) -> Column:
            offset = chunk_range[1].cast("int")
            length = chunk_range[2].cast("int")
            return F.struct(
                chunk_range[0].alias("anchor"),
                offset.alias("at"),
                F.substring(body, offset + 1, length).alias("body"),
            )

        return F.transform("cuts", extract_chunk)

    chunks = sources.join(candidates, "source").select(
        "source", F.inline(let(F.col("body"), extract_chunks))
    )
    return chunks.withColumn("piece", _digest(F.col("body")))


def _split_at_anchor_changes(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> dict:
    """Split bodies into chunks, with each window in exactly one chunk. Bodies must be at least one window long."""
    data, offsets = unpack_bytes(batch["body"])
    anchors = np.empty(len(data) - window + 1, np.uint64)
    is_anchor_at_start = np.empty(len(data) - window + 1, bool)
    for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
        stop = start + _WINDOWS_PER_BATCH
        anchors[start:stop], is_anchor_at_start[start:stop] = _compute_anchors(
            data[start : stop + window - 1], window, anchor_length
        )

    window_ends = offsets[1:] - window + 1
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    # A run can contain an internal repeat only if its anchor is unchanged after the anchor substring leaves the window.
    # Split such runs in two so that an anchor with a single chunk never has a repeat.
    recurrences = np.flatnonzero(is_anchor_at_start & ~is_boundary[1:]) + 1
    is_boundary[
        recurrences[
            run_start_mask(np.searchsorted(np.flatnonzero(is_boundary), recurrences))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    source_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1

    # Periodic text keeps the same anchor indefinitely, so split long runs. Skip runs that span two bodies.
    chunk_counts = -(-np.diff(boundaries) // window) * (
        boundaries[:-1] < window_ends[source_indices]
    )
    run_indices = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
    starts = boundaries[run_indices] + window * ranges(0, chunk_counts)
    lengths = np.minimum(boundaries[run_indices + 1] - starts, window) + window - 1
    relative_starts = starts - offsets[source_indices[run_indices]]
    fields = [
        anchors[starts].view(np.int64),
        relative_starts.astype(np.int32),
        lengths.astype(np.int32),
    ]
    chunk_ranges = pa.StructArray.from_arrays(fields, ["anchor", "at", "length"])
    return {
        "source": batch["source"],
        "cuts": pack_lists(chunk_ranges, np.searchsorted(starts, offsets)),
    }


def _compute_anchors(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over `anchor_length`-byte substrings, and whether its first substring has it.

    Both the hashes and the sliding-window minima are computed by doubling.
    """
    values, width = data.astype(np.uint64), 1
    while width < anchor_length:
        step = min(width, anchor_length - width)
        values = mix_hashes(values[:-step]) + values[step:]
        width = width + step
    values = hashes = mix_hashes(values)
    while width < window:
        step = min(width - anchor_length + 1, window - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values, values == hashes[: len(values)]


def _search_shard(pieces: pa.RecordBatch, window: int) -> dict:
    """Find the ranges in each chunk whose windows also occur elsewhere in the shard."""
    data, offsets = unpack_bytes(pieces["body"])
    # Reserve symbol 1 as the separator after each chunk and 0 as the end-of-text sentinel.
    text = np.append(np.insert(data.astype(np.int16) + 2, offsets[1:], 1), np.int16(0))
    offsets = offsets + np.arange(len(offsets))
    previous_suffix, lcp = compute_permuted_lcp(text, build_suffix_array(text))

    bytes_to_chunk_end = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        offsets[-1]
    )
    match_starts = np.flatnonzero(np.minimum(lcp[:-1], bytes_to_chunk_end) >= window)
    is_repeated = np.zeros(len(text), bool)
    is_repeated[match_starts] = is_repeated[previous_suffix[match_starts]] = True

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    chunk_indices = np.searchsorted(offsets, starts, side="right") - 1
    return {
        "piece": pieces["piece"].take(chunk_indices),
        "start": starts - offsets[chunk_indices],
        "end": stops - offsets[chunk_indices] + window - 1,
    }


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each source's overlapping or adjacent ranges into `spans`.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    starts, ends = F.col("starts"), F.col("ends")
    boundaries = ranges_df.groupBy("source").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged = boundaries.select(
        "source",
        F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        ).alias("start"),
        F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        ).alias("end"),
    )
    return merged.select("source", F.arrays_zip("start", "end").alias("spans"))


def _bytes_outside_spans(spans: Column) -> Column:
    """Return the byte segments before, between and after the spans, cast to strings as `array_join` requires."""

    def extract_segments(body: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(body))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(body, start + 1, end - start).cast("string"),
        )

    return let(_text_bytes(), extract_segments)


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))
