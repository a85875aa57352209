"""Split rows into shards of near-equal byte size using histogram sort.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Boundaries are computed on a narrow table
of keys and sizes: each pass counts the exact bytes between probe keys, and the next pass refines only the boundaries
that are still out of tolerance. The full rows are then shuffled once.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.frames import array_literal, floor_index, store_with_metrics
from playlake.workspace import make_unique_name

Key = tuple[int, int]

_MIN_INT64 = -(2**63)
_PROBES_PER_PASS = 4096


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket covering the rows from one probe key up to the next."""

    start: Key
    bytes_below: int
    rows_below: int
    size: int
    groups: range
    members: range


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: Column,
    member: Column,
    size: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `shard` and `slot` (the zero-based row number in the shard), ordering by the integer key (`group`, `member`).

    Each boundary is accurate to `tolerance` times the target shard `size`, or else to half the largest row. A group
    is split only if it is bigger than the largest row and spans a boundary; rows with equal keys are never split.
    Null keys sort first, and a size that is null or below 1 counts as 1. With too few rows, some shards are empty.
    Existing `shard` and `slot` columns are overwritten; all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    group, member = (
        F.coalesce(col.cast("long"), F.lit(_MIN_INT64)) for col in (group, member)
    )
    key = F.struct(group.alias("group"), member.alias("member"))
    sizes_df, metrics = store_with_metrics(
        df.select(
            key.alias("key"), F.greatest(size.cast("long"), F.lit(1)).alias("size")
        ),
        total=F.sum("size"),
        largest=F.max("size"),
    )

    # Sort each shard in several partitions to keep full parallelism when there are only a few large shards.
    parts_per_shard = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    n_parts = n_shards * parts_per_shard
    part_size = (metrics["total"] or 0) / n_parts
    targets = [
        (
            i * part_size,
            part_size * (0.25 if i % parts_per_shard else tolerance * parts_per_shard),
        )
        for i in range(n_parts)
    ]
    boundaries = (
        _find_boundary_buckets(sizes_df, targets, metrics["largest"])
        if metrics["total"]
        else []
    )
    slot_offsets = [
        bucket.rows_below - boundaries[i - i % parts_per_shard].rows_below
        for i, bucket in enumerate(boundaries)
    ]

    key_col = make_unique_name("key")
    part_col = make_unique_name("part")
    part_id = F.col(part_col)
    keyed_df = df.withColumn(key_col, key)
    assigned_df = keyed_df.withColumn(
        part_col,
        _floor_key_index([bucket.start for bucket in boundaries], F.col(key_col)),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(part_id).orderBy(f"{key_col}.group", f"{key_col}.member")
        )
        - 1
    )
    slot = array_literal(slot_offsets, "long")[part_id] + row_index
    shard_columns = {
        "shard": F.floor(part_id / parts_per_shard).cast("int"),
        "slot": slot,
    }
    return (
        assigned_df.repartitionById(n_parts, part_id)
        .withColumns(shard_columns)
        .drop(key_col, part_col)
    )


def shard_documents(
    documents: DataFrame, n_shards: int, overhead: int = 8
) -> DataFrame:
    """Run `assign_shards` on a new `size` column: the UTF-8 byte length of `text` (0 if null) plus `overhead`.

    Rows are ordered by text hash, which mixes the sources and keeps duplicate texts adjacent.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    return assign_shards(
        documents.withColumn("size", size),
        n_shards,
        F.xxhash64("text"),
        F.col("doc_id"),
        F.col("size"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to the new directory `path`, partitioned by shard and sorted by slot, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _find_boundary_buckets(
    sizes_df: DataFrame, targets: list[tuple[float, float]], max_row_size: int
) -> list[_Bucket]:
    """Return the bucket starting closest to each (byte offset, tolerance) target, omitting those past the last row."""
    probes = {(_MIN_INT64, _MIN_INT64)}
    while True:
        buckets = _build_histogram(sizes_df, sorted(probes))
        boundary_indices, to_refine, probes = [], set(), {(_MIN_INT64, _MIN_INT64)}
        for target, tolerance in targets:
            index = (
                bisect_right(buckets, target, key=lambda bucket: bucket.bytes_below) - 1
            )
            bucket = buckets[index]
            start_distance = target - bucket.bytes_below
            end_distance = bucket.bytes_below + bucket.size - target
            boundary_indices.append(index + (end_distance < start_distance))
            probes.update(boundary.start for boundary in buckets[index : index + 2])
            is_splittable = bucket.groups[1:] or (
                bucket.members[1:] and bucket.size > max_row_size
            )
            if min(start_distance, end_distance) > tolerance and is_splittable:
                to_refine.add(bucket)
        if not to_refine:
            return [
                buckets[index] for index in boundary_indices if index < len(buckets)
            ]
        for bucket in to_refine:
            probes.update(
                _generate_probes(
                    bucket, max(_PROBES_PER_PASS, 4 * len(targets)) // len(to_refine)
                )
            )


def _generate_probes(bucket: _Bucket, n_probes: int) -> list[Key]:
    """Return evenly spaced keys across a bucket's groups, or across its members if it has only one group."""

    def sample_evenly(values: range) -> range:
        return values[:: -((values.start - values.stop) // n_probes)]

    if bucket.groups[1:]:
        return [(group, _MIN_INT64) for group in sample_evenly(bucket.groups)]
    return [(bucket.groups[0], member) for member in sample_evenly(bucket.members)]


def _build_histogram(sizes_df: DataFrame, probes: list[Key]) -> list[_Bucket]:
    """Return the non-empty buckets in key order, using map-side partial aggregation."""
    stats_df = sizes_df.groupBy(_floor_key_index(probes, F.col("key"))).agg(
        F.sum("size"),
        F.count("*"),
        F.min("key.group"),
        F.max("key.group"),
        F.min("key.member"),
        F.max("key.member"),
    )
    buckets, bytes_below, rows_below = [], 0, 0
    for index, size, n_rows, min_group, max_group, min_member, max_member in sorted(
        stats_df.collect()
    ):
        groups = range(min_group, max_group + 1)
        members = range(min_member, max_member + 1)
        buckets.append(
            _Bucket(probes[index], bytes_below, rows_below, size, groups, members)
        )
        bytes_below = bytes_below + size
        rows_below = rows_below + n_rows
    return buckets


def _floor_key_index(boundaries: list[Key], key: Column) -> Column:
    values = [{"group": group, "member": member} for group, member in boundaries]
    return floor_index(values, "struct<group: long, member: long>", key)
