"""Compact the small files that frequent appends create in a partitioned table."""

import math
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playlake.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the `files`, `bytes` and `rows` totals for each partition, without reading any data columns."""
    if not table.folders():
        zero = F.lit(0).cast("bigint")
        return table.read().select(
            table.partition_by,
            *[zero.alias(name) for name in ("files", "bytes", "rows")],
        )
    files = (
        table.read()
        .groupBy(table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files.groupBy(table.partition_by).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions_per_commit: int = 128,
) -> None:
    """Rewrite every partition that has more files than needed for the target file size.

    Partitions are committed in groups, each after verifying that its row counts are unchanged. An interrupted run
    leaves each partition either untouched or fully rewritten, and a rerun skips those already compacted.
    """
    while True:
        partition_stats = (
            get_partition_file_stats(table)
            .withColumn("value", table.partition_value())
            .collect()
        )
        fragmented = [
            stats
            for stats in partition_stats
            if stats.files > math.ceil(stats.bytes / target_bytes)
        ]
        for group in batched(
            sorted(fragmented, key=lambda stats: stats.value), partitions_per_commit
        ):
            _rewrite(table, group, target_bytes)
        # Larger files compress better, so a partition rewritten as multiple files may need another pass.
        if all(stats.bytes <= target_bytes for stats in fragmented):
            return


def _rewrite(table: Table, group: tuple[Row, ...], target_bytes: int) -> None:
    """Rewrite partitions with one task per output file. Hash on file name and row index so duplicates cause no skew."""
    partitions = [stats.value for stats in group]
    file_counts = [math.ceil(stats.bytes / target_bytes) for stats in group]
    first_file_ids = [0, *accumulate(file_counts)][:-1]

    def lookup_by_partition(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(partitions), F.lit(values))[
            table.partition_value()
        ]

    def validate_row_counts(written_df: DataFrame) -> None:
        counts = (
            written_df.groupBy(table.partition_by)
            .count()
            .select(table.partition_value(), "count")
        )
        if dict(counts.collect()) != {stats.value: stats.rows for stats in group}:
            raise RuntimeError(
                f"Compaction would change the row counts of {table.path}"
            )

    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    file_id = lookup_by_partition(first_file_ids) + F.pmod(
        position_hash, lookup_by_partition(file_counts)
    )
    rows = table.read(partitions).withColumn("_file_no", file_id.cast("int"))
    repartitioned = rows.repartitionById(sum(file_counts), "_file_no").drop("_file_no")
    table.replace(repartitioned, partitions, check=validate_row_counts, rebalance=False)
