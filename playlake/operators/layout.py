"""Data layout for partitioned writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import fits_broadcast

# A write without a shuffle is allowed this many files per output partition, plus this many per task.
_FILES_PER_PARTITION = 8


def repartition_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Prepare `df` for a write partitioned by `columns`, rebalancing if needed to avoid small files.

    Events read by day or in arrival order need no shuffle, as each task holds only a few days. One scan of
    `columns` checks for this. Input that would produce too many files is rebalanced, as is input too small to
    justify the scan.
    """
    if not fits_broadcast(df):
        files = df.select(
            F.struct(*columns).alias("folder"), F.spark_partition_id().alias("task")
        ).distinct()
        num_files, num_dirs, num_tasks = files.agg(
            F.count("*"), F.count_distinct("folder"), F.count_distinct("task")
        ).first()
        if num_files <= _FILES_PER_PARTITION * (num_dirs + num_tasks):
            return df
    return df.hint("rebalance", *columns)
