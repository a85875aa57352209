"""Append-only storage and changelog helpers for streaming tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.sources.files import Folder
from playlake.sources.table import IdempotencyToken, Table

# In a changelog, 1 inserts a row and -1 retracts it.
SIGN_COLUMN = "_sign"

# Once a partition has this many directories, the small ones are compacted.
_MAX_APPENDS = 16


class Journal:
    """A table that appends each batch as a new directory to keep write amplification low.

    `combine` must reduce its input to equivalent rows with the same schema. It is used for size-tiered compaction:
    when a partition has too many directories, the newest are merged, and an older one is included only once the newer
    ones total at least its size. Each row is therefore rewritten a logarithmic number of times.
    Files are sorted by `sort_by` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
    ):
        self.table = table
        self._combine = combine
        self._order = [name for name in (table.partition_by, *sort_by) if name]

    def add(self, rows: DataFrame, stamp: IdempotencyToken) -> None:
        """Append the rows, unless the idempotency token `stamp` has already been committed."""
        to_compact = [
            folder
            for folders in self.table.folders_by_partition().values()
            for folder in self._due(folders)
        ]
        if to_compact:
            rows = self._combine(self.table.read_folders(to_compact).unionByName(rows))
        output_df = rows.hint("rebalance", *filter(None, [self.table.partition_by]))
        output_df = (
            output_df.sortWithinPartitions(*self._order) if self._order else output_df
        )
        self.table.replace_folders(output_df, to_compact, stamp=stamp)

    def _due(self, folders: list[str]) -> list[str]:
        if len(folders) < _MAX_APPENDS:
            return []
        sizes = [Folder(self.table.spark, folder).size() for folder in folders]
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return folders[next(eligible_indices, len(folders) - 1) :]


def compute_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changelog from `old_df` to `new_df`, omitting unchanged rows. Each input must have distinct rows."""
    return consolidate_changelog(
        old_df.withColumn(SIGN_COLUMN, F.lit(-1)).unionByName(
            new_df.withColumn(SIGN_COLUMN, F.lit(1))
        )
    )


def consolidate_changelog(signed: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those whose inserts and retractions cancel out."""
    columns = [name for name in signed.columns if name != SIGN_COLUMN]
    return (
        signed.groupBy(*columns)
        .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        .filter(F.col(SIGN_COLUMN) != 0)
    )


def get_active_rows(signed: DataFrame) -> DataFrame:
    """Return the rows that were inserted and not retracted."""
    return consolidate_changelog(signed).drop(SIGN_COLUMN)
