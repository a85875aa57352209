"""Base classes for tables that are incrementally maintained by a stream.

These jobs must never drop late events, so a watermark cannot evict their state and a state store would grow
unbounded. They keep their state in journals instead. Each micro-batch reads only the time ranges its events affect
and appends only the changes; old partitions are not read unless a late event arrives for them.

Each write uses its batch ID as an idempotency token, so a batch that Spark replays after a failure is a no-op.
The checkpoint is stored in the same directory as the tables because batch IDs are only valid for that checkpoint.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.joins import skew_join
from playlake.operators.periods import Periods
from playlake.session import configure
from playlake.sources.table import EVENT_DATE, IdempotencyToken, Table
from playlake.streaming import runner
from playlake.streaming.journal import (
    SIGN_COLUMN,
    Journal,
    consolidate_changelog,
    compute_changelog,
    get_active_rows,
)
from playlake.workspace import Scratch


class StreamingTable(ABC):
    """A table stored under `path` and the streaming query that maintains it."""

    partition_by: str | None = EVENT_DATE

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the input streams. Must be stateless."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce `df` to equivalent rows with the same schema. Must be safe to reapply to its own output."""

    def merge(self, batch_df: DataFrame, token: IdempotencyToken) -> None:
        """Merge a combined batch into the table. By default, append it and let `current` merge on read."""
        Journal(self.table(), self.combine).add(batch_df, token)

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Resolve the stored rows into the table's current snapshot."""
        return self.combine(stored_df)

    def table(self) -> Table:
        return Table(self.spark, f"{self.path}/table", self.partition_by)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        df = self.current(self.table().read())
        return df.drop(self.partition_by) if self.partition_by else df

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = runner.DEFAULT_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        writer = self.select(*streams).writeStream.foreachBatch(self.apply)
        return runner.start(writer, f"{self.path}/checkpoint", interval)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the table."""
        runner.supervise_streams([self.start(*streams, interval=runner.AVAILABLE_NOW)])
        return self.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of selected rows."""
        with Scratch(self.spark, "batch") as scratch:
            self.merge(
                scratch.materialize(self.combine(batch_df)),
                self.table().batch_stamp(batch_id),
            )


class ChangelogTable(StreamingTable):
    """A streaming table stored as a changelog of inserts and retractions, so a batch can replace earlier rows."""

    # Optional timestamp column used to sort the output rows and look them up by time range.
    row_time: str | None = None

    def current(self, stored_df: DataFrame) -> DataFrame:
        return get_active_rows(stored_df)

    def _signed_rows(self, template_df: DataFrame, partitions: list[str]) -> DataFrame:
        changelog_template = template_df.withColumn(SIGN_COLUMN, F.lit(0))
        return self.table().read_like(
            changelog_template, partitions if self.partition_by else None
        )

    def _revise(
        self, old_df: DataFrame, new_df: DataFrame, token: IdempotencyToken
    ) -> None:
        Journal(self.table(), consolidate_changelog, [self.row_time]).add(
            compute_changelog(old_df, new_df), token
        )


class RecomputedTable(ChangelogTable):
    """A streaming table for results that cannot be updated from their previous values alone, such as distinct counts.

    The selected rows are persisted in a state table at `<path>/evidence`. For each `revised_by` group in a batch, the
    output rows are recomputed from that group's state. A group must fall within a single `event_date`.

    If `evidence_time` names the state's timestamp column, an output row must depend only on state between its
    `row_time` and `reach_minutes` later. A batch then recomputes only the affected time ranges within the day.
    """

    revised_by: tuple[str, ...]
    evidence_time: str | None = None
    reach_minutes = 0

    @abstractmethod
    def derive(self, state_df: DataFrame) -> DataFrame:
        """Compute the output rows from complete groups of state rows, which may not have been combined yet."""

    def merge(self, batch_df: DataFrame, token: IdempotencyToken) -> None:
        state_table = Table(self.spark, f"{self.path}/evidence", EVENT_DATE)
        partitions = state_table.partitions_in(batch_df)
        group_keys = batch_df.select(*self.revised_by).distinct()
        output_filter = state_filter = F.lit(True)
        if self.evidence_time:
            affected_periods = Periods.around(batch_df, self.evidence_time).widened(
                before_minutes=self.reach_minutes
            )
            output_filter = affected_periods.hold(self.row_time)
            state_filter = affected_periods.widened(
                after_minutes=self.reach_minutes
            ).hold(self.evidence_time)

        state_df = skew_join(
            state_table.read_like(batch_df, partitions).filter(state_filter),
            group_keys,
            self.revised_by,
            "left_semi",
        )
        new_df = self.derive(state_df.unionByName(batch_df)).filter(output_filter)
        changelog = skew_join(
            self._signed_rows(new_df, partitions).filter(output_filter),
            group_keys,
            self.revised_by,
            "left_semi",
        )
        # Write the output table first: until it is committed, a retry must not find this batch in the state table.
        self._revise(get_active_rows(changelog), new_df, token)
        self._accumulate(state_table, batch_df, token)

    def _accumulate(
        self, state_table: Table, batch_df: DataFrame, token: IdempotencyToken
    ) -> None:
        Journal(state_table, self.combine, [self.evidence_time]).add(batch_df, token)
