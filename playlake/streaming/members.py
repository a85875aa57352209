"""Streaming tables for members' listening sessions and latest attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.events import is_member, is_paid, all_not_null
from playlake.functions.time import minutes
from playlake.operators.joins import skew_join
from playlake.operators.periods import Periods
from playlake.schemas import PAGE_VIEWS
from playlake.sources.payloads import decode
from playlake.sources.table import EVENT_DATE, NULL_PARTITION, IdempotencyToken
from playlake.streaming.journal import get_active_rows
from playlake.streaming.live_table import StreamingTable, ChangelogTable

_MINUTES_PER_DAY = 24 * 60


class ListeningSessions(ChangelogTable):
    """Listening sessions per member, split on inactivity gaps longer than `gap_minutes`.

    A late listen may extend a session or merge two. Sessions are partitioned by start date, except for the rare
    ones longer than a day, which go in the null partition. Any session a listen can affect is therefore in a
    nearby date partition or the null partition.
    """

    row_time = "start_ts"

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes

    def select(self, listens: DataFrame) -> DataFrame:
        return listens.filter(is_member() & all_not_null("ts")).select(
            "user_id",
            F.col("ts").alias("start_ts"),
            F.col("ts").alias("end_ts"),
            F.lit(1).cast("bigint").alias("plays"),
            F.zeroifnull(is_paid().cast("bigint")).alias("paid_plays"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per member and `gap_minutes` time bucket, as those listens share a session."""
        return _aggregate_sessions(
            df.withColumn(
                "part", F.floor(F.unix_seconds("start_ts") / (60 * self.gap_minutes))
            )
        )

    def merge(self, batch_df: DataFrame, token: IdempotencyToken) -> None:
        start_date = F.to_date(
            F.col("start_ts") - minutes(_MINUTES_PER_DAY + self.gap_minutes)
        )
        end_date = F.to_date(F.col("end_ts") + minutes(self.gap_minutes))
        candidate_dates = batch_df.select(
            F.explode(F.sequence(start_date, end_date)).alias(EVENT_DATE)
        )
        changelog = self._signed_rows(
            _add_partition_date(batch_df),
            [*self.table().partitions_in(candidate_dates), NULL_PARTITION],
        )

        affected_periods = Periods.around(batch_df, "start_ts", "end_ts").widened(
            self.gap_minutes, self.gap_minutes
        )
        user_ids = batch_df.select("user_id").distinct()
        old_df = get_active_rows(
            skew_join(
                changelog.filter(affected_periods.hold("start_ts", "end_ts")),
                user_ids,
                ["user_id"],
                "left_semi",
            )
        )
        self._revise(
            old_df,
            _add_partition_date(
                self._stitch(old_df.drop(EVENT_DATE).unionByName(batch_df))
            ),
            token,
        )

    def _stitch(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("start_ts")
        prev_max_end = F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_sessions.withColumn(
            "after_pause", F.col("start_ts") > prev_max_end + minutes(self.gap_minutes)
        )
        return _aggregate_sessions(
            flagged.withColumn("part", F.count_if("after_pause").over(user_window))
        )


def _add_partition_date(sessions: DataFrame) -> DataFrame:
    is_within_24h = F.col("end_ts") <= F.col("start_ts") + minutes(_MINUTES_PER_DAY)
    return sessions.withColumn(EVENT_DATE, F.when(is_within_24h, F.to_date("start_ts")))


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    sessions = partial_sessions.groupBy("user_id", "part").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
    )
    return sessions.drop("part")


class CurrentUsers(StreamingTable):
    """One row per member with the level, name and location from their latest page view.

    Messages with an event time after their broker timestamp are ignored; otherwise clock skew could block later
    updates. Each batch appends rows only for the members it contains. These are merged on read and during compaction.
    """

    partition_by = None

    _SHOWN = ("level", "last_name", "city", "state")

    def select(self, messages: DataFrame) -> DataFrame:
        page_views = decode(
            messages, PAGE_VIEWS, keep=("partition_no", "offset_no", "broker_ts")
        )
        return page_views.filter(
            is_member() & (F.col("ts") <= F.col("broker_ts"))
        ).select(
            "user_id",
            F.struct("ts", "partition_no", "offset_no", *self._SHOWN).alias("latest"),
            F.col("ts").alias("first_ts"),
            F.lit(1).cast("bigint").alias("messages"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.max("latest").alias("latest"),
            F.min("first_ts").alias("first_ts"),
            F.sum("messages").alias("messages"),
        )

    def read(self) -> DataFrame:
        attributes = [F.col("latest")[name].alias(name) for name in self._SHOWN]
        return (
            super()
            .read()
            .select(
                "user_id",
                *attributes,
                "first_ts",
                F.col("latest.ts").alias("last_ts"),
                "messages"
            )
        )
