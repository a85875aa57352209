"""Streaming dashboard metrics. Both tables grow with time rather than event volume, so they are not partitioned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.events import SONG_KEY, is_error, is_play, all_not_null
from playlake.functions.time import epoch_hour, hours
from playlake.operators.ranking import top_k_per_group
from playlake.sources.table import EVENT_DATE, with_event_date
from playlake.streaming.live_table import RecomputedTable


class HourlyActivity(RecomputedTable):
    """Page views, plays, errors and exact distinct users per hour and subscription level."""

    partition_by = None
    revised_by = ("hour_start",)
    evidence_time = row_time = "hour_start"

    def select(self, page_views: DataFrame) -> DataFrame:
        conditions = {"views": F.lit(True), "plays": is_play(), "errors": is_error()}
        metrics = page_views.filter(all_not_null("ts")).select(
            F.date_trunc("hour", "ts").alias("hour_start"),
            "level",
            "user_id",
            *[
                F.zeroifnull(condition.cast("bigint")).alias(name)
                for name, condition in conditions.items()
            ],
        )
        return with_event_date(metrics, "hour_start")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(EVENT_DATE, "hour_start", "level", "user_id").agg(
            *self._sums()
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy("hour_start", "level").agg(
            *self._sums(), F.count_distinct("user_id").alias("users")
        )

    @staticmethod
    def _sums() -> list[Column]:
        return [F.sum(name).alias(name) for name in ("views", "plays", "errors")]


class TrendingSongs(RecomputedTable):
    """The most played songs per 24-hour window, sliding every six hours.

    The state table has one row per date and song, with a count column for each of the four windows starting on that
    date. Each listen therefore contributes to at most two rows instead of four.
    """

    partition_by = None
    revised_by = (EVENT_DATE,)

    _START_HOURS = {
        "plays_from_00": 0,
        "plays_from_06": 6,
        "plays_from_12": 12,
        "plays_from_18": 18,
    }

    def __init__(self, spark: SparkSession, path: str, chart_size: int = 10):
        super().__init__(spark, path)
        self.chart_size = chart_size

    def select(self, listens: DataFrame) -> DataFrame:
        start_date = F.to_date(F.col("ts") - hours(max(self._START_HOURS.values())))
        exploded = listens.filter(all_not_null("ts", *SONG_KEY)).withColumn(
            EVENT_DATE,
            F.explode(F.array_distinct(F.array(start_date, F.to_date("ts")))),
        )
        hour_offset = epoch_hour("ts") - 24 * F.unix_date(EVENT_DATE)
        window_flags = {
            name: hour_offset.between(start, start + 23)
            for name, start in self._START_HOURS.items()
        }
        return exploded.select(
            EVENT_DATE,
            *SONG_KEY,
            *[flag.cast("bigint").alias(name) for name, flag in window_flags.items()],
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(EVENT_DATE, *SONG_KEY).agg(
            *[F.sum(name).alias(name) for name in self._START_HOURS]
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        midnight = F.col(EVENT_DATE).cast("timestamp")
        windows = [
            F.struct(
                (midnight + hours(start)).alias("window_start"),
                F.col(name).alias("plays"),
            )
            for name, start in self._START_HOURS.items()
        ]
        counts = (
            self.combine(state_df)
            .select(EVENT_DATE, *SONG_KEY, F.inline(F.array(*windows)))
            .filter(F.col("plays") > 0)
        )
        return top_k_per_group(
            counts, ["window_start"], [F.desc("plays"), *SONG_KEY], self.chart_size
        )

    def read(self) -> DataFrame:
        window_end = (F.col("window_start") + hours(24)).alias("window_end")
        return (
            super()
            .read()
            .select("window_start", window_end, "position", *SONG_KEY, "plays")
        )
