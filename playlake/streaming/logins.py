"""Streaming tables for login-to-listen conversion and failed login alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.events import SESSION_KEY, is_member, all_not_null
from playlake.functions.time import epoch_hour, minutes
from playlake.operators.joins import skew_join
from playlake.operators.ordered import with_running_aggregates
from playlake.sources.table import EVENT_DATE, with_event_date
from playlake.streaming.live_table import RecomputedTable


class LoginToListen(RecomputedTable):
    """One row per successful login, summarizing the session's listens in the following `wait_minutes`.

    Logins and listens may arrive in either order, with any delay.
    """

    revised_by = (EVENT_DATE, *SESSION_KEY)
    evidence_time, row_time = "ts", "login_ts"

    def __init__(self, spark: SparkSession, path: str, wait_minutes: int = 10):
        super().__init__(spark, path)
        self.wait_minutes = self.reach_minutes = wait_minutes

    def select(self, logins: DataFrame, listens: DataFrame) -> DataFrame:
        is_valid = all_not_null(*SESSION_KEY, "ts")
        successful_logins = logins.filter(is_valid & F.col("success")).select(
            *SESSION_KEY, "ts", F.lit(True).alias("is_login")
        )
        # A listen just after midnight can also match logins from the previous day.
        login_dates = F.sequence(
            F.to_date(F.col("ts") - minutes(self.wait_minutes)), F.to_date("ts")
        )
        plays = listens.filter(is_valid).select(
            *SESSION_KEY,
            "ts",
            F.lit(False).alias("is_login"),
            F.explode(login_dates).alias(EVENT_DATE)
        )
        return with_event_date(successful_logins).unionByName(plays)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def derive(self, state_df: DataFrame) -> DataFrame:
        """Compute each login's listen count and first listen time using running aggregates in reverse time order.

        The count is the difference between the session's running counts at the login and at the end of its window.
        This is linear, whereas joining logins to listens would be quadratic for a session with many events.
        """
        ts = F.col("ts")
        end_marker, listen_marker, login_marker = range(3)
        markers = F.when(
            F.col("is_login"),
            F.create_map(
                F.lit(end_marker),
                ts + minutes(self.wait_minutes),
                F.lit(login_marker),
                ts,
            ),
        ).otherwise(F.create_map(F.lit(listen_marker), ts))
        timeline = (
            self._near_logins(state_df)
            .distinct()
            .select("*", F.explode(markers).alias("mark", "at"))
        )

        listen_ts = F.when(~F.col("is_login"), ts)
        running_aggregates = with_running_aggregates(
            timeline.withColumn("backwards", -F.unix_micros("at")),
            self.revised_by,
            ["backwards", "mark"],
            -epoch_hour("at"),
            sums={"later_listens": listen_ts.isNotNull().cast("int")},
            maxima={"next_listen": -F.unix_micros(listen_ts)},
        )
        sign = F.when(F.col("mark") == login_marker, 1).otherwise(-1)
        listen_count = F.sum(sign * F.col("later_listens"))
        return (
            running_aggregates.filter("is_login")
            .groupBy(*self.revised_by, ts.alias("login_ts"))
            .agg(
                F.when(
                    listen_count > 0, F.timestamp_micros(-F.max("next_listen"))
                ).alias("first_listen_ts"),
                listen_count.alias("listens"),
            )
        )

    def _near_logins(self, state_df: DataFrame) -> DataFrame:
        """Keep each login and its session's listens in the same or next time bucket. This prunes most listens."""
        bucketed = state_df.withColumn(
            "slot", F.floor(F.unix_seconds("ts") / (60 * self.wait_minutes))
        )
        candidate_bucket = F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")
        login_buckets = (
            bucketed.filter("is_login")
            .select(*SESSION_KEY, candidate_bucket)
            .distinct()
        )
        return skew_join(
            bucketed, login_buckets, login_buckets.columns, "left_semi"
        ).drop("slot")


class FailedLoginAlerts(RecomputedTable):
    """Members with at least `min_failures` failed logins in a ten-minute window, sliding every five minutes."""

    revised_by = ("user_id", "window_start")
    evidence_time = row_time = "window_start"

    def __init__(self, spark: SparkSession, path: str, min_failures: int = 5):
        super().__init__(spark, path)
        self.min_failures = min_failures

    def select(self, logins: DataFrame) -> DataFrame:
        attempts = logins.filter(is_member() & all_not_null("ts", "success")).select(
            "user_id",
            F.window("ts", "10 minutes", "5 minutes")["start"].alias("window_start"),
            "ts",
            "success",
        )
        return with_event_date(attempts, "window_start")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def derive(self, state_df: DataFrame) -> DataFrame:
        failure_ts = F.when(~F.col("success"), F.col("ts"))
        success_ts = F.when(F.col("success"), F.col("ts"))
        return (
            state_df.distinct()
            .groupBy(EVENT_DATE, *self.revised_by)
            .agg(
                F.count(failure_ts).alias("failures"),
                F.min(failure_ts).alias("first_failure_ts"),
                F.max(failure_ts).alias("last_failure_ts"),
                F.coalesce(F.max(success_ts) > F.min(failure_ts), F.lit(False)).alias(
                    "got_in"
                ),
            )
            .filter(F.col("failures") >= self.min_failures)
        )
