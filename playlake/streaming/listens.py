"""Streaming jobs for the listen topic: deduplication of producer retries and enrichment with catalog IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.events import all_not_null
from playlake.functions.text import clean_artist_name
from playlake.operators.joins import skew_join
from playlake.operators.periods import Periods
from playlake.plans.dimensions import with_state_name
from playlake.schemas import EVENT_KEY_COLUMNS, LISTENS
from playlake.session import run_concurrently
from playlake.sources.payloads import decode
from playlake.sources.table import EVENT_DATE, IdempotencyToken, with_event_date
from playlake.streaming import runner
from playlake.streaming.journal import Journal
from playlake.streaming.live_table import StreamingTable
from playlake.workspace import materialize

# Deduplication key for listen events.
_LISTEN_COLUMNS = (*EVENT_KEY_COLUMNS, "artist", "song", "level")


class DistinctListens(StreamingTable):
    """Deduplicated listen events, regardless of how often or how late producers resend them."""

    def select(self, messages: DataFrame) -> DataFrame:
        return with_event_date(
            decode(messages, LISTENS)
            .filter(all_not_null("ts"))
            .select(*_LISTEN_COLUMNS)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def merge(self, batch_df: DataFrame, token: IdempotencyToken) -> None:
        table = self.table()
        stored_df = table.read_like(batch_df, table.partitions_in(batch_df)).filter(
            Periods.around(batch_df, "ts").hold("ts")
        )
        # Semi-join against the smaller batch first to avoid shuffling the stored rows.
        duplicates = skew_join(
            stored_df, batch_df, batch_df.columns, "left_semi", nulls_match=True
        )
        new_df = skew_join(
            batch_df, duplicates, batch_df.columns, "left_anti", nulls_match=True
        )
        Journal(table, self.current, ["ts"]).add(new_df, token)

    def current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


def enrich_listens(
    messages: DataFrame, songs: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Return one row per timestamped listen message, enriched with the artist ID, song ID and state name.

    The catalog is deduplicated to one ID per join key and materialized once, so every micro-batch uses the same
    snapshot without recomputing it.
    """
    catalog = songs.select(
        clean_artist_name("artist_name").alias("artist_name"),
        F.col("title").alias("song"),
        "artist_id",
        "song_id",
    )
    lookups = [
        catalog.groupBy("artist_name").agg(F.max("artist_id").alias("artist_id")),
        catalog.groupBy("artist_name", "song").agg(F.max("song_id").alias("song_id")),
    ]
    artist_ids, song_ids = run_concurrently(songs.sparkSession, materialize, lookups)

    listens = decode(messages, LISTENS, keep=("partition_no", "offset_no")).filter(
        all_not_null("ts")
    )
    listens = with_state_name(
        listens.withColumn("artist_name", clean_artist_name("artist")), state_codes
    )
    listens = skew_join(listens, artist_ids, ["artist_name"], "left")
    return skew_join(listens, song_ids, ["artist_name", "song"], "left").select(
        "partition_no",
        "offset_no",
        "ts",
        "user_id",
        "artist_name",
        "song",
        "artist_id",
        "song_id",
        "state_name",
    )


def start_parquet_append(
    events: DataFrame, path: str, interval: str | None = runner.DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start appending a stream of events to `<path>/events` as Parquet, partitioned by event date."""
    writer = (
        with_event_date(events)
        .writeStream.format("parquet")
        .option("path", f"{path}/events")
    )
    return runner.start(writer.partitionBy(EVENT_DATE), f"{path}/checkpoint", interval)
