"""Data lake storage: one directory of typed events per topic, partitioned by date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.time import time_parts
from playlake.operators.layout import repartition_for_write
from playlake.schemas import EVENT_SCHEMAS, LAKE_SCHEMAS
from playlake.session import run_concurrently
from playlake.sources.table import EVENT_DATE, Table, with_event_date

DATE_PARTS = ("year", "month", "day")


@dataclass(frozen=True)
class Lake:
    """A file-based lake partitioned by year, month and day. Events without a timestamp have null partition values."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = DATE_PARTS

    def folder(self, topic: str) -> str:
        return f"{self.path}/{topic}"

    def checkpoint(self, topic: str) -> str:
        return f"{self.path}/checkpoints/{topic}"

    def read(self, topic: str) -> DataFrame:
        """Read all events of a topic. If a stream writes to the directory, only committed batches are visible."""
        return self.read_dated(topic).drop(EVENT_DATE)

    def read_day(self, topic: str, day: date) -> DataFrame:
        """Read a topic's events for one UTC day, pruning all other partitions."""
        return self.read_dated(topic).filter(F.col(EVENT_DATE) == day).drop(EVENT_DATE)

    def read_dated(self, topic: str) -> DataFrame:
        """Read all events of a topic with an `event_date` column. Filtering on that column prunes partitions."""
        schema = LAKE_SCHEMAS[topic]
        events = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .load(self.folder(topic))
        )
        return events.select(*schema.names, F.make_date(*DATE_PARTS).alias(EVENT_DATE))

    def stream_writer(self, topic: str, events: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends lake rows to a topic's directory with exactly-once semantics."""
        writer = events.writeStream.format(self.file_format).partitionBy(
            *self.partition_by
        )
        return writer.option("path", self.folder(topic))

    def backfill(self, events_by_topic: dict[str, DataFrame]) -> None:
        """Run the lake's initial load from already decoded events."""

        def write_topic(topic: str) -> None:
            self._write(
                topic,
                events_by_topic[topic]
                .select(*EVENT_SCHEMAS[topic].names)
                .withColumns(time_parts("ts")),
            )

        run_concurrently(self.spark, write_topic, events_by_topic)

    def _write(self, topic: str, events: DataFrame) -> None:
        writer = repartition_for_write(events, *self.partition_by).write.partitionBy(
            *self.partition_by
        )
        writer.format(self.file_format).save(self.folder(topic))


class TableLake(Lake):
    """A lake of Parquet `Table`s, partitioned by `event_date`.

    Spark's file sink tracks its files in a metadata log, so no other writer may append to or rewrite its directory.
    A `TableLake` supports backfills and compaction as well as streaming writes, but only this library can read it.
    """

    def table(self, topic: str) -> Table:
        return Table(self.spark, self.folder(topic), EVENT_DATE)

    def read_dated(self, topic: str) -> DataFrame:
        return self.table(topic).read()

    def stream_writer(self, topic: str, events: DataFrame) -> DataStreamWriter:
        def append_batch(batch: DataFrame, batch_id: int) -> None:
            table = self.table(topic)
            table.append(with_event_date(batch), stamp=table.batch_stamp(batch_id))

        return events.writeStream.foreachBatch(append_batch)

    def _write(self, topic: str, events: DataFrame) -> None:
        self.table(topic).replace_folders(
            repartition_for_write(with_event_date(events), EVENT_DATE), []
        )
