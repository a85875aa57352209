"""Streaming sources for raw messages, backed by a live broker or its archive.

Both return the columns of `MESSAGE_SCHEMA`, so jobs can use them interchangeably.
"""

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.schemas import MESSAGE_SCHEMA, MESSAGE_TABLES
from playlake.session import configure

# Starting offsets, keyed by topic and partition.
Offsets = dict[str, dict[int, int]]

# Cap the micro-batch size so that a failure while processing a large backlog does not lose all progress.
MAX_FILES_PER_BATCH = 1000
MAX_MESSAGES_PER_BATCH = 10_000_000


class TopicSource(Protocol):
    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topic source backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    A topic without `starting_offsets` is read from the earliest offset; otherwise the offsets must cover all its
    partitions. An existing checkpoint takes precedence in both cases. Offsets no longer on the broker are skipped.
    """

    servers: str
    starting_offsets: Offsets = field(default_factory=dict)
    max_messages_per_batch: int | None = None

    def options(self, topic: str) -> dict[str, str]:
        offsets = self.starting_offsets.get(topic)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": json.dumps({topic: offsets}) if offsets else "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        return from_kafka_records(
            configure(spark)
            .readStream.format("kafka")
            .options(**self.options(topic))
            .load()
        )


@dataclass(frozen=True)
class ArchivedTopics:
    """Topic source backed by archived Parquet tables in one folder. New files are picked up in later micro-batches."""

    path: str
    starting_offsets: Offsets = field(default_factory=dict)
    max_files_per_batch: int = MAX_FILES_PER_BATCH

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        messages = stream_table(
            spark,
            self.path,
            MESSAGE_TABLES[topic],
            MESSAGE_SCHEMA,
            self.max_files_per_batch,
        )
        offsets = self.starting_offsets.get(topic)
        if not offsets:
            return messages
        offset_map = F.create_map(
            *[
                F.lit(number).cast("bigint")
                for pair in offsets.items()
                for number in pair
            ]
        )
        return messages.filter(
            F.col("offset_no")
            >= F.coalesce(F.try_element_at(offset_map, "partition_no"), "offset_no")
        )


def open_topics(
    servers: str | None = None,
    archive: str | None = None,
    starting_offsets: Offsets | None = None,
    batch_limit: int | None = None,
) -> TopicSource:
    """Return a Kafka source if `servers` is set, otherwise a source that reads `archive`.

    `batch_limit` caps the micro-batch size per topic, in messages for Kafka and in files for an archive.
    """
    if servers:
        return KafkaTopics(
            servers, starting_offsets or {}, batch_limit or MAX_MESSAGES_PER_BATCH
        )
    return ArchivedTopics(
        archive, starting_offsets or {}, batch_limit or MAX_FILES_PER_BATCH
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet table `<name>.parquet` in `folder` as a stream."""
    reader = (
        configure(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
    )
    # The file source requires a directory or a glob. This glob matches both single-file and multi-file tables.
    return reader.parquet(f"{folder}/{{{name}.parquet}}").select(*schema.names)
