"""Subscription monitoring: consumed offsets and messages lost by the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import union_with_label
from playlake.schemas import TOPICS
from playlake.sources.topics import TopicSource
from playlake.streaming.live_table import StreamingTable


class SubscriptionProgress(StreamingTable):
    """Consumed offset range, message count and number of missing offsets per topic and partition."""

    partition_by = None

    def subscribe(self, source: TopicSource) -> DataFrame:
        """Union all topics of a source into one stream to pass to `start` or `catch_up`."""
        return union_with_label(
            {topic: source.subscribe(self.spark, topic) for topic in TOPICS}, "topic"
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            "topic",
            "partition_no",
            F.col("offset_no").alias("first_offset"),
            F.col("offset_no").alias("last_offset"),
            F.lit(1).cast("bigint").alias("messages"),
            F.col("broker_ts").alias("last_broker_ts"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "partition_no").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            F.max("last_broker_ts").alias("last_broker_ts"),
        )

    def read(self) -> DataFrame:
        expected_count = F.col("last_offset") - F.col("first_offset") + 1
        return (
            super()
            .read()
            .withColumn("lost_offsets", expected_count - F.col("messages"))
        )
