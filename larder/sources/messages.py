"""Publishing keyed messages, to a folder in the bus envelope or to a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import FEED
from larder.sources.store import COMPRESSION


def publish(messages: DataFrame, path: str, topic: str) -> DataFrame:
    """Write ``key, value, partition, offset, timestamp`` rows as a new, empty topic's records.

    The folder has the layout of landed feed files, so every reader of the feed
    can ingest it.  Returns the records as read back.
    """
    messages.select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        "timestamp",
        F.lit(0).alias("timestampType"),
    ).write.parquet(path, compression=COMPRESSION)
    return messages.sparkSession.read.schema(FEED).parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``key, value`` rows to a topic (needs the Kafka connector)."""
    writer = messages.select("key", "value").write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).option("topic", topic).save()
