"""Bronze layer: land message-bus records and parse their payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import encode_payload, parse_payload, payload_fields
from larder.schemas import (
    BRONZE_COLUMNS,
    EVENT_PAYLOAD,
    EVENT_PAYLOAD_WITH_CHANNEL,
    PAYLOAD_FIELDS,
)

RECORD_KEY = ["topic", "partition", "offset"]


def land_once(feed: DataFrame) -> DataFrame:
    """Keep one copy of each bus record, named by (topic, partition, offset).

    A landing batch written twice leaves identical copies in the feed.  In
    batch this is one hash aggregation on the record key; a streaming source
    reads each offset once and needs no such step.
    """
    return feed.dropDuplicates(RECORD_KEY)


def decode_envelope(feed: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Turn value bytes into ``raw_json`` text and keep broker time, partition and offset."""
    return feed.select(
        F.col("value").cast("string").alias("raw_json"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition"),
        F.col("offset"),
        (ingestion_ts if ingestion_ts is not None else F.current_timestamp()).alias(
            "ingestion_timestamp"
        ),
    )


def parse_events(envelope: DataFrame) -> DataFrame:
    """Parse the eleven payload fields from ``raw_json`` beside the envelope.

    No row is dropped: a payload that is not a JSON object gives NULL fields.
    The payload and then its fields are exploded from an array of one, which later
    filters cannot be pushed below, so each record is parsed and each field read
    once however many filters and columns use them.
    """
    payload = F.explode_outer(F.array(parse_payload(F.col("raw_json"), EVENT_PAYLOAD)))
    fields = F.inline(F.array(F.struct(*payload_fields("_payload", EVENT_PAYLOAD))))
    return envelope.select(payload.alias("_payload"), *envelope.columns).select(fields, *envelope.columns).select(*BRONZE_COLUMNS)


def bronze_records(feed: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Bronze rows from a feed: decode and parse every record (no deduplication)."""
    return parse_events(decode_envelope(feed, ingestion_ts))


def bronze_from_feed(feed: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Bronze rows from a batch feed: one row per distinct bus record."""
    return bronze_records(land_once(feed), ingestion_ts)


def message_key() -> Column:
    """Key of a published event: its product id, or ``unknown`` without one."""
    return F.coalesce(F.col("product_id"), F.lit("unknown"))


def encode_events(bronze: DataFrame) -> DataFrame:
    """Publish parsed events back as keyed JSON messages.

    The value holds exactly the non-NULL payload fields.
    """
    return bronze.select(
        "partition",
        "offset",
        message_key().alias("key"),
        encode_payload(PAYLOAD_FIELDS).alias("value"),
        F.col("kafka_timestamp").alias("timestamp"),
    )


def reparse(bronze: DataFrame) -> DataFrame:
    """Rebuild parsed rows from the kept raw payload under the payload schema with ``channel``."""
    return bronze.select(
        "partition",
        "offset",
        parse_payload(F.col("raw_json"), EVENT_PAYLOAD_WITH_CHANNEL).alias("_payload"),
        "raw_json",
        "kafka_timestamp",
    ).select(
        "partition",
        "offset",
        *payload_fields("_payload", EVENT_PAYLOAD_WITH_CHANNEL),
        "raw_json",
        "kafka_timestamp",
    )
