"""Declared schemas and column orders of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven fields of an event payload, in declared order.  Every field is
# optional on the wire; fields of the other event kind are simply absent.
EVENT_PAYLOAD = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("product_id", StringType()),
        StructField("product_description", StringType()),
        StructField("warehouse_id", StringType()),
        StructField("warehouse_country", StringType()),
        StructField("movement_type", StringType()),
        StructField("quantity_change", IntegerType()),
        StructField("old_price", DoubleType()),
        StructField("new_price", DoubleType()),
        StructField("event_timestamp", StringType()),
    ]
)
PAYLOAD_FIELDS = [f.name for f in EVENT_PAYLOAD.fields]

# A newer payload revision: producers started sending the sales channel.
EVENT_PAYLOAD_WITH_CHANNEL = StructType(
    EVENT_PAYLOAD.fields[:-1] + [EVENT_PAYLOAD.fields[-1], StructField("channel", StringType())]
)

# The message-bus envelope, as a Kafka source delivers it.
FEED = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

ENVELOPE_COLUMNS = ["raw_json", "kafka_timestamp", "partition", "offset", "ingestion_timestamp"]
BRONZE_COLUMNS = PAYLOAD_FIELDS + ENVELOPE_COLUMNS
LATENESS_COLUMNS = ["event_ts", "late_by_minutes", "is_late"]
QUARANTINE_COLUMNS = BRONZE_COLUMNS + LATENESS_COLUMNS + ["is_invalid", "quarantine_reason"]
CLEAN_COLUMNS = [c for c in BRONZE_COLUMNS if c != "raw_json"] + LATENESS_COLUMNS

STOCK_KEYS = ["product_id", "product_description", "warehouse_id", "warehouse_country"]
STOCK = StructType(
    [StructField(key, StringType()) for key in STOCK_KEYS]
    + [
        StructField("quantity_on_hand", LongType()),
        StructField("movement_count", LongType()),
        StructField("last_movement_ts", TimestampType()),
    ]
)
STOCK_COLUMNS = [f.name for f in STOCK.fields]
ALERT_COLUMNS = ["product_id", "product_description", "warehouse_id", "quantity_on_hand", "last_movement_ts"]
SUMMARY_COLUMNS = ["quarantine_reason", "event_count", "first_seen", "last_seen"]

DIMENSION = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_description", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("effective_start_ts", TimestampType()),
        StructField("effective_end_ts", TimestampType()),
        StructField("is_current", BooleanType()),
    ]
)
DIMENSION_COLUMNS = [f.name for f in DIMENSION.fields]

# The catalogue file is read as text: prices are cast by hand.
CATALOGUE_TEXT = StructType(
    [
        StructField("StockCode", StringType()),
        StructField("description", StringType()),
        StructField("unit_price", StringType()),
    ]
)
WAREHOUSES_TEXT = StructType(
    [StructField("warehouse_id", StringType()), StructField("country", StringType())]
)

RETAIL_LINES = StructType(
    [
        StructField("row_seq", LongType()),
        StructField("sheet", StringType()),
        StructField("Invoice", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", IntegerType()),
        StructField("InvoiceDate", TimestampType()),
        StructField("Price", DoubleType()),
        StructField("Customer_ID", DoubleType()),
        StructField("Country", StringType()),
    ]
)
RETAIL_COLUMNS = [f.name for f in RETAIL_LINES.fields]


def _struct(fields: list[StructField]) -> StructType:
    return StructType(fields)


_ENVELOPE_FIELDS = [
    StructField("raw_json", StringType()),
    StructField("kafka_timestamp", TimestampType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("ingestion_timestamp", TimestampType()),
]
_LATENESS_FIELDS = [
    StructField("event_ts", TimestampType()),
    StructField("late_by_minutes", DoubleType()),
    StructField("is_late", BooleanType()),
]

# Stored layouts, declared so that streams can read the tables as they grow.
BRONZE = _struct(list(EVENT_PAYLOAD.fields) + _ENVELOPE_FIELDS)
QUARANTINE = _struct(
    list(BRONZE.fields)
    + _LATENESS_FIELDS
    + [StructField("is_invalid", BooleanType()), StructField("quarantine_reason", StringType())]
)
CLEAN = _struct([f for f in BRONZE.fields if f.name != "raw_json"] + _LATENESS_FIELDS)

# Bronze re-parsed under the payload revision with ``channel``.
REPARSED = _struct(
    [StructField("partition", IntegerType()), StructField("offset", LongType())]
    + list(EVENT_PAYLOAD_WITH_CHANNEL.fields)
    + [StructField("raw_json", StringType()), StructField("kafka_timestamp", TimestampType())]
)
