"""Batch queries over the inventory feed: ingest, validation, stock, marts and audits.

Every function takes a session and the folder holding the stored tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import LOW_STOCK_THRESHOLD
from larder.operators import audits
from larder.operators.stock import low_stock_alerts as alerts_view
from larder.operators.stock import quarantine_summary as summary_view
from larder.operators.stock import stock_by_warehouse as stock_by_warehouse_view
from larder.operators.stock import stock_daily_close as daily_close
from larder.operators.stock_episodes import low_stock_episodes as episodes
from larder.operators.stock_episodes import stock_changes
from larder.plans.batch_build import build_feed_tables, build_quarantine, build_stock, recover_quarantined
from larder.plans.lakehouse import Lakehouse
from larder.plans.workspace import new_run_folder
from larder.operators.bronze import decode_envelope, land_once
from larder.operators.bronze import encode_events as encode
from larder.plans.layers import feed_layers
from larder.sources.messages import publish
from larder.sources.store import BatchAppendTable, write_table
from larder.sources.tables import PRODUCT_SEED, WAREHOUSES, read_feed, read_table


def _appended(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` as the first batch of an append-only table, read back; a retried batch adds nothing."""
    stored = BatchAppendTable(rows.sparkSession, table)
    stored.append(rows, 0)
    return stored.read(schema=rows.schema)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every bus record landed once in the bronze table, payload parsed into the eleven event fields."""
    return _appended(feed_layers(spark, folder).bronze, Lakehouse(new_run_folder(spark, "bronze_ingest")).bronze)


def event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Event time, lateness in minutes against broker time, and the late flag per record."""
    return feed_layers(spark, folder).flagged.select(
        "partition", "offset", "event_id", "event_timestamp", "kafka_timestamp",
        "event_ts", "late_by_minutes", "is_late",
    )


def event_validation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid flag and first matching reason of every bronze record."""
    return feed_layers(spark, folder).flagged.select(
        "partition", "offset", "event_id", "is_invalid", "quarantine_reason"
    )


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid record in the quarantine table, with lateness columns, the flag and its reason."""
    lake = Lakehouse(new_run_folder(spark, "silver_quarantine"))
    return _appended(feed_layers(spark, folder).quarantine, lake.quarantine)


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records in the clean table, first arrival per event id, raw payload dropped."""
    return _appended(feed_layers(spark, folder).clean, Lakehouse(new_run_folder(spark, "silver_clean")).clean)


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The stock table, replaced in full: running stock per product, description, warehouse and country."""
    lake = Lakehouse(new_run_folder(spark, "stock_levels"))
    return lake.stock_snapshots(spark).replace(feed_layers(spark, folder).stock)


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows strictly below ten units, a view over the stock table."""
    alerts_view(stock_levels(spark, folder)).createOrReplaceTempView("low_stock_alerts")
    return spark.table("low_stock_alerts")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarantine reason: count and first and last broker time, a view over the quarantine table."""
    summary_view(silver_quarantine(spark, folder)).createOrReplaceTempView("quarantine_summary")
    return spark.table("quarantine_summary")


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows per event type, largest first."""
    return audits.event_type_counts(feed_layers(spark, folder).bronze)


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze total rows, distinct event ids and duplicate count."""
    return audits.duplicate_audit(feed_layers(spark, folder).bronze)


def approx_daily_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day: rows and an approximate distinct event-id count."""
    return audits.approx_daily_distinct_events(feed_layers(spark, folder).bronze)


def quarantine_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows per reason, largest first."""
    return audits.quarantine_breakdown(feed_layers(spark, folder).quarantine)


def late_events_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Late events kept in the clean table."""
    return audits.late_event_count(feed_layers(spark, folder).clean, "late_events_kept")


def late_events_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Late records among quarantined ones."""
    return audits.late_event_count(
        feed_layers(spark, folder).quarantine, "late_events_quarantined"
    )


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and quarantine row counts as two labelled rows."""
    layers = feed_layers(spark, folder)
    return audits.layer_counts(layers.clean, layers.quarantine)


def reconciliation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze-to-silver gap, split into duplicates removed and other losses."""
    layers = feed_layers(spark, folder)
    return audits.reconciliation_gap(layers.flagged, layers.clean, layers.quarantine)


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed events as keyed JSON messages, as read back from the folder they are published to."""
    path = new_run_folder(spark, "encode_events") + "/messages"
    sent = publish(encode(feed_layers(spark, folder).bronze), path, "encoded-events")
    return sent.select("partition", "offset", F.col("key").cast("string"), F.col("value").cast("string"))


def feed_to_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed to alerts as one batch run, writing bronze, quarantine, clean and stock."""
    lake = Lakehouse(new_run_folder(spark, "feed_to_low_stock_alerts"))
    _, _, clean = build_feed_tables(spark, read_feed(spark, folder), lake)
    alerts = alerts_view(build_stock(spark, clean, lake))
    alerts.createOrReplaceTempView("low_stock_alerts")
    return alerts


def feed_to_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Feed to the quarantine summary as one batch run, writing bronze and quarantine."""
    lake = Lakehouse(new_run_folder(spark, "feed_to_quarantine_summary"))
    _, quarantined = build_quarantine(spark, read_feed(spark, folder), lake)
    summary = summary_view(quarantined)
    summary.createOrReplaceTempView("quarantine_summary")
    return summary


def stock_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per product and warehouse, country taken from the warehouse list."""
    return stock_by_warehouse_view(
        feed_layers(spark, folder).stock, read_table(spark, folder, WAREHOUSES)
    )


def stock_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closing stock per product and warehouse for each day with movements."""
    return daily_close(feed_layers(spark, folder).clean)


def low_stock_episodes(spark: SparkSession, folder: str, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """When each product ran low in each warehouse, for how long and how far."""
    path = new_run_folder(spark, "low_stock_episodes") + "/stock_changes"
    return episodes(write_table(stock_changes(feed_layers(spark, folder).clean), path), threshold)


def recover_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events won back from quarantine, after clean table, quarantine and stock were brought up to date."""
    lake = Lakehouse(new_run_folder(spark, "recover_quarantined_events"))
    _, _, clean = build_feed_tables(spark, read_feed(spark, folder), lake)
    build_stock(spark, clean, lake)
    return recover_quarantined(spark, read_table(spark, folder, PRODUCT_SEED), lake)


def feed_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lost and repeated records per bus partition."""
    return audits.offset_audit(read_feed(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types of the payloads as sent, against the declared schema."""
    return audits.payload_schema_drift(decode_envelope(land_once(read_feed(spark, folder))))


def conflicting_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids sent again with different content."""
    return audits.conflicting_event_ids(feed_layers(spark, folder).flagged)
