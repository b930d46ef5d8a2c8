"""Streaming queries over a table folder: each runs its chain of streams to completion.

Every run takes a fresh folder under the shared checkpoint folder for its
tables and checkpoints, then returns the final table read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.bronze import message_key
from larder.operators.history import seed_dimension
from larder.operators.stock import low_stock_alerts
from larder.plans.lakehouse import Lakehouse, ensure_namespaces, register_view
from larder.plans.workspace import new_run_folder
from larder.schemas import BRONZE, CLEAN, QUARANTINE, REPARSED
from larder.sources.messages import publish
from larder.sources.store import BatchAppendTable
from larder.sources.tables import FEED, PRODUCT_SEED, read_table, table_path
from larder.streaming import jobs as J


def _lake(spark: SparkSession, job: str) -> Lakehouse:
    return Lakehouse(new_run_folder(spark, job))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return J.read_feed_stream(spark, table_path(folder, FEED))


def run_bronze(spark: SparkSession, folder: str, lake: Lakehouse) -> None:
    J.run(J.start_bronze(_feed(spark, folder), lake))


def clean_table(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The exact clean table written by :func:`larder.streaming.jobs.start_clean`."""
    table = BatchAppendTable(spark, lake.clean).read(schema=CLEAN)
    if table is None:
        return spark.createDataFrame([], CLEAN)
    return table


def stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ingestion as a checkpointed stream over the feed."""
    lake = _lake(spark, "stream_bronze")
    run_bronze(spark, folder, lake)
    return J.stored_rows(spark, lake.bronze, BRONZE)


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine maintained as a stream reading bronze as it grows."""
    lake = _lake(spark, "stream_quarantine")
    run_bronze(spark, folder, lake)
    J.run(J.start_quarantine(spark, lake))
    return J.stored_rows(spark, lake.quarantine, QUARANTINE)


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table as a stream with a three-hour event-time watermark and id dedup within it."""
    lake = _lake(spark, "stream_clean")
    run_bronze(spark, folder, lake)
    J.run(J.start_clean_watermarked(spark, lake))
    return J.stored_rows(spark, lake.clean, CLEAN)


def stream_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Stock as a streaming running aggregate over the clean table."""
    lake = _lake(spark, "stream_stock_levels")
    run_bronze(spark, folder, lake)
    J.run(J.start_clean(spark, lake))
    J.run(J.start_stock(spark, lake))
    return lake.stock_snapshots(spark).read()


def stream_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The price dimension maintained from the clean stream, one type-2 step per micro-batch."""
    lake = _lake(spark, "stream_dim_product")
    run_bronze(spark, folder, lake)
    J.run(J.start_clean(spark, lake))
    seed_if_absent(spark, read_table(spark, folder, PRODUCT_SEED), lake)
    J.run(J.start_dimension(spark, lake))
    return lake.dimension_snapshots(spark).read()


def seed_if_absent(spark: SparkSession, catalogue: DataFrame, lake: Lakehouse) -> None:
    """Start the price dimension from the catalogue unless it exists."""
    snapshots = lake.dimension_snapshots(spark)
    if not snapshots.exists():
        snapshots.commit(seed_dimension(catalogue), 0)


def run_silver(spark: SparkSession, feed: DataFrame, lake: Lakehouse) -> None:
    """Feed to bronze, then to quarantine and clean, each stream on its own checkpoint."""
    J.run(J.start_bronze(feed, lake))
    J.run_together(J.start_quarantine(spark, lake), J.start_clean(spark, lake))


def run_chain(spark: SparkSession, feed: DataFrame, lake: Lakehouse, catalogue: DataFrame | None = None) -> None:
    """Feed to silver to stock and, given a catalogue to start from, to the price dimension.

    Streams that read the same table run side by side.
    """
    if catalogue is not None:
        seed_if_absent(spark, catalogue, lake)
    J.run(J.start_bronze(feed, lake))
    quarantine = J.start_quarantine(spark, lake)
    J.run(J.start_clean(spark, lake))
    marts = [J.start_stock(spark, lake)]
    if catalogue is not None:
        marts.append(J.start_dimension(spark, lake))
    J.run_together(quarantine, *marts)


def stream_feed_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain as streams, with alerts read from the stock table."""
    lake = _lake(spark, "stream_feed_to_alerts")
    run_chain(spark, _feed(spark, folder), lake)
    return low_stock_alerts(lake.stock_snapshots(spark).read())


def rebuild_silver(spark: SparkSession, lake: Lakehouse, register: bool = False) -> Lakehouse:
    """Reset silver: new quarantine and clean tables from all of bronze, fresh checkpoints.

    Each rebuild takes the next generation and makes it current once both
    tables are complete; ``lake.current(spark)`` finds it later.  With
    ``register`` the silver names in the catalog then point to it.  Bronze is
    left unchanged, and the retired generation's files stay in place for the
    storage retention policy to remove.
    """
    fresh = lake.next_generation(spark)
    J.run(J.start_quarantine(spark, fresh))
    J.run(J.start_clean(spark, fresh))
    fresh.make_current(spark)
    if register:
        ensure_namespaces(spark, lake, ("silver",))
        quarantined = J.stored_rows(spark, fresh.quarantine, QUARANTINE)
        register_view(spark, "silver.inventory_events_quarantine", quarantined, fresh.quarantine)
        register_view(spark, "silver.inventory_events", clean_table(spark, fresh), fresh.clean)
    return fresh


def silver_rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Build bronze and silver as streams, then rebuild silver from the retained bronze table."""
    lake = _lake(spark, "silver_rebuild_from_bronze")
    run_silver(spark, _feed(spark, folder), lake)
    fresh = rebuild_silver(spark, lake)
    return J.stored_rows(spark, fresh.quarantine, QUARANTINE)


def replay_bronze(spark: SparkSession, bronze: DataFrame, root: str, topic: str = "replay") -> Lakehouse:
    """Publish retained bronze records to a new topic and build fresh tables from its start.

    Messages carry the raw payload as it was received, and keep partition,
    offset and broker time, hence their order.  ``root`` is the new deployment's
    folder; the tables that ``bronze`` comes from are only read.
    """
    messages = bronze.select(
        message_key().alias("key"), F.col("raw_json").alias("value"), "partition", "offset", F.col("kafka_timestamp").alias("timestamp")
    )
    publish(messages, f"{root}/messages", topic)
    fresh = Lakehouse(f"{root}/lake")
    run_silver(spark, J.read_feed_stream(spark, f"{root}/messages"), fresh)
    return fresh


def bronze_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table built anew from the bronze table's own records, sent to an empty topic."""
    lake = _lake(spark, "bronze_replay")
    run_bronze(spark, folder, lake)
    fresh = replay_bronze(spark, J.stored_rows(spark, lake.bronze, BRONZE), new_run_folder(spark, "bronze_replay"))
    return clean_table(spark, fresh).drop("partition", "offset", "ingestion_timestamp")


def reparse_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze re-parsed with the ``channel`` field into a new table, on a new checkpoint."""
    lake = _lake(spark, "reparse_bronze")
    run_bronze(spark, folder, lake)
    target = lake.table("bronze", "inventory_events_raw_v2")
    J.run(J.start_reparse(spark, lake, target))
    return spark.read.schema(REPARSED).parquet(target)
