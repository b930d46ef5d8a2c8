"""The whole batch build, each step reading the stored output of the one before.

feed -> bronze -> quarantine + clean -> stock -> alerts view
catalogue -> dimension seed -> dimension after all price updates
quarantine -> summary view; then every data-quality check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.config import LOW_STOCK_THRESHOLD
from larder.operators.bronze import bronze_from_feed
from larder.operators.history import scd2_apply, seed_dimension
from larder.operators.quality import clean_events, flag_events, quarantine
from larder.operators.recovery import recoverable_events, still_quarantined
from larder.operators.stock import low_stock_alerts, quarantine_summary, stock_levels
from larder.plans.lakehouse import Lakehouse, register_layers
from larder.plans.quality_report import full_check_report
from larder.sources.store import SnapshotTable


@dataclass
class BuiltTables:
    bronze: DataFrame
    quarantine: DataFrame
    clean: DataFrame
    stock: DataFrame
    dimension: DataFrame
    alerts: DataFrame
    summary: DataFrame


def build_quarantine(spark: SparkSession, feed: DataFrame, lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """Write bronze, then quarantine from the stored bronze table."""
    bronze = SnapshotTable(spark, lake.bronze).replace(bronze_from_feed(feed))
    return bronze, SnapshotTable(spark, lake.quarantine).replace(quarantine(flag_events(bronze)))


def build_feed_tables(spark: SparkSession, feed: DataFrame, lake: Lakehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write bronze, then quarantine and clean from the stored bronze table."""
    bronze, quarantined = build_quarantine(spark, feed, lake)
    clean = SnapshotTable(spark, lake.clean).replace(clean_events(flag_events(bronze)))
    return bronze, quarantined, clean


def build_stock(spark: SparkSession, clean: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replace the stock table in full from the stored clean table."""
    return lake.stock_snapshots(spark).replace(stock_levels(clean))


def recover_quarantined(spark: SparkSession, catalogue: DataFrame, lake: Lakehouse) -> DataFrame:
    """Move events that the catalogue can complete from quarantine to the clean table, and rebuild stock.

    Returns the events of this run.  A run that was cut short is finished by the
    next one, since quarantine and stock follow from the stored clean table; a
    further run recovers nothing and leaves all rows as they are.
    """
    clean, quarantined = SnapshotTable(spark, lake.clean), SnapshotTable(spark, lake.quarantine)
    before = clean.read()
    found = recoverable_events(quarantined.read(), before, catalogue)
    recovered = SnapshotTable(spark, lake.table("silver", "recovered_events")).replace(found)
    after = clean.replace(before.unionByName(recovered))
    quarantined.replace(still_quarantined(quarantined.read(), after))
    build_stock(spark, after, lake)
    return recovered


def seed_if_absent(snapshots: SnapshotTable, catalogue: DataFrame) -> SnapshotTable:
    """The dimension table, seeded from the catalogue only if it does not exist."""
    if not snapshots.exists():
        snapshots.commit(seed_dimension(catalogue), 0)
    return snapshots


def build_dimension(spark: SparkSession, catalogue: DataFrame, clean: DataFrame, lake: Lakehouse) -> DataFrame:
    """Seed the dimension when absent, then apply all stored price updates as the next batch.

    Updates that an earlier run applied change nothing.
    """
    snapshots = seed_if_absent(lake.dimension_snapshots(spark), catalogue)
    return snapshots.replace(scd2_apply(snapshots.read(), clean))


def build_all(spark: SparkSession, feed: DataFrame, catalogue: DataFrame, lake: Lakehouse,
              threshold: int = LOW_STOCK_THRESHOLD, register: bool = True) -> BuiltTables:
    """Run every batch step in dependency order; ``register`` names the tables and marts in the catalog."""
    bronze, quarantined, clean = build_feed_tables(spark, feed, lake)
    stock = build_stock(spark, clean, lake)
    dimension = build_dimension(spark, catalogue, clean, lake)
    alerts, summary = low_stock_alerts(stock, threshold), quarantine_summary(quarantined)
    if register:
        tables = {
            "bronze.inventory_events_raw": (bronze, lake.bronze),
            "silver.inventory_events_quarantine": (quarantined, lake.quarantine),
            "silver.inventory_events": (clean, lake.clean),
            "gold.stock_levels": (stock, lake.stock),
            "gold.dim_product": (dimension, lake.dimension),
        }
        newest = {name: (table, SnapshotTable(spark, path).newest()) for name, (table, path) in tables.items()}
        alerts, summary = register_layers(spark, lake, newest, threshold)
    return BuiltTables(bronze, quarantined, clean, stock, dimension, alerts, summary)


def build_and_check(spark: SparkSession, feed: DataFrame, catalogue: DataFrame, lake: Lakehouse,
                    register: bool = False) -> DataFrame:
    """The whole build followed by the check report (read back from storage).

    ``register`` names the tables in the session catalog; trial runs leave it alone.
    """
    t = build_all(spark, feed, catalogue, lake, register=register)
    report = full_check_report(t.bronze, t.clean, t.quarantine, t.stock, t.dimension, t.alerts, t.summary)
    return SnapshotTable(spark, lake.table("gold", "check_report")).replace(report)
