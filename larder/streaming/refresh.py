"""The daily refresh: one run brings every table up to date and logs what it added."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.config import LOW_STOCK_THRESHOLD
from larder.operators.stock import low_stock_alerts
from larder.plans.lakehouse import Lakehouse, register_layers
from larder.schemas import BRONZE, QUARANTINE
from larder.sources.store import SnapshotTable
from larder.streaming import jobs as J
from larder.streaming.queries import clean_table, run_chain, seed_if_absent

_TOTALS = "run_day date, bronze long, quarantine long, clean long, versions long, closed long, stock long, alerts long"


def _log(spark: SparkSession, lake: Lakehouse) -> SnapshotTable:
    return SnapshotTable(spark, lake.table("gold", "refresh_log"), _TOTALS)


def _log_totals(spark: SparkSession, lake: Lakehouse, run_day: date | None, threshold: int) -> None:
    """Log the row counts of the stored tables, unless ``run_day`` has its entry.

    One job counts all of them; Parquet answers most from its footers.
    """
    log = _log(spark, lake)
    dimension, stock = lake.dimension_snapshots(spark).read(), None
    counted = {"versions": dimension, "closed": dimension.filter("NOT is_current")}
    if run_day is not None:
        stock = lake.stock_snapshots(spark).read()
        counted["bronze"] = J.stored_rows(spark, lake.bronze, BRONZE)
        counted["quarantine"] = J.stored_rows(spark, lake.quarantine, QUARANTINE)
        counted["clean"] = clean_table(spark, lake)
        counted["logged"] = log.read_all().filter(F.col("run_day") == F.lit(run_day))
    if stock is not None:
        counted |= {"stock": stock, "alerts": low_stock_alerts(stock, threshold)}
    counts = [table.agg(F.lit(name).alias("name"), F.count("*").alias("rows")) for name, table in counted.items()]
    found = {r["name"]: r["rows"] for r in reduce(DataFrame.unionByName, counts).collect()}
    names = [c.split()[0] for c in _TOTALS.split(", ")[1:]]
    if not found.get("logged"):
        totals = spark.createDataFrame([(run_day, *[found.get(name, 0) for name in names])], _TOTALS)
        log.commit(totals.coalesce(1), log.next_batch())


def refresh(spark: SparkSession, feed: DataFrame, catalogue: DataFrame, lake: Lakehouse, run_day: date,
            threshold: int = LOW_STOCK_THRESHOLD) -> None:
    """Take in the new records of ``feed`` (a stream), from bronze to stock and prices.

    Every stage has its own checkpoint.  A run that was stopped continues where
    it stopped when it is started again, and a finished one adds nothing; either
    way ``run_day`` has one entry in the log.
    """
    if not _log(spark, lake).exists():
        seed_if_absent(spark, catalogue, lake)
        _log_totals(spark, lake, None, threshold)
    run_chain(spark, feed, lake, catalogue)
    _log_totals(spark, lake, run_day, threshold)


def refresh_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """One row per run: rows it added to each table, and stock and alert rows after it."""
    runs = Window.orderBy("batch_id")

    def added(total: str):
        return F.col(total) - F.lag(total).over(runs)

    rows = _log(spark, lake).read_all().select(
        "run_day",
        added("bronze").alias("bronze_rows"),
        added("quarantine").alias("quarantine_rows"),
        added("clean").alias("clean_rows"),
        (added("bronze") - added("quarantine") - added("clean")).alias("duplicates_removed"),
        added("closed").alias("versions_closed"),
        added("versions").alias("versions_opened"),
        F.col("stock").alias("stock_rows"),
        F.col("alerts").alias("alert_rows"),
    )
    return rows.filter("run_day IS NOT NULL")


def register(spark: SparkSession, lake: Lakehouse, threshold: int = LOW_STOCK_THRESHOLD, prefix: str = "") -> None:
    """Make the refreshed tables and marts readable by name; see ``register_layers``."""
    stock, dimension = lake.stock_snapshots(spark), lake.dimension_snapshots(spark)
    tables = {
        "bronze.inventory_events_raw": (J.stored_rows(spark, lake.bronze, BRONZE), lake.bronze),
        "silver.inventory_events_quarantine": (J.stored_rows(spark, lake.quarantine, QUARANTINE), lake.quarantine),
        "silver.inventory_events": (clean_table(spark, lake), lake.clean),
        "gold.stock_levels": (stock.read(), stock.newest()),
        "gold.dim_product": (dimension.read(), dimension.newest()),
    }
    register_layers(spark, lake, tables, threshold, prefix)
