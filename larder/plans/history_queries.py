"""Price-history queries: seeding, type-2 steps and reports over the dimension."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import HISTORY_PAGE_ROWS
from larder.functions import utc_day
from larder.operators import history as H
from larder.operators import price_steps as S
from larder.operators import star_schema
from larder.operators.quality import keep_first
from larder.operators.stock import stock_value
from larder.plans.batch_build import seed_if_absent
from larder.plans.lakehouse import Lakehouse
from larder.plans.layers import feed_layers
from larder.plans.quality_report import history_report, raise_on_failure
from larder.plans.workspace import new_run_folder
from larder.sources.store import BatchAppendTable, SnapshotTable, write_table
from larder.sources.tables import PRODUCT_SEED, PRODUCT_VERSIONS, WAREHOUSES, read_table

PRICE_AS_OF = datetime(2026, 3, 20, 0, 0, 0, tzinfo=timezone.utc)


def _seed(spark: SparkSession, folder: str) -> DataFrame:
    return H.seed_dimension(read_table(spark, folder, PRODUCT_SEED))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return feed_layers(spark, folder).clean


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's newest price update, stored because a type-2 step reads it twice."""
    return write_table(latest_price_update(spark, folder), new_run_folder(spark, "latest_price_update") + "/latest")


def _backfilled(spark: SparkSession, folder: str) -> DataFrame:
    return H.scd2_apply_latest(_seed(spark, folder), _latest(spark, folder))


def dim_product_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension table, created if absent: one open, current version per catalogue product from 2026-01-01."""
    snapshots = Lakehouse(new_run_folder(spark, "dim_product_seed")).dimension_snapshots(spark)
    return seed_if_absent(snapshots, read_table(spark, folder, PRODUCT_SEED)).read()


def seed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row and current-row counts of the seeded dimension."""
    return H.seed_stats(_seed(spark, folder))


def latest_price_update(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's newest valid price update."""
    return H.latest_price_update(H.price_updates(_clean(spark, folder)))


def _one_step(spark: SparkSession, folder: str):
    return H.scd2_changes(_seed(spark, folder), _latest(spark, folder))


def scd2_expired_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded versions closed by applying all stored price updates as one batch."""
    return _one_step(spark, folder)[1]


def scd2_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """New current versions opened by applying all stored price updates as one batch."""
    return _one_step(spark, folder)[2]


def apply_batches(snapshots: SnapshotTable, batches: list[tuple[int, DataFrame]]) -> DataFrame:
    """Apply batches in order, one committed snapshot per batch id.

    A batch holds one latest update per product.  Each step builds on the newest snapshot before its
    batch id, read back from storage, so lineage stays short and a retried
    batch id is skipped.
    """
    for batch_id, batch in batches:
        previous = snapshots.read(before=batch_id)
        snapshots.commit(H.scd2_apply_latest(previous, batch), batch_id)
    return snapshots.read()


def dim_product_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the dimension, then apply all stored price updates as batch 1."""
    snapshots = SnapshotTable(spark, new_run_folder(spark, "dim_product_backfill") + "/dim_product")
    snapshots.commit(_seed(spark, folder), 0)
    return apply_batches(snapshots, [(1, _latest(spark, folder))])


def latest_per_day(updates: DataFrame) -> DataFrame:
    """Each product's latest price update per UTC broker day; ``batch_id`` numbers the days since 1970.

    A step uses only that update of its batch, so a top-1 window, which Spark
    limits per partition before the shuffle, leaves one row per product and day.
    """
    dated = updates.filter("event_ts IS NOT NULL").select(
        "product_id", "product_description", F.col("new_price").alias("unit_price"), "event_ts",
        "kafka_timestamp", "partition", "offset",
        F.unix_date(utc_day(F.col("kafka_timestamp"))).alias("batch_id"),
    )
    newest_first = [F.desc(c) for c in ("event_ts", "kafka_timestamp", "partition", "offset")]
    return keep_first(dated, ["product_id", "batch_id"], newest_first).drop("kafka_timestamp", "partition", "offset")


def apply_days(log: BatchAppendTable, seed: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the days of ``latest`` to a log of opened versions, one commit per day, and return all steps taken.

    An empty log is seeded first, as batch 0.  A day already committed is not
    applied again, so a retried day gives the same history.
    """
    log.append(seed.drop("effective_end_ts", "is_current"), 0)
    done = log.batches()
    taken = S.steps(log.read(numbered=True), latest.filter(F.col("batch_id") > done[-1]))
    days = [r["batch_id"] for r in latest.select("batch_id").distinct().collect()]
    log.append_many(S.opened_versions(taken), [d for d in days if d > done[-1]])
    return taken


def _apply_daily(spark: SparkSession, folder: str, updates: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """The dimension after every broker day, and what each day did to each of its products."""
    log = BatchAppendTable(spark, run + "/opened_versions")
    latest = write_table(latest_per_day(H.price_updates(updates)), run + "/latest_per_day")
    taken = apply_days(log, _seed(spark, folder), latest)
    return S.history(log.read(numbered=True)), taken


def dim_product_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply price updates one broker day at a time, as successive micro-batches."""
    run = new_run_folder(spark, "dim_product_daily_batches")
    return _apply_daily(spark, folder, _clean(spark, folder), run)[0]


def sales_value_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per warehouse, valued at the price in force when each sale happened."""
    run = new_run_folder(spark, "sales_value_daily")
    clean = write_table(_clean(spark, folder), run + "/clean")
    return H.sales_value_daily(clean, _apply_daily(spark, folder, clean, run)[0])


def dashboard_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Movement facts, product versions and warehouses, written as three tables and joined as a dashboard reads them."""
    run = new_run_folder(spark, "dashboard_star_schema")
    # The tables need no other columns, so these alone are shuffled and stored.
    clean = write_table(_clean(spark, folder).select(
        "event_id", "event_type", "product_id", "product_description", "warehouse_id", "movement_type", "quantity_change",
        "new_price", "event_ts", "kafka_timestamp", "partition", "offset",
    ), run + "/clean")
    versions = write_table(H.lasting_versions(_apply_daily(spark, folder, clean, run)[0]), run + "/product_versions")
    facts = write_table(star_schema.movement_facts(clean, versions), run + "/movements")
    listed = read_table(spark, folder, WAREHOUSES)
    warehouses = write_table(star_schema.warehouse_dimension(listed, facts), run + "/warehouses")
    return star_schema.valued_movements(facts, versions, warehouses)


def price_update_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Price updates that came too late to count, per product and broker day."""
    run = new_run_folder(spark, "price_update_staleness")
    updates = H.price_updates(_clean(spark, folder)).filter("event_ts IS NOT NULL").select(
        "event_type", "product_id", "product_description", "new_price", "event_ts", "kafka_timestamp", "partition", "offset"
    )
    updates = write_table(updates, run + "/price_updates")
    current = _apply_daily(spark, folder, updates, run)[1].filter("current_start_ts IS NOT NULL").select(
        "product_id", F.date_from_unix_date("batch_id").alias("broker_day"), "current_start_ts"
    )
    return H.stale_updates(updates.withColumn("broker_day", utc_day(F.col("kafka_timestamp"))), current)


def rebuild_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every stored price update, written, and checked; a violation fails the job."""
    run = new_run_folder(spark, "rebuild_price_history")
    prices = write_table(H.dated_prices(_seed(spark, folder), _clean(spark, folder)), run + "/prices")
    changes = write_table(H.price_changes(prices), run + "/changes")
    rebuilt = write_table(H.repaired_history(changes), run + "/dim_product")
    raise_on_failure(history_report(rebuilt))
    return rebuilt


def repair_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history repaired, written, and checked; a violation fails the job."""
    run = new_run_folder(spark, "repair_price_history")
    repaired = write_table(H.repaired_history(read_table(spark, folder, PRODUCT_VERSIONS)), run + "/dim_product")
    raise_on_failure(history_report(repaired))
    return repaired


def scd2_apply_to_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all stored price updates into the stored, imperfect history table."""
    snapshots = SnapshotTable(spark, new_run_folder(spark, "scd2_apply_to_existing") + "/dim_product")
    snapshots.commit(read_table(spark, folder, PRODUCT_VERSIONS), 0)
    return apply_batches(snapshots, [(1, _latest(spark, folder))])


def scd2_rerun_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the same batch twice under one batch id; the retry changes nothing."""
    snapshots = SnapshotTable(spark, new_run_folder(spark, "scd2_rerun_same_batch") + "/dim_product")
    snapshots.commit(_seed(spark, folder), 0)
    latest = _latest(spark, folder)
    apply_batches(snapshots, [(1, latest)])
    return apply_batches(snapshots, [(1, latest)])


def price_as_of(spark: SparkSession, folder: str, at: datetime = PRICE_AS_OF) -> DataFrame:
    """Each product's price and description valid at ``at``."""
    return H.versions_as_of(_backfilled(spark, folder), at)


def version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct products and current rows of the backfilled dimension."""
    return H.version_stats(_backfilled(spark, folder))


def multi_version_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with more than one version, with their version count."""
    return H.multi_version_products(_backfilled(spark, folder))


def products_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of products with more than one version."""
    return H.products_with_history(_backfilled(spark, folder))


def price_history_first30(spark: SparkSession, folder: str, limit: int = HISTORY_PAGE_ROWS) -> DataFrame:
    """The first rows of the price history, in product and start order."""
    return H.price_history_page(_backfilled(spark, folder), limit)


def dim_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The current price list."""
    return H.current_prices(_backfilled(spark, folder))


def stock_value_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """What the stock of every warehouse is worth at current prices."""
    return stock_value(feed_layers(spark, folder).stock, dim_current_prices(spark, folder))
