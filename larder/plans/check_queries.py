"""Data-quality check queries over the built tables and the stored price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import checks
from larder.plans.batch_build import BuiltTables, build_all, build_and_check
from larder.plans.lakehouse import Lakehouse
from larder.plans.layers import feed_layers
from larder.plans.quality_report import full_check_report, not_null_checks
from larder.plans.workspace import new_run_folder
from larder.sources.tables import PRODUCT_SEED, PRODUCT_VERSIONS, WAREHOUSES, read_feed, read_table


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_VERSIONS)


def _built(spark: SparkSession, folder: str, job: str) -> BuiltTables:
    """Write every table once, then hand back DataFrames reading the stored tables.

    Checks that span several tables then scan stored Parquet instead of
    recomputing the feed chain once per check.
    """
    lake = Lakehouse(new_run_folder(spark, job))
    return build_all(
        spark, read_feed(spark, folder), read_table(spark, folder, PRODUCT_SEED), lake, register=False
    )


def check_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, inverted intervals and shared starts in the stored price history."""
    return checks.version_gaps(_versions(spark, folder))


def check_one_current_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products in the stored history without exactly one current version."""
    return checks.one_current_per_product(_versions(spark, folder))


def check_overlapping_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping version pairs in the stored history, as the overlap check reports them."""
    return checks.overlapping_versions(_versions(spark, folder))


def check_unique_event_id(spark: SparkSession, folder: str) -> DataFrame:
    """Clean event ids occurring more than once."""
    return checks.unique(feed_layers(spark, folder).clean, "event_id")


def check_accepted_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Clean event types outside the two accepted values."""
    return checks.accepted_values(feed_layers(spark, folder).clean, "event_type")


def check_unknown_movement_types(spark: SparkSession, folder: str) -> DataFrame:
    """Clean movements of an unknown movement type."""
    return checks.unknown_movement_types(feed_layers(spark, folder).clean)


def check_negative_restocks(spark: SparkSession, folder: str) -> DataFrame:
    """Clean restocks with a negative quantity."""
    return checks.negative_restocks(feed_layers(spark, folder).clean)


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The three layer counts when bronze is not clean plus quarantine."""
    layers = feed_layers(spark, folder)
    return checks.reconcile(layers.bronze, layers.clean, layers.quarantine)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The ten not-null checks over the built tables, as violation counts."""
    t = _built(spark, folder, "check_not_null")
    return not_null_checks(t.clean, t.quarantine, t.stock, t.dimension, t.alerts, t.summary)


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All eighteen checks over the built tables, one row per check."""
    t = _built(spark, folder, "check_report")
    return full_check_report(
        t.bronze, t.clean, t.quarantine, t.stock, t.dimension, t.alerts, t.summary
    )


def full_build_and_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Write every table in dependency order, then report all checks from storage."""
    lake = Lakehouse(new_run_folder(spark, "full_build_and_checks"))
    return build_and_check(
        spark, read_feed(spark, folder), read_table(spark, folder, PRODUCT_SEED), lake
    )


def warehouse_country_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Feed country spellings that differ from the warehouse list, with movement counts."""
    return checks.warehouse_country_mismatches(
        feed_layers(spark, folder).clean, read_table(spark, folder, WAREHOUSES)
    )


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of products the catalogue does not list, per product."""
    return checks.unknown_products(
        feed_layers(spark, folder).clean, read_table(spark, folder, PRODUCT_SEED)
    )
