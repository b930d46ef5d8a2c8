"""The eighteen data-quality checks of the built tables, as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import checks


class ChecksFailed(RuntimeError):
    """Raised when a check report holds a failing check."""


def not_null_checks(clean, quarantined, stock, dimension, alerts, summary) -> DataFrame:
    """The ten not-null checks as violation counts, one row per table and column."""
    parts = [
        checks.null_counts(clean, "clean", ["event_id", "product_id"]),
        checks.null_counts(quarantined, "quarantine", ["quarantine_reason"]),
        checks.null_counts(stock, "stock", ["product_id", "warehouse_id"]),
        checks.null_counts(dimension, "dimension", ["product_id", "unit_price", "is_current"]),
        checks.null_counts(alerts, "alerts", ["product_id"]),
        checks.null_counts(summary, "summary", ["quarantine_reason"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_check_report(bronze, clean, quarantined, stock, dimension, alerts, summary) -> DataFrame:
    """One row per check: ``check_name, violations, passed``."""
    listed = [
        ("unique.clean.event_id", checks.unique(clean, "event_id")),
        ("unique.summary.quarantine_reason", checks.unique(summary, "quarantine_reason")),
        ("accepted_values.clean.event_type", checks.accepted_values(clean, "event_type")),
        ("movement_types_are_known", checks.unknown_movement_types(clean)),
        ("restock_never_negative", checks.negative_restocks(clean)),
        ("reconciliation", checks.reconcile(bronze, clean, quarantined)),
        ("one_current_per_product", checks.one_current_per_product(dimension)),
        ("no_overlapping_versions", checks.overlap_total(dimension)),
    ]
    nulls = not_null_checks(clean, quarantined, stock, dimension, alerts, summary)
    return checks.check_report(listed, nulls)


def history_report(dimension: DataFrame) -> DataFrame:
    """One row per check of a price history: one current version, no overlaps, no gaps."""
    return checks.check_report([
        ("one_current_per_product", checks.one_current_per_product(dimension)),
        ("no_overlapping_versions", checks.overlap_total(dimension)),
        ("no_version_gaps", checks.version_gaps(dimension)),
    ])


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failing checks (the report has one small row per check)."""
    return [r["check_name"] for r in report.filter(~F.col("passed")).select("check_name").collect()]


def raise_on_failure(report: DataFrame) -> None:
    """Fail the run when any check fails."""
    failed = failed_checks(report)
    if failed:
        raise ChecksFailed("failed checks: " + ", ".join(sorted(failed)))
