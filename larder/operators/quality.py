"""Silver layer: event time, lateness, validation rules, quarantine and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.config import LATE_THRESHOLD_MINUTES
from larder.functions import lateness_tenths, parse_event_time
from larder.schemas import CLEAN_COLUMNS, QUARANTINE_COLUMNS


def validation_rules() -> list[tuple[str, Column]]:
    """The ordered validation rules as (reason, condition) pairs.

    A row is invalid when any rule holds; its reason is the first that holds.
    Comparisons are exact and case-sensitive.  A rule whose result is unknown
    (a NULL operand) does not hold, so e.g. a NULL quantity or a NULL event type
    never makes a row invalid on its own.
    """
    c = F.col
    return [
        ("missing_product_id", c("product_id").isNull()),
        ("negative_restock", (c("movement_type") == "RESTOCK") & (c("quantity_change") < 0)),
        (
            "missing_warehouse",
            (c("event_type") == "inventory_movement") & c("warehouse_id").isNull(),
        ),
        (
            "invalid_price",
            (c("event_type") == "price_update")
            & (c("new_price").isNull() | (c("new_price") <= 0)),
        ),
        ("other", c("event_id").isNull()),
    ]


def quarantine_reason(rules: list[tuple[str, Column]] | None = None) -> Column:
    """The reason of the first rule that holds, or NULL for a valid row."""
    rules = rules if rules is not None else validation_rules()
    reason = None
    for label, condition in rules:
        held = F.coalesce(condition, F.lit(False))
        reason = F.when(held, F.lit(label)) if reason is None else reason.when(held, F.lit(label))
    return reason


def with_validation(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``quarantine_reason`` and ``is_invalid`` (never NULL), both from one rule list."""
    return df.withColumn("quarantine_reason", quarantine_reason(rules)).withColumn(
        "is_invalid", F.col("quarantine_reason").isNotNull()
    )


def with_lateness(df: DataFrame, threshold_minutes: int = LATE_THRESHOLD_MINUTES) -> DataFrame:
    """Add ``event_ts``, ``late_by_minutes`` (one decimal) and ``is_late``.

    Lateness is broker time minus event time and may be negative.  The flag
    compares the rounded value, so 1,802 s is 30.0 and on time while 1,803 s is
    30.1 and late.  Both are NULL when the event time does not parse.
    """
    tenths = lateness_tenths(F.col("kafka_timestamp"), F.col("event_ts"))
    return (
        df.withColumn("event_ts", parse_event_time(F.col("event_timestamp")))
        .withColumn("_late_tenths", tenths)
        .withColumn("late_by_minutes", F.col("_late_tenths") / F.lit(10.0))
        .withColumn("is_late", F.col("_late_tenths") > F.lit(threshold_minutes * 10))
        .drop("_late_tenths")
    )


def flag_events(bronze: DataFrame, threshold_minutes: int = LATE_THRESHOLD_MINUTES) -> DataFrame:
    """Bronze rows with lateness columns and the validation outcome."""
    return with_validation(with_lateness(bronze, threshold_minutes))


def quarantine(flagged: DataFrame) -> DataFrame:
    """Invalid rows with their reason, raw payload kept.  Not deduplicated."""
    return flagged.filter(F.col("is_invalid")).select(*QUARANTINE_COLUMNS)


def valid_events(flagged: DataFrame) -> DataFrame:
    """Valid rows in the clean layout: raw payload dropped before any shuffle."""
    return flagged.filter(~F.col("is_invalid")).select(*CLEAN_COLUMNS)


ARRIVAL_ORDER = ["kafka_timestamp", "partition", "offset"]


def keep_first(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Keep one row per key: the first in the given order (names sort ascending).

    Planned as a top-1-per-group window, which Spark runs with a partial group
    limit before the shuffle, so a hot key is cut to one row per input
    partition before it reaches a single task.
    """
    by = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*by)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def deduplicate_events(valid: DataFrame) -> DataFrame:
    """One row per event id, the first arrival by (broker time, partition, offset).

    Later retries and re-sent ids with changed content are dropped.  Late rows
    stay, flagged.
    """
    return keep_first(valid, ["event_id"], ARRIVAL_ORDER).select(*CLEAN_COLUMNS)


def clean_events(flagged: DataFrame) -> DataFrame:
    """The clean table from flagged bronze rows."""
    return deduplicate_events(valid_events(flagged))
