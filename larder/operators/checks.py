"""Data-quality checks.  Each returns its violating rows; zero rows is a pass.

``check_report`` runs a list of checks and reports one row per check with the
number of violations and whether it passed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import EVENT_TYPES, MOVEMENT_TYPES
from larder.operators.audits import layer_totals
from larder.operators.sliced_windows import with_earlier_days, with_neighbour


def null_counts(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, violations, passed``.

    All columns of one table are counted in a single aggregation pass.
    """
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations"))
                    for c in columns
                ]
            )
        ).alias("v")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "v.column_name",
        "v.violations",
        (F.col("v.violations") == 0).alias("passed"),
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their count ``n``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def accepted_values(
    df: DataFrame, column: str, values: Iterable[str] = EVENT_TYPES
) -> DataFrame:
    """Non-NULL values outside ``values`` (exact text), with their count ``n``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unknown_movement_types(clean: DataFrame, known: Iterable[str] = MOVEMENT_TYPES) -> DataFrame:
    """Movements whose non-NULL movement type is not a known one."""
    return clean.filter(
        (F.col("event_type") == "inventory_movement")
        & F.col("movement_type").isNotNull()
        & ~F.col("movement_type").isin(list(known))
    ).select("event_id", "movement_type")


def negative_restocks(clean: DataFrame) -> DataFrame:
    """Restocks with a negative quantity."""
    return clean.filter(
        (F.col("movement_type") == "RESTOCK") & (F.col("quantity_change") < 0)
    ).select("event_id")


def reconcile(bronze: DataFrame, clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row of the three layer counts when bronze is not clean plus quarantine."""
    return layer_totals(bronze, clean, quarantined).filter(
        F.col("bronze_n") != F.col("clean_n") + F.col("quarantine_n")
    )


def one_current_per_product(dimension: DataFrame) -> DataFrame:
    """Products whose count of current rows is not exactly one."""
    return (
        dimension.groupBy("product_id")
        .agg(F.count_if(F.col("is_current")).alias("current_count"))
        .filter(F.col("current_count") != 1)
    )


def _versions_in_start_order(dimension: DataFrame) -> DataFrame:
    """Versions numbered in start order within their product.

    ``pos`` is the 0-based position by (start, end); rows stored twice get
    separate positions.  ``below`` counts the product's versions that start at
    or before this one's start, so positions ``below`` onwards start later.
    """
    product = Window.partitionBy("product_id", "_day")
    return with_earlier_days(dimension, "product_id", "effective_start_ts", F.lit(1)).select(
        "product_id",
        "effective_start_ts",
        "effective_end_ts",
        (
            F.col("_carried") + F.row_number().over(product.orderBy("effective_start_ts", "effective_end_ts")) - 1
        ).alias("pos"),
        (
            F.col("_carried")
            + F.count(F.lit(1)).over(
                product.orderBy("effective_start_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
            )
        ).alias("below"),
    )


def _with_starts_before_end(ranked: DataFrame) -> DataFrame:
    """Add ``starts_before``: how many versions of the product start before this one ends.

    Start points and end points are merged into one ordered sequence per
    product and a running count of start points is read at each end point, so
    no rows are paired.  At equal times an end point sorts first, since the
    comparison is strict.
    """
    columns = ["product_id", "effective_start_ts", "effective_end_ts", "pos", "below"]
    points = ranked.select(
        *columns, F.col("effective_start_ts").alias("_t"), F.lit(1).alias("_is_start")
    ).unionByName(
        ranked.select(*columns, F.col("effective_end_ts").alias("_t"), F.lit(0).alias("_is_start"))
    )
    running = (
        Window.partitionBy("product_id", "_day")
        .orderBy("_t", "_is_start", "pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_earlier_days(points, "product_id", "_t", F.col("_is_start"))
        .withColumn("starts_before", F.col("_carried") + F.sum("_is_start").over(running))
        .filter(F.col("_is_start") == 0)
        .select(*columns, "starts_before")
    )


def overlapping_versions(dimension: DataFrame) -> DataFrame:
    """One ``product_id`` row per ordered pair of versions that overlap.

    Pairs (a, b) of one product with different starts, ``a.start < b.end`` and
    ``b.start < a.end`` (half-open, so touching intervals pass), each giving
    two rows; equal starts give none, and rows stored twice pair separately.

    Rather than pairing every two versions of a product, each version x
    looks only at versions starting strictly inside (x.start, x.end).  With
    versions numbered in start order those form one contiguous range of
    positions, found by counting, so only candidate pairs are materialised and
    the work follows the number of overlaps, not the square of the versions
    per product.
    """
    ranked = _versions_in_start_order(dimension)
    candidates = (
        _with_starts_before_end(ranked)
        .filter(F.col("starts_before") > F.col("below"))
        .select(
            "product_id",
            F.col("effective_start_ts").alias("x_start"),
            F.explode(F.sequence(F.col("below"), F.col("starts_before") - 1)).alias("pos"),
        )
    )
    later = ranked.select(
        "product_id",
        "pos",
        F.col("effective_start_ts").alias("y_start"),
        F.col("effective_end_ts").alias("y_end"),
    )
    pairs = candidates.join(later, ["product_id", "pos"]).filter(
        (F.col("x_start") < F.col("y_end")) & (F.col("x_start") != F.col("y_start"))
    )
    both_orders = F.explode(F.array(F.lit(1), F.lit(2)))
    return pairs.select("product_id", both_orders.alias("_order")).select("product_id")


def overlap_total(dimension: DataFrame) -> DataFrame:
    """How many rows ``overlapping_versions`` has, as one row with ``violations``, from running counts.

    A version overlaps all that start inside it, and how many do is known without
    looking at them.  Only versions that end before they start, or have no end,
    can start inside another and still not overlap it; those pairs are taken off
    one by one, and a sound history has none.
    """
    start, end = F.col("effective_start_ts"), F.col("effective_end_ts")
    known = dimension.filter(F.col("product_id").isNotNull() & start.isNotNull())
    counted = _with_starts_before_end(_versions_in_start_order(known))
    inside = counted.select(F.greatest(F.col("starts_before") - F.col("below"), F.lit(0)).alias("n"))
    ends_early = F.coalesce(end < start, F.lit(True))
    first = F.when(end.isNull(), 0).otherwise(F.col("starts_before"))
    early = counted.filter(ends_early).select(
        "product_id", start.alias("early_start"), F.explode(F.sequence(first, F.col("below") - 1)).alias("pos")
    )
    apart = early.join(counted, ["product_id", "pos"]).filter((start < F.col("early_start")) & (F.col("early_start") < end))
    every = inside.unionByName(apart.select(F.lit(-1).cast("long").alias("n")))
    return every.agg(F.coalesce(2 * F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def version_gaps(dimension: DataFrame) -> DataFrame:
    """Defects the overlap check misses: ``product_id, issue, at``.

    * ``gap``: consecutive versions (by start, then end) where the later start
      is after the earlier end; ``at`` is the earlier end;
    * ``inverted``: a version whose start is after its end; ``at`` is its start;
    * ``equal_start``: once per product and start shared by two or more rows.
    """
    end = "effective_end_ts"
    with_prev = with_neighbour(dimension, "product_id", ["effective_start_ts", end], end, "prev_end")
    gaps = with_prev.filter(F.col("effective_start_ts") > F.col("prev_end")).select(
        "product_id", F.lit("gap").alias("issue"), F.col("prev_end").alias("at")
    )
    inverted = dimension.filter(F.col("effective_start_ts") > F.col("effective_end_ts")).select(
        "product_id", F.lit("inverted").alias("issue"), F.col("effective_start_ts").alias("at")
    )
    shared = (
        dimension.groupBy("product_id", "effective_start_ts")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select("product_id", F.lit("equal_start").alias("issue"), F.col("effective_start_ts").alias("at"))
    )
    return gaps.unionByName(inverted).unionByName(shared)


def violation_count(name: str, violations: DataFrame) -> DataFrame:
    """One report row for a check: its name, violation count and whether it passed.

    A table whose only column is ``violations`` holds the count already.
    """
    counted = violations if violations.columns == ["violations"] else violations.agg(F.count(F.lit(1)).alias("violations"))
    return counted.select(
        F.lit(name).alias("check_name"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def check_report(checks: list[tuple[str, DataFrame]], null_tables: DataFrame | None = None) -> DataFrame:
    """One row per check: ``check_name, violations, passed``.

    ``null_tables`` is the output of :func:`null_counts` for the not-null
    checks, reported as ``not_null.<table>.<column>``.
    """
    parts = [violation_count(name, df) for name, df in checks]
    if null_tables is not None:
        parts.insert(
            0,
            null_tables.select(
                F.concat_ws(".", F.lit("not_null"), "table_name", "column_name").alias("check_name"),
                "violations",
                "passed",
            ),
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def warehouse_country_mismatches(clean: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Movement counts whose country differs from the warehouse list, per warehouse and spelling.

    Movements are counted per (warehouse, country as sent) first, which
    combines partially before the shuffle; only those few groups meet the
    warehouse list.  Warehouses missing from the list appear with a NULL
    ``listed_country``.
    """
    sent = (
        clean.filter((F.col("event_type") == "inventory_movement") & F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id", "warehouse_country")
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    listed = warehouses.select("warehouse_id", F.col("country").alias("listed_country"))
    return (
        sent.join(listed, "warehouse_id", "left")
        .filter(~F.col("warehouse_country").eqNullSafe(F.col("listed_country")))
        .select(
            "warehouse_id",
            "listed_country",
            F.col("warehouse_country").alias("feed_country"),
            "movements",
        )
    )


def unknown_products(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Clean events per product id that the catalogue does not list.

    Events are counted per product first (partial aggregation keeps a hot
    product cheap), then anti-joined with the catalogue codes.
    """
    per_product = clean.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "inventory_movement").alias("movements"),
        F.count_if(F.col("event_type") == "price_update").alias("price_updates"),
        F.count(F.lit(1)).alias("events"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    codes = catalogue.select(F.col("StockCode").alias("product_id"))
    return per_product.join(codes, "product_id", "left_anti")
