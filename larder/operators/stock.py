"""Gold layer: running stock per product and warehouse, and the marts over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import LOW_STOCK_THRESHOLD
from larder.functions import utc_day
from larder.schemas import ALERT_COLUMNS, STOCK_KEYS, SUMMARY_COLUMNS


def movements(clean: DataFrame) -> DataFrame:
    """Clean inventory movements (exact event type); price updates and unknown types never count."""
    return clean.filter(F.col("event_type") == "inventory_movement")


def stock_levels(clean: DataFrame) -> DataFrame:
    """Stock per product, description, warehouse and country.

    NULL is a group value and text is compared exactly, so a renamed product or
    a variant country spelling gets its own row.  Stock starts at zero and may
    go negative; the sum is NULL when every quantity is NULL.  The aggregation
    combines partially before the shuffle, so a hot product costs no more than
    one row per input partition and group.
    """
    return (
        movements(clean)
        .groupBy(*STOCK_KEYS)
        .agg(
            F.sum("quantity_change").cast("long").alias("quantity_on_hand"),
            F.count(F.lit(1)).alias("movement_count"),
            F.max("event_ts").alias("last_movement_ts"),
        )
    )


def with_movements(stock: DataFrame | None, clean: DataFrame) -> DataFrame:
    """``stock`` after the movements of further clean events; equals ``stock_levels`` over all events so far.

    Sums, counts and latest times of both parts combine, so earlier events are
    not read again.  A movement counts as a stock row of its own, so old and new
    rows meet in one shuffle.  A sum stays NULL until a quantity arrives.
    """
    if stock is None:
        return stock_levels(clean)
    moved = movements(clean).select(
        *STOCK_KEYS,
        F.col("quantity_change").cast("long").alias("quantity_on_hand"),
        F.lit(1).cast("long").alias("movement_count"),
        F.col("event_ts").alias("last_movement_ts"),
    )
    return (
        stock.select(*moved.columns)
        .unionByName(moved)
        .groupBy(*STOCK_KEYS)
        .agg(
            F.sum("quantity_on_hand").alias("quantity_on_hand"),
            F.sum("movement_count").alias("movement_count"),
            F.max("last_movement_ts").alias("last_movement_ts"),
        )
    )


def low_stock_alerts(stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock rows strictly below the threshold, negative stock included.

    Country and movement count are left out, so two rows may agree in every
    column when only the country differed; both are kept.
    """
    return stock.filter(F.col("quantity_on_hand") < threshold).select(*ALERT_COLUMNS)


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Per reason: record count and the first and last broker time seen."""
    return (
        quarantined.groupBy("quarantine_reason")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def stock_by_warehouse(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock per product, description and warehouse, with the country from the warehouse list.

    Rows that differ only in the country spelling sent by the feed are merged;
    the country comes from the list (NULL for a warehouse it does not name).
    The re-aggregation runs over stock rows, which combine partially before
    the shuffle, and then meets the small warehouse list.
    """
    merged = stock.groupBy("product_id", "product_description", "warehouse_id").agg(
        F.sum("quantity_on_hand").cast("long").alias("quantity_on_hand"),
        F.sum("movement_count").cast("long").alias("movement_count"),
        F.max("last_movement_ts").alias("last_movement_ts"),
    )
    listed = warehouses.select("warehouse_id", "country")
    return merged.join(listed, "warehouse_id", "left").select(
        "product_id", "product_description", "warehouse_id", "country",
        "quantity_on_hand", "movement_count", "last_movement_ts",
    )


def stock_value(stock: DataFrame, prices: DataFrame) -> DataFrame:
    """Units, and their worth at current prices, per warehouse.

    ``prices`` has ``product_id`` and ``unit_price``; a product listed twice
    takes its highest price.  Stock without a price (missing, NULL or NaN)
    counts as units and as an unpriced product, not as value.
    """
    units = stock.groupBy("product_id", "warehouse_id").agg(
        F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).alias("units")
    )
    price = prices.groupBy("product_id").agg(F.max(F.nanvl("unit_price", F.lit(None))).alias("price"))
    return units.join(price, "product_id", "left").groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("units").alias("units_on_hand"),
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("stock_value"),
        F.count_if(F.col("price").isNull()).alias("unpriced_products"),
    )


def stock_daily_close(clean: DataFrame) -> DataFrame:
    """Units in, units out and closing stock per product, warehouse and day with movements.

    Days are UTC days of the event time, so a late event counts on the day it
    happened; movements without an event time are left out.  The running sum
    reads one row per day, never single movements.
    """
    quantity = F.coalesce(F.col("quantity_change"), F.lit(0)).cast("long")
    days = (
        movements(clean)
        .filter(F.col("event_ts").isNotNull())
        .groupBy("product_id", "warehouse_id", utc_day(F.col("event_ts")).alias("stock_day"))
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("units_in"),
            F.sum(F.least(quantity, F.lit(0))).alias("units_out"),
            F.count(F.lit(1)).alias("movement_count"),
        )
    )
    so_far = Window.partitionBy("product_id", "warehouse_id").orderBy("stock_day")
    return days.withColumn("closing_quantity", F.sum(F.col("units_in") + F.col("units_out")).over(so_far))
