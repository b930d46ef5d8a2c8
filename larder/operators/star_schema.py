"""Stock movements as facts, with product versions and warehouses as their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.history import with_version
from larder.operators.stock import movements


def movement_facts(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per movement; ``version_start_ts`` and ``product_id`` name the product version it belongs to."""
    moved = movements(clean).select(
        "event_id", "product_id", "warehouse_id", "movement_type", "quantity_change", "event_ts"
    )
    return with_version(moved, versions).select(*moved.columns, F.col("version.effective_start_ts").alias("version_start_ts"))


def warehouse_dimension(listed: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per warehouse that is listed or has movements; unlisted ones have no country."""
    known = listed.groupBy("warehouse_id").agg(F.max("country").alias("country"))
    seen = facts.filter("warehouse_id IS NOT NULL").select("warehouse_id").distinct()
    return known.join(seen, "warehouse_id", "full")


def valued_movements(facts: DataFrame, versions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Facts with the country of their warehouse and their worth at the price of their version."""
    prices = versions.select("product_id", F.col("effective_start_ts").alias("version_start_ts"), "unit_price")
    joined = facts.join(prices, ["product_id", "version_start_ts"], "left").join(warehouses, "warehouse_id", "left")
    return joined.select(
        "event_id", "product_id", "warehouse_id", "country", "movement_type", "quantity_change", "event_ts",
        "version_start_ts", "unit_price",
        (F.col("quantity_change") * F.nanvl("unit_price", F.lit(None))).alias("movement_value"),
    )
