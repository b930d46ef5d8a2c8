"""Quarantined events whose missing product id the catalogue can supply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.quality import deduplicate_events, valid_events, with_validation


def recoverable_events(quarantined: DataFrame, clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Clean rows for events without a product id whose description names one product.

    Descriptions are compared as exact text; one that several products share is
    never guessed.  With its id, an event must pass every validation rule, and
    an event id that is already clean is left out.
    """
    named = (
        catalogue.filter("description IS NOT NULL")
        .groupBy(F.col("description").alias("product_description"))
        .agg(F.count(F.lit(1)).alias("products"), F.min("StockCode").alias("found_id"))
        .filter("products = 1")
        .drop("products")
    )
    found = quarantined.filter("product_id IS NULL").join(named, "product_description")
    checked = with_validation(found.withColumn("product_id", F.col("found_id")))
    return deduplicate_events(valid_events(checked).join(clean.select("event_id"), "event_id", "left_anti"))


def still_quarantined(quarantined: DataFrame, clean: DataFrame) -> DataFrame:
    """Quarantined records that did not become clean."""
    return quarantined.join(clean.select("partition", "offset"), ["partition", "offset"], "left_anti").select(
        *quarantined.columns
    )
