"""Times during which a product ran low in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import LOW_STOCK_THRESHOLD
from larder.operators.sliced_windows import with_latest, with_running_total
from larder.operators.stock import movements


def stock_changes(clean: DataFrame) -> DataFrame:
    """Units moved, and number of movements, per product, warehouse and event time.

    Movements at the same time take effect together; a NULL quantity counts as 0
    and movements without an event time are left out.
    """
    quantity = F.coalesce(F.col("quantity_change"), F.lit(0)).cast("long")
    timed = movements(clean).filter("event_ts IS NOT NULL")
    return timed.groupBy(F.struct("product_id", "warehouse_id").alias("place"), "event_ts").agg(
        F.sum(quantity).alias("units"), F.count(F.lit(1)).alias("movements")
    )


def low_stock_episodes(changes: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """One row per unbroken time of stock below ``threshold``, from the rows of :func:`stock_changes`.

    Stock starts at zero, but is not low before a place's first movement.
    ``low_until`` is NULL while stock is still low.  Running totals pass from day
    to day, so a busy place is spread over tasks.
    """
    low, was_low = F.col("total") < threshold, F.coalesce(F.col("total_before") < threshold, F.lit(False))
    stock = with_running_total(changes, "place", "event_ts", "units").select(
        "place", "event_ts", "movements", "total", low.alias("low"), was_low.alias("was_low")
    )
    began = F.when(F.col("low") & ~F.col("was_low"), F.col("event_ts"))
    episodes = with_latest(stock, "place", ["event_ts"], began, "low_from").filter("low OR was_low")
    return (
        episodes.groupBy("place", "low_from")
        .agg(
            F.min(F.when(~F.col("low"), F.col("event_ts"))).alias("low_until"),
            F.min(F.when(F.col("low"), F.col("total"))).alias("lowest_quantity"),
            F.sum(F.when(F.col("low"), F.col("movements"))).alias("movement_count"),
        )
        .select("place.*", "low_from", "low_until", "lowest_quantity", "movement_count")
    )
