"""Many type-2 steps in one pass, and the history that they leave.

A step either opens a version or leaves the product alone, and a version ends
where the product's next one starts.  So a history of steps is a log of opened
versions: closing one writes nothing, and earlier batches are never rewritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import OPEN_END
from larder.functions import constant_timestamp

STEPS = (
    "array<struct<batch_id: int, event_ts: timestamp, unit_price: double, product_description: string, "
    "current_start_ts: timestamp, opens: boolean>>"
)


def steps(opened: DataFrame, latest: DataFrame) -> DataFrame:
    """What each batch of ``latest`` does to its products, one batch after another.

    ``opened`` is the log so far: ``batch_id, product_id, product_description,
    unit_price, effective_start_ts``.  ``latest`` has ``batch_id, product_id,
    product_description, unit_price, event_ts``, at most one row per product and
    batch.  Returns its rows with ``current_start_ts``, the start of the version
    that the batch found (NULL if none), and ``opens``: whether it opened a new
    one.  An update older than the current version, or with its price, opens none.

    Whether a batch opens a version depends on all batches before it, so a
    product's updates are folded in order.  There is one per batch at most,
    however many events the product has.
    """
    update = F.struct("batch_id", "event_ts", "unit_price", "product_description")
    updates = latest.groupBy("product_id").agg(F.array_sort(F.collect_list(update)).alias("updates"))
    newest = F.max_by(F.struct("effective_start_ts", "unit_price"), "batch_id")
    current = opened.groupBy("product_id").agg(newest.alias("current"))

    def step(state, u):
        newer = (state.start <= u.event_ts) & ~state.price.eqNullSafe(u.unit_price)
        opens = state.start.isNull() | newer
        done = F.struct(
            u.batch_id.alias("batch_id"), u.event_ts.alias("event_ts"), u.unit_price.alias("unit_price"),
            u.product_description.alias("product_description"), state.start.alias("current_start_ts"), opens.alias("opens"),
        )
        return F.struct(
            F.when(opens, u.event_ts).otherwise(state.start).alias("start"),
            F.when(opens, u.unit_price).otherwise(state.price).alias("price"),
            F.concat(state.steps, F.array(done)).alias("steps"),
        )

    start = F.struct(
        F.col("current.effective_start_ts").alias("start"), F.col("current.unit_price").alias("price"),
        F.array().cast(STEPS).alias("steps"),
    )
    folded = updates.join(current, "product_id", "left").select("product_id", F.aggregate("updates", start, step).alias("end"))
    return folded.select("product_id", F.inline("end.steps"))


def opened_versions(taken: DataFrame) -> DataFrame:
    """The versions that ``steps`` opened, as rows of the log."""
    return taken.filter("opens").select(
        "batch_id", "product_id", "product_description", "unit_price", F.col("event_ts").alias("effective_start_ts")
    )


def history(opened: DataFrame, open_end: datetime = OPEN_END) -> DataFrame:
    """The price dimension that a log of opened versions describes."""
    following = F.lead("effective_start_ts").over(Window.partitionBy("product_id").orderBy("batch_id"))
    return opened.withColumn("next_start", following).select(
        "product_id", "product_description", "unit_price", "effective_start_ts",
        F.coalesce("next_start", constant_timestamp(open_end)).alias("effective_end_ts"),
        F.col("next_start").isNull().alias("is_current"),
    )
