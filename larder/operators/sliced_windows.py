"""Columns that depend on row order, for histories too long for one task.

A window over a whole product runs in one task.  Here a window holds one product
and day; what passes from one day to the next comes from a table with one row
per product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import utc_day


def _with_days(df: DataFrame, key: str, at: str, total: Column, over_days) -> DataFrame:
    """``df`` with ``_day`` of ``at`` and ``_carried``, made by ``over_days`` from each day's ``total``."""
    sliced = df.withColumn("_day", utc_day(F.col(at)))
    days = sliced.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_of_day")).agg(total.alias("_total"))
    carried = days.select("_key", "_of_day", over_days(Window.partitionBy("_key").orderBy("_of_day")).alias("_carried"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_of_day"))
    return sliced.join(carried, same).drop("_key", "_of_day")


def with_neighbour(df: DataFrame, key: str, order: list[str], value: str, name: str, ahead: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the row before (or, with ``ahead``, after) within ``key``.

    ``order`` begins with a timestamp.  The first (or last) row of a key gets NULL.
    """
    move, nearest = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    days = _with_days(df, key, order[0], nearest(value, F.struct(*order)), lambda w: move("_total").over(w))
    inside = Window.partitionBy(key, "_day").orderBy(*order)
    at_edge = move(F.lit(True)).over(inside).isNull()
    return days.withColumn(name, F.when(at_edge, F.col("_carried")).otherwise(move(value).over(inside))).drop("_day", "_carried")


def with_earlier_days(df: DataFrame, key: str, at: str, amount: Column) -> DataFrame:
    """Add ``_day`` of ``at`` and ``_carried``, the sum of ``amount`` over the key's earlier days."""

    def before(days):
        return F.coalesce(F.sum("_total").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    return _with_days(df, key, at, F.sum(amount), before)


def with_running_total(df: DataFrame, key: str, at: str, amount: str) -> DataFrame:
    """Add ``total``, the sum of ``amount`` up to each row, and ``total_before``, NULL at the key's first row.

    A key has at most one row per time ``at``, and ``amount`` is never NULL.
    """
    days = _with_days(
        df, key, at, F.sum(amount), lambda w: F.sum("_total").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    earlier = Window.partitionBy(key, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    that_day = F.sum(amount).over(earlier)
    before = F.when(that_day.isNull(), F.col("_carried")).otherwise(that_day + F.coalesce("_carried", F.lit(0)))
    return (
        days.withColumn("total_before", before)
        .withColumn("total", F.coalesce("total_before", F.lit(0)) + F.col(amount))
        .drop("_day", "_carried")
    )


def with_latest(df: DataFrame, key: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not NULL among each row and those before it within ``key``.

    ``order`` begins with a timestamp.
    """
    valued = df.withColumn("_value", value)
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    days = _with_days(
        valued, key, order[0], F.max_by("_value", place),
        lambda w: F.last("_total", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    )
    so_far = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.coalesce(F.last("_value", ignorenulls=True).over(so_far), F.col("_carried"))
    return days.withColumn(name, latest).drop("_day", "_carried", "_value")
