"""Type-2 price history of products (the price dimension).

A version is a row ``product_id, product_description, unit_price,
effective_start_ts, effective_end_ts, is_current`` valid over the half-open
interval [start, end).  One step applies a batch of price updates:

1. take each product's latest update in the batch (largest event time, ties to
   the later arrival); updates without an event time are ignored;
2. every current version of that product that started at or before the
   update and whose price differs NULL-safely (NaN equals NaN) is closed at
   the update's event time;
3. a product left with no current version gets a new open version carrying the
   update's description and price.

The step is a pure function of (dimension, batch): rows are joined on
``product_id`` only, so both sides shuffle once by product and no key can
fan out.  Applying the same batch twice changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import OPEN_END, SEED_START
from larder.functions import constant_timestamp, parse_decimal_text, utc_day
from larder.operators.quality import keep_first
from larder.operators.sliced_windows import with_latest, with_neighbour
from larder.schemas import DIMENSION_COLUMNS


def seed_dimension(
    catalogue: DataFrame,
    start: datetime = SEED_START,
    open_end: datetime = OPEN_END,
    price_is_text: bool = True,
) -> DataFrame:
    """One open, current version per catalogue row.

    Codes and descriptions are kept as written (padding and NULLs included).
    A price written as text is read as a plain decimal number; junk gives NULL.
    """
    price = F.col("unit_price")
    return catalogue.select(
        F.col("StockCode").alias("product_id"),
        F.col("description").alias("product_description"),
        (parse_decimal_text(price) if price_is_text else price.cast("double")).alias("unit_price"),
        constant_timestamp(start).alias("effective_start_ts"),
        constant_timestamp(open_end).alias("effective_end_ts"),
        F.lit(True).alias("is_current"),
    )


def price_updates(clean: DataFrame) -> DataFrame:
    """Clean price updates that carry a new price."""
    return clean.filter(
        (F.col("event_type") == "price_update") & F.col("new_price").isNotNull()
    )


def latest_price_update(updates: DataFrame) -> DataFrame:
    """Each product's newest update with an event time; ``new_price`` becomes ``unit_price``.

    Ties on event time go to the later arrival (broker time, partition,
    offset).  The top-1 window is limited per partition before the shuffle, so
    a product that carries a large share of all updates stays cheap.
    """
    timed = updates.filter(F.col("event_ts").isNotNull()).select(
        "product_id", "product_description", "new_price", "event_ts",
        "kafka_timestamp", "partition", "offset",
    )
    newest_first = [F.desc(c) for c in ("event_ts", "kafka_timestamp", "partition", "offset")]
    return keep_first(timed, ["product_id"], newest_first).select(
        "product_id",
        "product_description",
        F.col("new_price").alias("unit_price"),
        "event_ts",
    )


def scd2_changes(dimension: DataFrame, latest: DataFrame, open_end: datetime = OPEN_END,
                 skip_stale: bool = True):
    """Apply one step and return ``(updated_rows, closed_rows, opened_rows)``.

    ``updated_rows`` is every existing row after the step (closed ones with
    their new end), ``closed_rows`` those the step closed and ``opened_rows``
    the new current versions.  With ``skip_stale=False`` an update older than
    the current version still closes it (ending it before it started) and
    becomes current, which is how an unguarded merge behaves.
    """
    u = latest.select(
        "product_id",
        F.col("product_description").alias("_u_description"),
        F.col("unit_price").alias("_u_price"),
        F.col("event_ts").alias("_u_ts"),
    )
    joined = dimension.join(u, "product_id", "left")
    started = (F.col("effective_start_ts") <= F.col("_u_ts")) if skip_stale else F.lit(True)
    closes = (
        F.col("is_current")
        & F.col("_u_ts").isNotNull()
        & started
        & ~F.col("unit_price").eqNullSafe(F.col("_u_price"))
    )
    marked = joined.withColumn("_closes", F.coalesce(closes, F.lit(False)))
    updated = marked.select(
        "product_id",
        "product_description",
        "unit_price",
        "effective_start_ts",
        F.when(F.col("_closes"), F.col("_u_ts")).otherwise(F.col("effective_end_ts")).alias(
            "effective_end_ts"
        ),
        (F.col("is_current") & ~F.col("_closes")).alias("is_current"),
        "_closes",
    )
    # Products that still have a current version after the step.  The
    # distinct runs after the join (usually a broadcast of the one-row-per-
    # product update side) and combines partially before its shuffle, so a
    # product with a long history reaches the anti-join as a single row.
    still_current = updated.filter(F.col("is_current")).select("product_id").distinct()
    opened = latest.join(still_current, "product_id", "left_anti").select(
        "product_id",
        "product_description",
        "unit_price",
        F.col("event_ts").alias("effective_start_ts"),
        constant_timestamp(open_end).alias("effective_end_ts"),
        F.lit(True).alias("is_current"),
    )
    closed = updated.filter(F.col("_closes")).select(*DIMENSION_COLUMNS)
    return updated.select(*DIMENSION_COLUMNS), closed, opened


def scd2_apply(dimension: DataFrame, updates: DataFrame, open_end: datetime = OPEN_END,
               skip_stale: bool = True) -> DataFrame:
    """The dimension after applying one batch of (clean) price updates."""
    return scd2_apply_latest(
        dimension, latest_price_update(price_updates(updates)), open_end, skip_stale
    )


def scd2_apply_latest(dimension: DataFrame, latest: DataFrame, open_end: datetime = OPEN_END,
                      skip_stale: bool = True) -> DataFrame:
    """The dimension after one step, given at most one latest update per product.

    ``latest`` has ``product_id, product_description, unit_price, event_ts``
    (see :func:`latest_price_update`).
    """
    updated, _, opened = scd2_changes(dimension.select(*DIMENSION_COLUMNS), latest, open_end, skip_stale)
    return updated.unionByName(opened)


def repaired_history(versions: DataFrame, open_end: datetime = OPEN_END) -> DataFrame:
    """A history without gaps, overlaps or missing current versions.

    Of versions with the same start, the one that lasted longest stays.  Each
    version then ends where the product's next one starts; the last stays open
    and is the current one, even if it was stored as closed.  No product and no
    start is lost, and repairing a sound history changes nothing.
    """
    longest = F.max(F.struct("effective_end_ts", "is_current", "unit_price", "product_description")).alias("v")
    kept = versions.groupBy("product_id", "effective_start_ts").agg(longest)
    start = "effective_start_ts"
    return with_neighbour(kept, "product_id", [start], start, "next_start", ahead=True).select(
        "product_id", "v.product_description", "v.unit_price", "effective_start_ts",
        F.coalesce("next_start", constant_timestamp(open_end)).alias("effective_end_ts"),
        F.col("next_start").isNull().alias("is_current"),
    )


def stale_updates(updates: DataFrame, current: DataFrame) -> DataFrame:
    """Updates older than their product's current version, per product and broker day.

    ``updates`` has ``product_id, broker_day, event_ts``; ``current`` the start of
    the current version each day began with: ``product_id, broker_day,
    current_start_ts``.  ``day_skipped`` tells that no newer update came that day.
    """
    stale = F.col("event_ts") < F.col("current_start_ts")
    return (
        updates.join(current, ["product_id", "broker_day"])
        .groupBy("product_id", "broker_day")
        .agg(
            F.count_if(stale).alias("stale_updates"),
            F.max(F.when(stale, F.col("event_ts"))).alias("newest_stale_ts"),
            F.max("current_start_ts").alias("current_start_ts"),
            F.bool_and(stale).alias("day_skipped"),
        )
        .filter("stale_updates > 0")
    )


def lasting_versions(dimension: DataFrame) -> DataFrame:
    """Versions that were in force for some time; one replaced at its own start never was."""
    return dimension.filter("effective_start_ts < effective_end_ts")


def with_version(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """``events`` with ``version``, the version of their product in force at ``event_ts``, or NULL.

    The versions of a product do not overlap.  Each event takes the latest
    version that had started, so no event is paired with every version of its
    product, and a busy product is spread over tasks by day.
    """
    version = F.struct("unit_price", "effective_start_ts", "effective_end_ts")
    started = lasting_versions(dimension).filter("product_id IS NOT NULL").select(
        "product_id", F.col("effective_start_ts").alias("at"), F.lit(0).alias("kind"), version.alias("started")
    )
    happened = events.select(
        "product_id", F.col("event_ts").alias("at"), F.lit(1).alias("kind"), F.struct("*").alias("event")
    )
    both = happened.unionByName(started, allowMissingColumns=True)
    found = with_latest(both, "product_id", ["at", "kind"], F.col("started"), "version").filter("kind = 1")
    in_force = F.when(F.col("at") < F.col("version.effective_end_ts"), F.col("version"))
    return found.select("event.*", in_force.alias("version"))


def dated_prices(seed: DataFrame, clean: DataFrame) -> DataFrame:
    """The price of every product at each time one was set, by the seed or by an update.

    Of several at the same time an update counts before the seed, and among
    updates the one that arrived last.
    """
    arrival = ["kafka_timestamp", "partition", "offset"]
    timed = price_updates(clean).filter("event_ts IS NOT NULL").select(
        "product_id", "product_description", F.col("new_price").alias("unit_price"),
        F.col("event_ts").alias("effective_start_ts"), *arrival,
    )
    seeded = seed.select("product_id", "product_description", "unit_price", "effective_start_ts")
    prices = timed.unionByName(seeded, allowMissingColumns=True)
    last_first = [F.desc_nulls_last(c) for c in arrival]
    return keep_first(prices, ["product_id", "effective_start_ts"], last_first).drop(*arrival)


def price_changes(prices: DataFrame, open_end: datetime = OPEN_END) -> DataFrame:
    """The prices that differ from the one before them, as open versions; NULL equals NULL and NaN equals NaN."""
    compared = with_neighbour(
        prices.withColumn("price", F.struct("unit_price")), "product_id", ["effective_start_ts"], "price", "before"
    )
    is_first = F.col("before").isNull()
    return compared.filter(is_first | ~F.col("unit_price").eqNullSafe(F.col("before.unit_price"))).select(
        "product_id", "product_description", "unit_price", "effective_start_ts",
        constant_timestamp(open_end).alias("effective_end_ts"), F.lit(True).alias("is_current"),
    )


def sales_value_daily(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sales per UTC day and warehouse, each valued at the price in force when it happened.

    Late sales count on the day they happened.  Sales without a price (no
    version at that time, or a NULL or NaN price) count as units, not as value.
    """
    sales = clean.filter("event_type = 'inventory_movement' AND movement_type = 'SALE' AND event_ts IS NOT NULL").select(
        "product_id", "warehouse_id", "event_ts", (-F.coalesce("quantity_change", F.lit(0)).cast("long")).alias("units")
    )
    price = F.nanvl("version.unit_price", F.lit(None))
    valued = with_version(sales, dimension).withColumn("price", price)
    return valued.groupBy(utc_day(F.col("event_ts")).alias("sale_day"), "warehouse_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("units").alias("units_sold"),
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("sales_value"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("units"))), F.lit(0)).alias("unpriced_units"),
    )


def versions_as_of(dimension: DataFrame, at: datetime) -> DataFrame:
    """Versions valid at an instant: start <= at < end."""
    t = constant_timestamp(at) if at.microsecond == 0 else F.lit(at)
    return dimension.filter(
        (F.col("effective_start_ts") <= t) & (t < F.col("effective_end_ts"))
    ).select("product_id", "product_description", "unit_price")


def current_prices(dimension: DataFrame) -> DataFrame:
    """Each product's current version and when its price took effect."""
    return dimension.filter(F.col("is_current")).select(
        "product_id", "product_description", "unit_price", "effective_start_ts"
    )


def version_stats(dimension: DataFrame) -> DataFrame:
    """Rows, distinct products and current rows of the dimension."""
    return dimension.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.col("is_current")).alias("current_rows"),
    )


def seed_stats(dimension: DataFrame) -> DataFrame:
    """Rows and current rows of a freshly seeded dimension."""
    return dimension.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"),
    )


def multi_version_products(dimension: DataFrame) -> DataFrame:
    """Products with more than one version, with their version count."""
    return (
        dimension.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def products_with_history(dimension: DataFrame) -> DataFrame:
    """All versions of products that have more than one (a semi-join on product)."""
    return dimension.join(
        multi_version_products(dimension).select("product_id"), "product_id", "left_semi"
    ).select(*DIMENSION_COLUMNS)


def price_history_page(dimension: DataFrame, limit: int) -> DataFrame:
    """The first rows of the history in product and start order (a bounded top-k)."""
    return products_with_history(dimension).orderBy(
        "product_id",
        "effective_start_ts",
        "effective_end_ts",
        F.col("unit_price").asc_nulls_first(),
        F.col("product_description").asc_nulls_first(),
        "is_current",
    ).limit(limit)
