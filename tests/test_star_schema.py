"""The star schema holds every movement once, at the price its product had at that time."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from larder.functions import utc_day
from larder.plans import history_queries as hq
from larder.plans.layers import feed_layers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_movements_are_tied_to_the_version_and_warehouse_of_their_time(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    versions = {}
    for v in hq.dim_product_daily_batches(spark, tables).collect():
        versions.setdefault(v["product_id"], []).append(v)
    countries = {r[0]: r[1] for r in spark.read.parquet(f"{tables}/warehouse_list.parquet").collect()}
    got = {r["event_id"]: r for r in hq.dashboard_star_schema(spark, tables).collect()}
    moved = feed_layers(spark, tables).clean.filter("event_type = 'inventory_movement'").collect()
    assert len(moved) == len(got) > 0
    for e in moved:
        row, at = got[e["event_id"]], e["event_ts"]
        assert [row[c] for c in ("product_id", "warehouse_id", "movement_type", "quantity_change", "event_ts")] == [
            e[c] for c in ("product_id", "warehouse_id", "movement_type", "quantity_change", "event_ts")
        ]
        assert row["country"] == countries.get(e["warehouse_id"])
        found = [v for v in versions.get(e["product_id"], ()) if at and v["effective_start_ts"] <= at < v["effective_end_ts"]]
        price = found[0]["unit_price"] if found else None
        assert row["version_start_ts"] == (found[0]["effective_start_ts"] if found else None)
        assert row["unit_price"] == price or math.isnan(price)
        if price is None or math.isnan(price) or e["quantity_change"] is None:
            assert row["movement_value"] is None
        else:
            assert row["movement_value"] == e["quantity_change"] * price


def test_sales_facts_add_up_to_the_daily_sales(spark, small_tables):
    facts = hq.dashboard_star_schema(spark, small_tables).filter("movement_type = 'SALE' AND event_ts IS NOT NULL")
    summed = facts.groupBy(utc_day(F.col("event_ts")).alias("day"), "warehouse_id").agg(-F.coalesce(F.sum("movement_value"), F.lit(0.0)))
    expected = {(r[0], r[1]): r["sales_value"] for r in hq.sales_value_daily(spark, small_tables).collect()}
    assert {(r[0], r[1]): r[2] for r in summed.collect()} == pytest.approx(expected)
