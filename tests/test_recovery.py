"""Recovered events leave quarantine, reach clean and stock, and are recovered once."""

from __future__ import annotations

from larder.operators.stock import stock_levels
from larder.plans.batch_build import build_feed_tables, build_stock, recover_quarantined
from larder.plans.lakehouse import Lakehouse
from larder.plans.workspace import new_run_folder
from larder.sources.store import SnapshotTable
from tests.helpers import feed, movement, record


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_recovered_events_move_once(spark):
    catalogue = spark.createDataFrame(
        [("p1", "MUG", "1"), ("p2", "JAR", "1"), ("p3", "JAR", "1"), ("p4", None, "1")],
        "StockCode string, description string, unit_price string",
    )
    nameless = [
        movement("e1", None), movement("e1", None, qty=-9), movement("e2", None, description="JAR"),
        movement("e3", None, description=None), movement("e4", None, kind="RESTOCK", qty=-999),
        movement("e5", None), movement("e6", None, description="MUG "),
    ]
    records = [record(m, i) for i, m in enumerate([*nameless, movement("e5", "p1", qty=4)])]
    lake = Lakehouse(new_run_folder(spark, "recovery"))
    _, before, clean = build_feed_tables(spark, feed(spark, records), lake)
    build_stock(spark, clean, lake)
    assert before.count() == 7

    found = recover_quarantined(spark, catalogue, lake).collect()
    assert [(r["event_id"], r["product_id"], r["quantity_change"]) for r in found] == [("e1", "p1", -3)]

    def stored():
        return [SnapshotTable(spark, path).read() for path in (lake.clean, lake.quarantine, lake.stock)]

    clean, left, stock = stored()
    assert {r["event_id"] for r in clean.collect()} == {"e1", "e5"}
    assert sorted(r["offset"] for r in left.collect()) == [1, 2, 3, 4, 5, 6]
    assert _rows(stock) == _rows(stock_levels(clean)) and stock.first()["quantity_on_hand"] == 1

    again = [_rows(df) for df in (clean, left, stock)]
    assert recover_quarantined(spark, catalogue, lake).count() == 0
    assert [_rows(df) for df in stored()] == again
