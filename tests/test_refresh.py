"""Daily refreshes, tables readable by name, drifted payloads and raw retail extracts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from larder.operators.audits import payload_schema_drift
from larder.operators.history import repaired_history
from larder.plans.history_queries import apply_batches
from larder.operators.history import latest_price_update, price_updates, seed_dimension
from larder.plans.lakehouse import Lakehouse
from larder.plans.layers import layers_from_bronze
from larder.operators.bronze import bronze_from_feed
from larder.schemas import DIMENSION, FEED, STOCK
from larder.sources.store import SnapshotTable
from larder.streaming import jobs as J
from larder.streaming.refresh import refresh, refresh_log, register
from tests.helpers import T0, movement, price_update, record


def _rows(df):
    return sorted(map(str, df.drop("ingestion_timestamp").collect()))


def test_refreshes_log_what_they_add_and_equal_the_batch_layers(spark, tmp_path):
    day = timedelta(days=1)
    first = [record(movement(event_id=f"a{i}", qty=-i), i, ts=T0) for i in range(5)]
    first += [record(price_update(event_id="u1", new=12.0), 5, ts=T0), record(movement(event_id="x", product=None), 6, ts=T0)]
    second = [record(movement(event_id="a1", qty=-99), 7, ts=T0 + day), record(movement(event_id="b", qty=500), 8, ts=T0 + day)]
    second += [record(price_update(event_id="u2", new=13.0, when=T0 + day), 9, ts=T0 + day)]
    catalogue = spark.createDataFrame([("p1", "MUG", "10.0")], "StockCode string, description string, unit_price string")
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    days = [T0.date(), (T0 + day).date()]
    for run_day, records in zip(days, (first, second)):
        spark.createDataFrame(records, FEED).write.mode("append").parquet(landing)
        for _ in range(2):  # a run started again adds nothing
            refresh(spark, J.read_feed_stream(spark, landing), catalogue, lake, run_day)
    log = {r["run_day"]: tuple(r)[1:] for r in refresh_log(spark, lake).collect()}
    assert log == {days[0]: (7, 1, 6, 0, 1, 1, 1, 1), days[1]: (3, 0, 2, 1, 1, 1, 1, 0)}

    register(spark, lake, prefix="refreshed_")
    expected = layers_from_bronze(bronze_from_feed(spark.createDataFrame(first + second, FEED)))
    assert _rows(spark.table("refreshed_bronze.inventory_events_raw")) == _rows(expected.bronze)
    assert _rows(spark.table("refreshed_silver.inventory_events")) == _rows(expected.clean)
    assert _rows(spark.table("refreshed_gold.stock_levels")) == _rows(expected.stock)
    assert _rows(spark.table("refreshed_gold.low_stock_alerts")) == _rows(expected.alerts)
    assert _rows(spark.table("refreshed_gold.quarantine_summary")) == _rows(expected.summary)
    daily = SnapshotTable(spark, str(tmp_path / "daily"))
    daily.commit(seed_dimension(catalogue), 0)
    batches = [latest_price_update(price_updates(layers_from_bronze(bronze_from_feed(spark.createDataFrame(r, FEED))).clean)) for r in (first, second)]
    assert _rows(spark.table("refreshed_gold.dim_product")) == _rows(apply_batches(daily, list(enumerate(batches, 1))))


def test_drift_counts_every_type_of_a_field_once_per_record(spark):
    raw = ['{"a": 1, "a": "x", "a": 2}', '{"a": NaN, "new_price": "1"}', '{"\\u0061": {"b": [1]}, "c": [], "d": true, "e": null}',
           '{"a": 1', "[1]", '{"a": 1} x', "{}", "", None, '{"quantity_change": 123456789012345678901234567890.5}']
    sent = spark.createDataFrame([(r, T0) for r in raw], "raw_json string, kafka_timestamp timestamp")
    got = {(r["field"], r["json_type"]): (r["declared_type"], r["record_count"]) for r in payload_schema_drift(sent).collect()}
    assert got == {
        ("a", "number"): (None, 2), ("a", "string"): (None, 1), ("a", "object"): (None, 1), ("c", "array"): (None, 1),
        ("d", "boolean"): (None, 1), ("e", "null"): (None, 1), ("new_price", "string"): ("number", 1),
        ("quantity_change", "number"): ("number", 1),
    }


def test_a_repaired_history_is_left_alone(spark):
    end = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    rows = [("p", None, None, T0, end, True), ("p", "b", float("nan"), T0, end, True), ("p", "c", 2.0, T0 + timedelta(days=3), T0, False),
            ("p", "c", 1.0, T0 + timedelta(days=1), T0 + timedelta(days=2), False), ("q", "d", 1.0, T0, T0, False)]
    once = repaired_history(spark.createDataFrame(rows, DIMENSION))
    assert [r["product_description"] for r in once.orderBy("product_id", "effective_start_ts").collect()] == ["b", "c", "c", "d"]
    assert _rows(repaired_history(once)) == _rows(once)


def test_opening_a_stored_table_starts_no_job(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    lake.stock_snapshots(spark).commit(spark.createDataFrame([], STOCK), 0)
    spark.sparkContext.setJobGroup("opening", "opening a table")
    try:
        assert lake.stock_snapshots(spark).read().schema == STOCK
        assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("opening"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
