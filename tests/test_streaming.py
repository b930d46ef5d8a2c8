"""Streams resume on their checkpoints and end equal to the batch jobs."""

from __future__ import annotations

import os
import time
from datetime import timedelta

import pytest

from larder.operators.bronze import bronze_from_feed
from larder.operators.quality import clean_events, flag_events, quarantine, valid_events
from larder.operators.stock import stock_levels, with_movements
from larder.plans.batch_build import build_all
from larder.plans.lakehouse import Lakehouse
from larder.schemas import BRONZE, CLEAN, FEED, QUARANTINE, STOCK_KEYS
from larder.sources.store import BatchAppendTable
from larder.streaming import jobs as J
from larder.streaming.queries import clean_table, rebuild_silver, run_chain
from tests.helpers import T0, movement, price_update, record


def _deliver(spark, landing, records):
    spark.createDataFrame(records, FEED).coalesce(1).write.mode("append").parquet(landing)


def _drop_time(df):
    return df.drop("ingestion_timestamp")


@pytest.fixture
def deliveries():
    day1 = [record(movement(event_id=f"a{i}", qty=-i, product=f"p{i % 3}"), i, ts=T0 + timedelta(minutes=i))
            for i in range(20)]
    day1.append(day1[3])                                       # a record landed twice
    day1.append(record(movement(event_id="bad", product=None), 50, ts=T0))
    day2 = [record(movement(event_id=f"b{i}", kind="RESTOCK", qty=i, product=f"p{i % 3}"), 100 + i,
                   ts=T0 + timedelta(days=1, minutes=i)) for i in range(10)]
    day2.append(record(movement(event_id="a1", qty=-77), 200, ts=T0 + timedelta(days=1)))  # retry of a1
    day2.append(record(price_update(event_id="u1"), 201, ts=T0 + timedelta(days=1)))
    return day1, day2


def test_chain_resumes_and_matches_batch(spark, tmp_path, deliveries):
    day1, day2 = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    run_chain(spark, J.read_feed_stream(spark, landing), lake)
    _deliver(spark, landing, day2)
    run_chain(spark, J.read_feed_stream(spark, landing), lake)
    run_chain(spark, J.read_feed_stream(spark, landing), lake)   # restart with no new input

    batch_bronze = bronze_from_feed(spark.createDataFrame(day1 + day2, FEED))
    flagged = flag_events(batch_bronze)
    stored_bronze = J.stored_rows(spark, lake.bronze, BRONZE)
    assert stored_bronze.count() == batch_bronze.count() == len(day1) + len(day2) - 1
    assert _drop_time(stored_bronze).exceptAll(_drop_time(batch_bronze)).count() == 0
    stored_q = J.stored_rows(spark, lake.quarantine, QUARANTINE)
    assert _drop_time(stored_q).exceptAll(_drop_time(quarantine(flagged))).count() == 0
    assert stored_q.count() == 1
    stored_clean = clean_table(spark, lake)
    expected_clean = clean_events(flagged)
    assert stored_clean.count() == expected_clean.count()
    assert _drop_time(stored_clean).exceptAll(_drop_time(expected_clean)).count() == 0
    stock = lake.stock_snapshots(spark).read()
    assert stock.exceptAll(stock_levels(expected_clean)).count() == 0
    assert stock.count() == stock_levels(expected_clean).count()


def test_bronze_stream_rerun_adds_nothing(spark, tmp_path, deliveries):
    day1, _ = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    for _ in range(3):
        J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))
    assert J.stored_rows(spark, lake.bronze, BRONZE).count() == len(day1) - 1


def test_reparse_writes_a_new_table_and_leaves_bronze_alone(spark, tmp_path, deliveries):
    from larder.schemas import PAYLOAD_FIELDS, REPARSED

    day1, _ = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))
    before = J.stored_rows(spark, lake.bronze, BRONZE).collect()
    target = lake.table("bronze", "inventory_events_raw_v2")
    J.run(J.start_reparse(spark, lake, target))
    J.run(J.start_reparse(spark, lake, target))  # restart: nothing new
    reparsed = spark.read.schema(REPARSED).parquet(target)
    shared = ["partition", "offset", *PAYLOAD_FIELDS, "raw_json", "kafka_timestamp"]
    bronze_now = J.stored_rows(spark, lake.bronze, BRONZE)
    assert bronze_now.count() == len(before)
    assert reparsed.count() == len(before)
    assert reparsed.select(*shared).exceptAll(bronze_now.select(*shared)).count() == 0


def test_a_batch_that_fails_after_writing_is_redone_without_duplicates(spark, tmp_path, deliveries):
    """Crash the clean sink after it wrote its rows, before Spark commits the batch; then restart."""
    day1, day2 = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    _deliver(spark, landing, day2)
    J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))

    write = J.clean_batch_writer(spark, lake.clean)

    def crash_after_write(batch, batch_id):
        write(batch, batch_id)
        raise RuntimeError("simulated loss of the job after the write")

    bronze = J.read_table_stream(spark, lake.bronze, BRONZE)
    failing = (
        valid_events(flag_events(bronze)).writeStream.foreachBatch(crash_after_write)
        .option("checkpointLocation", lake.checkpoint("clean")).trigger(availableNow=True).start()
    )
    with pytest.raises(Exception):
        failing.awaitTermination()
    assert BatchAppendTable(spark, lake.clean).batches()  # the rows of the failed batch are on disk
    J.run(J.start_clean(spark, lake))                     # restart on the same checkpoint
    stored = BatchAppendTable(spark, lake.clean).read(schema=CLEAN)
    expected = clean_events(flag_events(bronze_from_feed(spark.createDataFrame(day1 + day2, FEED))))
    assert stored.count() == expected.count()
    assert _drop_time(stored).exceptAll(_drop_time(expected)).count() == 0


def test_stock_snapshot_of_a_retried_batch_is_not_rewritten(spark, tmp_path, deliveries):
    day1, _ = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    run_chain(spark, J.read_feed_stream(spark, landing), lake)
    snapshots = lake.stock_snapshots(spark)
    first = snapshots.read().collect()
    batch = snapshots.batches()[-1]
    assert not snapshots.commit(spark.createDataFrame([], snapshots.read().schema), batch)
    assert sorted(map(tuple, snapshots.read().collect())) == sorted(map(tuple, first))


def test_continuous_trigger_processes_new_files_until_stopped(spark, tmp_path, deliveries):
    day1, day2 = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    query = J.start_bronze(J.read_feed_stream(spark, landing), lake, J.Trigger(processing_time="1 second"))
    try:
        query.processAllAvailable()
        assert J.stored_rows(spark, lake.bronze, BRONZE).count() == len(day1) - 1
        _deliver(spark, landing, day2)
        query.processAllAvailable()
        assert J.stored_rows(spark, lake.bronze, BRONZE).count() == len(day1) + len(day2) - 1
    finally:
        query.stop()


def test_records_delivered_late_are_landed_once(spark, tmp_path, deliveries):
    day1, day2 = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    late = [r for r in day2 if r not in day1]
    old = [(*r[:5], r[5] - timedelta(days=9), *r[6:]) for r in late]
    for delivery in (day1, old, old):
        _deliver(spark, landing, delivery)
        J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))
    assert J.stored_rows(spark, lake.bronze, BRONZE).count() == len(day1) - 1 + len(late)


def test_stock_counts_a_retried_clean_batch_once(spark, tmp_path, deliveries):
    day1, _ = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))
    write = J.clean_batch_writer(spark, lake.clean)
    batch = valid_events(flag_events(J.stored_rows(spark, lake.bronze, BRONZE)))
    write(batch, 0)
    J.run(J.start_stock(spark, lake))
    write(batch, 0)  # the same micro-batch again, as after a lost job
    J.run(J.start_stock(spark, lake))
    expected = stock_levels(clean_events(flag_events(bronze_from_feed(spark.createDataFrame(day1, FEED)))))
    assert sorted(map(str, lake.stock_snapshots(spark).read().collect())) == sorted(map(str, expected.collect()))


def test_every_silver_rebuild_starts_anew(spark, tmp_path, deliveries):
    day1, _ = deliveries
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, day1)
    run_chain(spark, J.read_feed_stream(spark, landing), lake)
    expected = clean_events(flag_events(bronze_from_feed(spark.createDataFrame(day1, FEED))))
    for generation in (1, 2):
        assert rebuild_silver(spark, lake, register=True).generation == generation
        assert lake.current(spark).generation == generation
        assert spark.table("silver.inventory_events").columns == CLEAN.fieldNames()
        assert _drop_time(spark.table("silver.inventory_events")).exceptAll(_drop_time(expected)).count() == 0
        assert spark.table("silver.inventory_events").count() == expected.count()


def test_a_second_build_replaces_stock_and_keeps_prices(spark, tmp_path, deliveries):
    day1, day2 = deliveries
    lake = Lakehouse(str(tmp_path / "lake"))
    catalogue = spark.createDataFrame([], "StockCode string, description string, unit_price string")
    for records in (day1, day1 + day2, day1 + day2):
        feed = spark.createDataFrame(records, FEED)
        built = build_all(spark, feed, catalogue, lake, register=False)
        expected = stock_levels(clean_events(flag_events(bronze_from_feed(feed))))
        assert sorted(map(str, built.stock.collect())) == sorted(map(str, expected.collect()))
        versions = built.dimension.collect()
    assert sorted(map(str, versions)) == sorted(map(str, lake.dimension_snapshots(spark).read(before=3).collect()))


def test_counts_cover_every_batch_of_a_run(spark, tmp_path):
    """The session remembers two batches only, the run has one per file."""
    landing, lake = str(tmp_path / "landing"), Lakehouse(str(tmp_path / "lake"))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for hour in (0, 1, 9, 10, 2):
            _deliver(spark, landing, [record(movement(event_id=f"e{hour}", when=T0 + timedelta(hours=hour)), hour)])
            J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))
        counts = J.run_counted(spark, lambda: J.start_clean_watermarked(spark, lake, files_per_batch=1))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert counts == {"rows_read": 5, "rows_written": 4, "dropped_by_watermark": 1}


def test_old_files_reach_bronze(spark, tmp_path):
    """A delivery may carry a much older date than those before it."""
    landing = tmp_path / "landing"
    _deliver(spark, str(landing), [record(movement(event_id="e0"), 0)])
    ten_days_back = time.time() - 10 * 86400
    for file in landing.glob("*.parquet"):
        os.utime(file, (ten_days_back, ten_days_back))
    _deliver(spark, str(landing), [record(movement(event_id="e1"), 1)])
    lake = Lakehouse(str(tmp_path / "lake"))
    J.run(J.start_bronze(J.read_feed_stream(spark, str(landing)), lake))
    assert J.stored_rows(spark, lake.bronze, BRONZE).count() == 2


def test_stock_from_snapshots_keeps_sums_without_quantity_null(spark):
    events = "event_type string, quantity_change int, event_ts timestamp, " + ", ".join(f"{k} string" for k in STOCK_KEYS)
    rows = [("inventory_movement", q, T0, *[key] * 4) for key, q in (("a", None), ("a", None), ("b", None), ("b", 3), ("a", None), ("c", -1))]
    stock = None
    for at in range(0, len(rows), 2):
        stock = with_movements(stock, spark.createDataFrame(rows[at : at + 2], events))
    assert sorted(map(str, stock.collect())) == sorted(map(str, stock_levels(spark.createDataFrame(rows, events)).collect()))


def test_old_stock_and_new_movements_meet_in_one_shuffle(spark):
    events = "event_type string, quantity_change int, event_ts timestamp, " + ", ".join(f"{k} string" for k in STOCK_KEYS)
    stock = spark.createDataFrame([(*"abcd", 5, 1, T0)], ", ".join(f"{k} string" for k in STOCK_KEYS)
                                  + ", quantity_on_hand long, movement_count long, last_movement_ts timestamp")
    after = with_movements(stock, spark.createDataFrame([("inventory_movement", -2, T0 + timedelta(days=1), *"abcd")], events))
    assert [r[4:6] for r in after.collect()] == [(3, 2)]
    assert after._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange hashpartitioning") == 1


def test_small_deliveries_keep_their_state_in_few_partitions(spark, tmp_path, deliveries):
    lake, landing = Lakehouse(str(tmp_path / "lake")), str(tmp_path / "landing")
    _deliver(spark, landing, deliveries[0])
    J.run(J.start_bronze(J.read_feed_stream(spark, landing), lake))
    before, many = spark.conf.get("spark.sql.shuffle.partitions"), 2 * spark.sparkContext.defaultParallelism + 5
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        J.run(J.start_clean_watermarked(spark, lake))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(many)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = [p for p in (tmp_path / "lake/_checkpoints/clean/state/0").iterdir() if p.name.isdigit()]
    assert 0 < len(states) < many
