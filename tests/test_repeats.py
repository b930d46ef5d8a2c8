"""Repeated keys are settled exactly, and only their rows are moved."""

from __future__ import annotations

from datetime import timedelta

import pytest

from larder.operators.bronze import bronze_from_feed
from larder.operators.quality import clean_events, flag_events, valid_events
from larder.operators.repeats import keep_new
from larder.schemas import CLEAN, FEED
from larder.sources.store import BatchAppendTable
from larder.streaming import jobs as J
from tests.helpers import T0, movement, record


@pytest.fixture
def batches(spark):
    """Two deliveries with records landed twice, ids sent again within a delivery and ids sent again later."""
    first = [record(movement(event_id=f"a{i}", qty=i), i, ts=T0) for i in range(40)]
    first += [first[3], record(movement(event_id="a5", qty=-1), 50, ts=T0 + timedelta(hours=1))]
    second = [record(movement(event_id=f"b{i}", qty=i), 100 + i, ts=T0 + timedelta(days=1)) for i in range(40)]
    second += [first[7], record(movement(event_id="a9", qty=-1), 150, ts=T0 + timedelta(days=1))]
    return [spark.createDataFrame(rows, FEED) for rows in (first, second)]


def _rows(df):
    return sorted(map(str, df.drop("ingestion_timestamp").collect()))


def test_only_rows_that_occur_again_are_compared(spark):
    batch = spark.createDataFrame([(f"e{i % 1000}" if i < 1003 else f"s{i}", i) for i in range(2000)], "id string, n int")
    stored = spark.createDataFrame([(f"s{i}",) for i in range(1995, 3000)], "id string")
    compared = []

    def smallest(rows):
        compared.append(rows.count())
        return rows.groupBy("id").min("n").toDF("id", "n")

    kept = keep_new(batch, stored, ["id"], smallest)
    assert sorted(r["n"] for r in kept.collect()) == [*range(1000), *range(1003, 1995)]
    assert compared[0] < 50


def test_large_batches_give_the_same_tables(spark, tmp_path, batches):
    bronze, clean = str(tmp_path / "bronze"), str(tmp_path / "clean")
    land, keep = J.bronze_batch_writer(spark, bronze, large=0), J.clean_batch_writer(spark, clean, bronze, large=0)
    for at, feed in enumerate(batches):
        land(feed, at)
        keep(valid_events(flag_events(BatchAppendTable(spark, bronze).read(numbered=True).filter(f"batch_id = {at}"))), at)
    expected = bronze_from_feed(batches[0].unionByName(batches[1]))
    assert _rows(BatchAppendTable(spark, bronze).read()) == _rows(expected)
    assert _rows(BatchAppendTable(spark, clean).read(schema=CLEAN)) == _rows(clean_events(flag_events(expected)))
