"""Jobs that keep a table or a view return what was stored."""

from __future__ import annotations

import pytest

from larder.plans import feed_queries as fq
from larder.plans import history_queries as hq
from larder.plans.batch_build import seed_if_absent
from larder.plans.workspace import new_run_folder
from larder.sources.store import BatchAppendTable, SnapshotTable


@pytest.mark.parametrize("job,table", [
    (fq.bronze_ingest, "bronze/inventory_events_raw"),
    (fq.silver_quarantine, "silver/inventory_events_quarantine"),
    (fq.silver_clean, "silver/inventory_events"),
    (fq.stock_levels, "gold/stock_levels"),
    (fq.low_stock_alerts, "gold/stock_levels"),
    (fq.quarantine_summary, "silver/inventory_events_quarantine"),
    (hq.dim_product_seed, "gold/dim_product"),
])
def test_job_reads_back_its_table(spark, small_tables, job, table):
    files = job(spark, small_tables).inputFiles()
    assert files and all(f"{table}/batch_id=0/" in f for f in files)


def test_marts_are_views(spark, small_tables):
    for job in (fq.low_stock_alerts, fq.quarantine_summary):
        assert spark.table(job.__name__).count() == job(spark, small_tables).count() > 0


def test_an_existing_dimension_is_not_seeded_again(spark):
    first, second = (
        spark.createDataFrame([(code, "mug", "1")], "StockCode string, description string, unit_price string") for code in "ab"
    )
    snapshots = SnapshotTable(spark, new_run_folder(spark, "seed") + "/dim_product")
    for catalogue in (first, second):
        assert [r["product_id"] for r in seed_if_absent(snapshots, catalogue).read().collect()] == ["a"]


def test_a_retried_batch_adds_nothing(spark):
    table = BatchAppendTable(spark, new_run_folder(spark, "retry") + "/numbers")
    for _ in range(2):
        table.append(spark.range(3), 0)
    assert table.read().count() == 3
