"""Queries whose result plain SQL cannot state, checked by round trips, bounds and batch twins."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from larder.functions import utc_day
from larder.operators.bronze import bronze_from_feed
from larder.plans import check_queries as kq
from larder.plans import feed_queries as fq
from larder.schemas import PAYLOAD_FIELDS
from larder.streaming import queries as sq


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _same_rows(a, b, drop=("ingestion_timestamp",)):
    cols = [c for c in a.columns if c not in drop]
    assert a.count() == b.count()
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_encoded_feed_decodes_to_the_same_events(spark, tables):
    bronze = fq.bronze_ingest(spark, tables)
    encoded = fq.encode_events(spark, tables)
    republished = encoded.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("stock-events").alias("topic"),
        "partition", "offset",
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    decoded = bronze_from_feed(republished)
    key = ["partition", "offset"]
    left = bronze.select(*key, *PAYLOAD_FIELDS)
    right = decoded.select(*key, *PAYLOAD_FIELDS)
    # NaN equals NaN under Spark's comparison, so exceptAll compares prices exactly.
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    keys = encoded.join(bronze.select(*key, "product_id"), key)
    assert keys.filter(F.col("key") != F.coalesce("product_id", F.lit("unknown"))).count() == 0


def test_approximate_daily_distinct_ids_are_within_five_percent(spark, tables):
    approx = fq.approx_daily_distinct_events(spark, tables)
    exact = fq.bronze_ingest(spark, tables).groupBy(utc_day(F.col("kafka_timestamp")).alias("day")).agg(
        F.count_distinct("event_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    rows = approx.join(exact, "day").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r["total_rows"] == r["rows"]
        assert abs(r["approx_distinct_event_ids"] - r["exact"]) <= 0.05 * r["exact"]
        assert math.isclose(r["approx_duplicate_share"], 1 - r["approx_distinct_event_ids"] / r["total_rows"])


def test_streamed_layers_equal_the_batch_layers(spark, smallest):
    _same_rows(sq.stream_bronze(spark, smallest), fq.bronze_ingest(spark, smallest))
    _same_rows(sq.stream_quarantine(spark, smallest), fq.silver_quarantine(spark, smallest))
    _same_rows(sq.silver_rebuild_from_bronze(spark, smallest), fq.silver_quarantine(spark, smallest))


def test_watermarked_clean_stream_keeps_valid_rows_once_per_id(spark, smallest):
    streamed = sq.stream_clean(spark, smallest)
    valid = fq.event_validation_flags(spark, smallest).filter(~F.col("is_invalid"))
    assert streamed.groupBy("event_id").count().filter("count > 1").count() == 0
    assert streamed.join(valid, ["partition", "offset"], "left_anti").count() == 0
    assert streamed.select("event_id").distinct().count() == valid.select("event_id").distinct().count()


def test_reparsed_bronze_keeps_every_value_and_adds_channel(spark, smallest):
    reparsed = sq.reparse_bronze(spark, smallest)
    bronze = fq.bronze_ingest(spark, smallest)
    shared = ["partition", "offset", *PAYLOAD_FIELDS, "raw_json", "kafka_timestamp"]
    _same_rows(reparsed.select(*shared), bronze.select(*shared))
    with_channel = reparsed.filter(F.col("channel").isNotNull()).count()
    assert with_channel == bronze.filter(F.col("raw_json").contains('"channel"')).count()


def test_check_report_agrees_with_the_individual_checks(spark, smallest):
    report = {r["check_name"]: (r["violations"], r["passed"]) for r in kq.check_report(spark, smallest).collect()}
    assert len(report) == 18
    assert report["unique.clean.event_id"][0] == kq.check_unique_event_id(spark, smallest).count()
    assert report["accepted_values.clean.event_type"][0] == kq.check_accepted_event_types(spark, smallest).count()
    assert report["movement_types_are_known"][0] == kq.check_unknown_movement_types(spark, smallest).count()
    assert report["restock_never_negative"][0] == kq.check_negative_restocks(spark, smallest).count()
    assert report["reconciliation"][0] == kq.check_reconciliation(spark, smallest).count() == 1
    nulls = {f"not_null.{r['table_name']}.{r['column_name']}": r["violations"] for r in kq.check_not_null(spark, smallest).collect()}
    for name, violations in nulls.items():
        assert report[name][0] == violations
    assert all(passed == (violations == 0) for violations, passed in report.values())
