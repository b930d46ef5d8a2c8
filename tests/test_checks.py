"""Checks fire on damaged tables; the overlap check equals a brute-force pairing."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from larder.operators import checks
from larder.operators.audits import layer_totals
from larder.schemas import DIMENSION

UTC = timezone.utc
BASE = datetime(2026, 1, 1, tzinfo=UTC)


def _dim(spark, rows):
    return spark.createDataFrame(rows, DIMENSION)


def _brute_overlaps(rows):
    out = []
    for a in rows:
        for b in rows:
            if a is b or a[0] != b[0]:
                continue
            if a[3] != b[3] and a[3] < b[4] and b[3] < a[4]:
                out.append(a[0])
    return sorted(out)


def test_overlap_check_equals_brute_force_on_random_histories(spark):
    rng = random.Random(7)
    rows = []
    for p in range(12):
        for _ in range(rng.randint(1, 9)):
            s = BASE + timedelta(hours=rng.randint(0, 30))
            e = s + timedelta(hours=rng.randint(-3, 12))  # includes inverted and empty intervals
            rows.append((f"p{p}", "X", 1.0, s, e, rng.random() < 0.5))
    rows += rows[:5]  # rows stored twice
    got = sorted(r["product_id"] for r in checks.overlapping_versions(_dim(spark, rows)).collect())
    assert got == _brute_overlaps(rows)
    rows += [(f"p{p}", "X", 1.0, BASE + timedelta(hours=p), None, True) for p in range(12)] + [(None, "X", 1.0, *r[3:5], True) for r in rows[:9]]
    assert checks.overlap_total(_dim(spark, rows)).collect() == [(len(got),)]
    assert checks.overlap_total(_dim(spark, [])).collect() == [(0,)]


def test_overlap_check_misses_equal_starts_and_passes_touching_intervals(spark):
    t1, t2, t3 = BASE + timedelta(days=1), BASE + timedelta(days=2), BASE + timedelta(days=3)
    dim = _dim(spark, [
        ("a", "X", 1.0, BASE, t2, False), ("a", "X", 2.0, t1, t3, True),  # overlap: two rows
        ("b", "X", 1.0, BASE, t2, False), ("b", "X", 2.0, BASE, t3, True),  # equal starts: none
        ("c", "X", 1.0, BASE, t1, False), ("c", "X", 2.0, t1, t3, True),  # touching: none
    ])
    assert sorted(r[0] for r in checks.overlapping_versions(dim).collect()) == ["a", "a"]


def test_version_gaps_report_gaps_inversions_and_shared_starts(spark):
    t1, t2, t3 = BASE + timedelta(days=1), BASE + timedelta(days=2), BASE + timedelta(days=3)
    dim = _dim(spark, [
        ("g", "X", 1.0, BASE, t1, False), ("g", "X", 2.0, t2, t3, True),
        ("i", "X", 1.0, t2, t1, True),
        ("e", "X", 1.0, BASE, t1, False), ("e", "X", 1.0, BASE, t1, False), ("e", "X", 2.0, t1, t3, True),
    ])
    got = sorted((r["product_id"], r["issue"], r["at"].replace(tzinfo=UTC)) for r in checks.version_gaps(dim).collect())
    assert got == [("e", "equal_start", BASE), ("g", "gap", t1), ("i", "inverted", t2)]


def test_one_current_per_product_reports_zero_and_two(spark):
    dim = _dim(spark, [
        ("ok", "X", 1.0, BASE, BASE, True),
        ("none", "X", 1.0, BASE, BASE, False),
        ("two", "X", 1.0, BASE, BASE, True), ("two", "X", 1.0, BASE, BASE, True),
    ])
    got = sorted(tuple(r) for r in checks.one_current_per_product(dim).collect())
    assert got == [("none", 0), ("two", 2)]


def test_movement_type_and_restock_checks(spark):
    clean = spark.createDataFrame(
        [("1", "inventory_movement", "LOST", 5), ("2", "inventory_movement", None, 5),
         ("3", "inventory_movement", "sale", -1), ("4", "price_update", "LOST", None),
         ("5", "inventory_movement", "RESTOCK", -4), ("6", "inventory_movement", "RESTOCK", None)],
        "event_id string, event_type string, movement_type string, quantity_change int",
    )
    assert sorted(r[0] for r in checks.unknown_movement_types(clean).collect()) == ["1", "3"]
    assert [r[0] for r in checks.negative_restocks(clean).collect()] == ["5"]


def test_reconciliation_fires_on_one_removed_duplicate(spark):
    bronze = spark.range(2)
    clean = spark.range(1)
    quarantined = spark.range(0)
    assert [tuple(r) for r in checks.reconcile(bronze, clean, quarantined).collect()] == [(2, 1, 0)]
    assert checks.reconcile(spark.range(1), clean, quarantined).count() == 0
    assert layer_totals(bronze, clean, quarantined).count() == 1


def test_check_report_counts_violations(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "event_id string")
    report = checks.check_report(
        [("unique", checks.unique(df, "event_id"))], checks.null_counts(df, "clean", ["event_id"])
    )
    got = {r["check_name"]: (r["violations"], r["passed"]) for r in report.collect()}
    assert got == {"not_null.clean.event_id": (1, False), "unique": (1, False)}


def test_not_null_returns_the_null_rows(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "event_id string, n int")
    assert sorted(r["n"] for r in checks.not_null(df, "event_id").collect()) == [2, 3]
    assert checks.accepted_values(spark.createDataFrame([("audit",), ("price_update",), (None,)], "event_type string"),
                                  "event_type").collect()[0]["event_type"] == "audit"


def test_overlaps_of_one_product_with_thousands_of_versions(spark):
    """Each version lasts a little longer than the step to the next one, several a day and over many days."""
    versions = spark.range(6000).select(
        F.lit("p").alias("product_id"),
        F.timestamp_seconds(1_700_000_000 + F.col("id") * 9_000).alias("effective_start_ts"),
        F.timestamp_seconds(1_700_000_000 + F.col("id") * 9_000 + 9_001).alias("effective_end_ts"),
    )
    assert checks.overlapping_versions(versions).count() == checks.overlap_total(versions).first()[0] == 2 * 5999
    assert checks.version_gaps(versions).count() == 0
    without_every_seventh = versions.filter("(unix_seconds(effective_start_ts) - 1700000000) / 9000 % 7 <> 0")
    assert checks.version_gaps(without_every_seventh).count() == 856
