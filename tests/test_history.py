"""Type-2 steps on a one-product dimension, with hand-written expectations."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from larder.config import OPEN_END
from larder.operators.bronze import bronze_from_feed
from larder.operators.history import scd2_apply
from larder.operators.quality import clean_events, flag_events
from larder.schemas import DIMENSION
from larder.sources.store import SnapshotTable
from tests.helpers import feed, price_update, record

UTC = timezone.utc
T0 = datetime(2026, 1, 1, tzinfo=UTC)
T1 = datetime(2026, 3, 2, tzinfo=UTC)
T2 = datetime(2026, 3, 3, tzinfo=UTC)
END = OPEN_END


def _dim(spark, rows):
    return spark.createDataFrame(rows, DIMENSION)


def _updates(spark, items, start_offset=0):
    """Clean events from (price, time, product) triples; arrival follows list order."""
    records = [
        record(price_update(event_id=f"u{start_offset + i}", product=p, new=price, when=t), start_offset + i,
               ts=datetime(2026, 3, 10, tzinfo=UTC) + timedelta(seconds=start_offset + i))
        for i, (price, t, p) in enumerate(items)
    ]
    return clean_events(flag_events(bronze_from_feed(feed(spark, records))))


def _rows(df):
    return sorted(
        (
            (r["product_id"], r["unit_price"], r["effective_start_ts"].replace(tzinfo=UTC),
             r["effective_end_ts"].replace(tzinfo=UTC), r["is_current"])
            for r in df.collect()
        ),
        key=lambda t: (t[0], t[2], t[3], repr(t[1])),
    )


def _apply(spark, dim, *batches):
    offset = 0
    for b in batches:
        dim = scd2_apply(dim, _updates(spark, b, offset))
        dim = spark.createDataFrame(dim.collect(), DIMENSION)
        offset += len(b)
    return dim


@pytest.fixture
def seeded(spark):
    return _dim(spark, [("p", "MUG", 10.0, T0, END, True)])


def test_a_new_price_closes_the_current_version(spark, seeded):
    assert _rows(_apply(spark, seeded, [(12.0, T1, "p")])) == [
        ("p", 10.0, T0, T1, False), ("p", 12.0, T1, END, True)]


def test_an_equal_price_changes_nothing(spark, seeded):
    assert _rows(_apply(spark, seeded, [(10.0, T1, "p")])) == [("p", 10.0, T0, END, True)]


def test_only_the_last_update_of_a_batch_counts(spark, seeded):
    assert _rows(_apply(spark, seeded, [(12.0, T1, "p"), (15.0, T2, "p")])) == [
        ("p", 10.0, T0, T2, False), ("p", 15.0, T2, END, True)]
    assert _rows(_apply(spark, seeded, [(12.0, T1, "p"), (10.0, T2, "p")])) == [("p", 10.0, T0, END, True)]


def test_separate_batches_keep_every_version(spark, seeded):
    assert _rows(_apply(spark, seeded, [(12.0, T1, "p")], [(15.0, T2, "p")])) == [
        ("p", 10.0, T0, T1, False), ("p", 12.0, T1, T2, False), ("p", 15.0, T2, END, True)]


def test_the_same_batch_twice_changes_nothing(spark, seeded):
    once = _apply(spark, seeded, [(12.0, T1, "p")])
    again = scd2_apply(once, _updates(spark, [(12.0, T1, "p")]))
    assert _rows(again) == _rows(once)


def test_unknown_product_opens_a_version(spark, seeded):
    assert _rows(_apply(spark, seeded, [(5.0, T1, "q")])) == [
        ("p", 10.0, T0, END, True), ("q", 5.0, T1, END, True)]


def test_equal_times_go_to_the_later_arrival(spark, seeded):
    assert _rows(_apply(spark, seeded, [(12.0, T1, "p"), (15.0, T1, "p")])) == [
        ("p", 10.0, T0, T1, False), ("p", 15.0, T1, END, True)]


def test_an_update_older_than_the_current_version_is_skipped(spark, seeded):
    assert _rows(_apply(spark, seeded, [(15.0, T2, "p")], [(12.0, T1, "p")])) == [
        ("p", 10.0, T0, T2, False), ("p", 15.0, T2, END, True)]


def test_without_the_stale_guard_an_old_update_ends_a_version_before_it_started(spark, seeded):
    from larder.operators import checks

    newer = scd2_apply(seeded, _updates(spark, [(15.0, T2, "p")]))
    newer = spark.createDataFrame(newer.collect(), DIMENSION)
    unguarded = scd2_apply(newer, _updates(spark, [(12.0, T1, "p")], 1), skip_stale=False)
    assert _rows(unguarded) == [
        ("p", 10.0, T0, T2, False), ("p", 12.0, T1, END, True), ("p", 15.0, T2, T1, False)]
    assert checks.overlapping_versions(unguarded).count() == 2


def test_a_product_without_current_row_gets_one(spark):
    closed = _dim(spark, [("p", "MUG", 10.0, T0, T1, False)])
    assert _rows(_apply(spark, closed, [(12.0, T2, "p")])) == [
        ("p", 10.0, T0, T1, False), ("p", 12.0, T2, END, True)]


def test_null_and_nan_prices_compare_null_safely(spark):
    dim = _dim(spark, [("p", "MUG", None, T0, END, True), ("n", "CUP", float("nan"), T0, END, True)])
    out = _rows(_apply(spark, dim, [(12.0, T1, "p"), (float("nan"), T1, "n")]))
    assert ("p", 12.0, T1, END, True) in out and ("p", None, T0, T1, False) in out
    assert len([r for r in out if r[0] == "n"]) == 1


def test_a_committed_batch_id_is_not_applied_twice(spark, seeded, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "dim"))
    table.commit(seeded, 0)
    updates = _updates(spark, [(12.0, T1, "p")])
    assert table.commit(scd2_apply(table.read(before=1), updates), 1)
    assert not table.commit(scd2_apply(table.read(before=1), updates), 1)
    assert _rows(table.read()) == [("p", 10.0, T0, T1, False), ("p", 12.0, T1, END, True)]
