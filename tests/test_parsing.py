"""Payload parsing, event time and lateness on hand-made records."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from larder.functions import parse_event_time, parse_payload
from larder.operators.bronze import bronze_from_feed
from larder.operators.quality import flag_events, valid_events, with_lateness
from larder.schemas import EVENT_PAYLOAD
from tests.helpers import T0, feed, movement, price_update, record


def _bronze(spark, records):
    return {r["offset"]: r for r in bronze_from_feed(feed(spark, records)).collect()}


def test_fields_of_the_wrong_type_are_null_on_their_own(spark):
    rows = _bronze(spark, [
        record(None, 1, raw='{"event_id": "a", "quantity_change": "7", "new_price": 1.5}'),
        record(None, 2, raw='{"event_id": "b", "quantity_change": 3000000000}'),
        record(None, 3, raw='{"event_id": "c", "new_price": NaN, "old_price": "2.5"}'),
        record(None, 4, raw='{"event_id": "d", "channel": "web", "product_id": "caf\\u00e9 "}'),
    ])
    assert rows[1]["event_id"] == "a" and rows[1]["quantity_change"] is None and rows[1]["new_price"] == 1.5
    assert rows[2]["quantity_change"] is None
    assert math.isnan(rows[3]["new_price"]) and rows[3]["old_price"] is None
    assert rows[4]["product_id"] == "café "


def test_each_field_is_read_once_however_many_rules_test_it(spark):
    bronze = bronze_from_feed(feed(spark, [record(movement(), 1)]))
    plan = valid_events(flag_events(bronze))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(") == sum(f.dataType != IntegerType() for f in EVENT_PAYLOAD.fields)


def test_prices_sent_as_text_are_null_even_when_they_read_nan(spark):
    rows = _bronze(spark, [
        record(None, 1, raw='{"event_id": "NaN", "new_price": "NaN", "old_price": "Infinity"}'),
        record(None, 2, raw='{"event_id": "b", "new_price": true, "old_price": 3}'),
        record(None, 3, raw='{"event_id": "c", "new_price": 3.1550000000000002, "old_price": 1e400}'),
    ])
    assert (rows[1]["event_id"], rows[1]["new_price"], rows[1]["old_price"]) == ("NaN", None, None)
    assert (rows[2]["new_price"], rows[2]["old_price"]) == (None, 3.0)
    assert rows[3]["new_price"] == 3.1550000000000002 and rows[3]["old_price"] == math.inf


def test_a_number_or_object_sent_as_text_is_null(spark):
    rows = _bronze(spark, [
        record(None, 1, raw='{"event_id": 12, "product_id": {"k": 1}, "event_type": ["x"], "movement_type": true}'),
        record(None, 2, raw='{"event_id": "12", "product_id": "k", "warehouse_id": null}'),
    ])
    assert [rows[1][c] for c in ("event_id", "product_id", "event_type", "movement_type")] == [None] * 4
    assert (rows[2]["event_id"], rows[2]["product_id"], rows[2]["warehouse_id"]) == ("12", "k", None)


def test_text_that_is_not_a_json_object_gives_all_null_fields(spark):
    rows = _bronze(spark, [
        record(None, 1, raw='{"event_id": "a", "product_id": "p'),
        record(None, 2, raw='[{"event_id": "a"}]'),
        record(None, 3, raw=''),
        record(None, 4, raw=None),
        record(None, 5, raw='{"event_id": "a", "product_id": "p"} trailing'),
        record(None, 6, raw='{"event_id": "a"} {"event_id": "b"}'),
        record(None, 7, raw='{"event_id": "a"}, {"event_id": "b"}'),
    ])
    for off in (1, 2, 3, 4, 5, 6, 7):
        assert all(rows[off][c] is None for c in ("event_id", "product_id", "event_type"))
    assert rows[1]["raw_json"].startswith('{"event_id"')
    assert rows[4]["raw_json"] is None


def test_copies_of_one_record_land_once(spark):
    r = record(movement(), 5)
    bronze = bronze_from_feed(feed(spark, [r, r, record(movement(event_id="e2"), 6)]))
    assert bronze.count() == 2


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(parse_event_time(F.col("s"))).collect()]


def test_event_time_accepts_only_the_documented_forms(spark):
    utc = timezone.utc
    got = _parse(spark, [
        "2026-03-01T10:00:00.840287+00:00",
        "2026-03-01T10:00:00Z",
        "2026-03-01 10:00:00",
        "2026-03-01T10:00",
        "2026-03-01T11:30:00+01:00",
        "2026-03-01T08:00:00-02:00",
    ])
    want = [
        datetime(2026, 3, 1, 10, 0, 0, 840287, tzinfo=utc),
        datetime(2026, 3, 1, 10, 0, tzinfo=utc),
        datetime(2026, 3, 1, 10, 0, tzinfo=utc),
        datetime(2026, 3, 1, 10, 0, tzinfo=utc),
        datetime(2026, 3, 1, 10, 30, tzinfo=utc),
        datetime(2026, 3, 1, 10, 0, tzinfo=utc),
    ]
    assert [g.replace(tzinfo=utc) for g in got] == want


def test_other_time_text_gives_null(spark):
    bad = ["2026-02-30T10:00:00+00:00", "not-a-time", "", "2026-03-01", " 2026-03-01T10:00:00Z",
           "2026-03-01T10:00:00+0100", "2026-03-01T10:00:00 UTC", "2026-03-01T24:00:00Z", None]
    assert _parse(spark, bad) == [None] * len(bad)


def test_lateness_rounds_half_away_from_zero_before_the_threshold(spark):
    cases = [1802, 1803, 7200, -90, -93, 0]
    records = [
        record(movement(event_id=f"e{i}", when=T0), i, ts=T0 + timedelta(seconds=s))
        for i, s in enumerate(cases)
    ]
    out = {
        r["offset"]: (r["late_by_minutes"], r["is_late"])
        for r in with_lateness(bronze_from_feed(feed(spark, records))).collect()
    }
    assert out[0] == (30.0, False)
    assert out[1] == (30.1, True)
    assert out[2] == (120.0, True)
    assert out[3] == (-1.5, False)
    assert out[4] == (-1.6, False)
    assert out[5] == (0.0, False)


def test_malformed_time_leaves_lateness_null(spark):
    p = price_update()
    p["event_timestamp"] = "2026-02-30T10:00:00+00:00"
    row = with_lateness(bronze_from_feed(feed(spark, [record(p, 1)]))).collect()[0]
    assert row["event_ts"] is None and row["late_by_minutes"] is None and row["is_late"] is None


def test_times_do_not_depend_on_the_session_time_zone(spark):
    from datetime import date

    from larder.functions import utc_day

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-01 23:30:00",), ("2026-03-01T23:30:00-05:00",)], "s string")
        rows = df.select(
            F.unix_seconds(parse_event_time(F.col("s"))).alias("epoch"),
            utc_day(parse_event_time(F.col("s"))).alias("day"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    first = int(datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc).timestamp())
    assert [r["epoch"] for r in rows] == [first, first + 5 * 3600]
    assert [r["day"] for r in rows] == [date(2026, 3, 1), date(2026, 3, 2)]


def test_a_time_with_a_trailing_line_break_and_single_quotes_are_null(spark):
    row = spark.range(1).select(
        parse_event_time(F.lit("2026-03-01T10:00:00Z\n")).alias("at"),
        parse_payload(F.lit("{'event_id': 'a'}")).alias("payload"),
    ).first()
    assert row.at is None and (row.payload is None or row.payload.event_id is None)
