"""Publishing events back as JSON messages and re-parsing the kept payload."""

from __future__ import annotations

import math

from larder.operators.bronze import bronze_from_feed, encode_events, reparse
from larder.schemas import FEED, PAYLOAD_FIELDS
from tests.helpers import feed, movement, price_update, record


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_encoded_messages_decode_to_the_same_fields(spark):
    nan = price_update(event_id="n")
    nan["new_price"] = float("nan")
    records = [
        record(movement(), 1),
        record(price_update(), 2),
        record(nan, 3),
        record(movement(product=None, description="café \"quoted\", comma"), 4),
        record(None, 5, raw="{truncated"),
    ]
    bronze = bronze_from_feed(feed(spark, records))
    encoded = encode_events(bronze)
    keys = {r["offset"]: (r["key"], r["value"]) for r in encoded.collect()}
    assert keys[4][0] == "unknown" and keys[1][0] == "p1"
    assert keys[5][1] == "{}"
    republished = spark.createDataFrame(
        [(r["key"].encode(), r["value"].encode(), "t", r["partition"], r["offset"], None, 0)
         for r in encoded.collect()],
        FEED,
    )
    again = {r["offset"]: r for r in bronze_from_feed(republished).collect()}
    for r in bronze.collect():
        for f in PAYLOAD_FIELDS:
            assert _same(r[f], again[r["offset"]][f]), (r["offset"], f)


def test_reparse_adds_channel_and_keeps_other_values(spark):
    with_channel = {**movement(), "channel": "web"}
    bronze = bronze_from_feed(feed(spark, [record(with_channel, 1), record(movement(event_id="e2"), 2)]))
    rows = {r["offset"]: r for r in reparse(bronze).collect()}
    assert rows[1]["channel"] == "web" and rows[2]["channel"] is None
    assert rows[1]["event_id"] == "e1" and rows[1]["quantity_change"] == -3
