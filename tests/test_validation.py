"""Validation rules, quarantine split and first-arrival deduplication."""

from __future__ import annotations

from datetime import timedelta

from larder.operators.bronze import bronze_from_feed
from larder.operators.quality import clean_events, flag_events, quarantine
from tests.helpers import T0, feed, movement, price_update, record


def _reasons(spark, payloads):
    flagged = flag_events(bronze_from_feed(feed(spark, [record(p, i) for i, p in enumerate(payloads)])))
    return [r["quarantine_reason"] for r in flagged.orderBy("offset").collect()]


def test_rules_fire_in_order_and_unknown_results_pass(spark):
    nan_price = price_update(event_id="u2")
    nan_price["new_price"] = float("nan")
    no_qty = movement(event_id="m6", kind="RESTOCK")
    no_qty.pop("quantity_change")
    payloads = [
        price_update(),                                         # valid price update
        movement(product=None),                                 # missing product
        movement(kind="RESTOCK", qty=-999),                     # negative restock
        movement(kind="RESTOCK", qty=-999, product=None),       # product rule wins
        movement(kind="RESTOCK", qty=0),                        # zero restock is fine
        no_qty,                                                 # NULL quantity passes
        movement(warehouse=None),                               # movement without warehouse
        price_update(new=0.0),                                  # zero price
        price_update(new=-1.0),
        nan_price,                                              # NaN is not <= 0
        movement(event_id=None),                                # other
        movement(event_id=""),                                  # empty id is a value
        movement(kind="LOST"),                                  # unknown type stays clean
        {**movement(), "event_type": "audit", "warehouse_id": None},  # unknown event type
        {**price_update(), "movement_type": "RESTOCK", "quantity_change": -1},  # restock rule on any type
    ]
    assert _reasons(spark, payloads) == [
        None, "missing_product_id", "negative_restock", "missing_product_id", None, None,
        "missing_warehouse", "invalid_price", "invalid_price", None, "other", None, None, None,
        "negative_restock",
    ]


def test_every_bronze_row_lands_on_exactly_one_side(spark):
    records = [record(movement(event_id=f"e{i % 7}", product=None if i % 5 == 0 else "p"), i) for i in range(40)]
    records.append(record(None, 99, raw="{broken"))
    flagged = flag_events(bronze_from_feed(feed(spark, records)))
    q = quarantine(flagged).count()
    valid = flagged.filter("NOT is_invalid").count()
    assert q + valid == flagged.count() == 41
    assert flagged.filter("is_invalid IS NULL").count() == 0


def test_clean_keeps_the_first_arrival_per_event_id(spark):
    first = movement(event_id="e1", qty=-1)
    resent = movement(event_id="e1", qty=-50)  # same id, changed content
    records = [
        record(resent, 9, partition=1, ts=T0 + timedelta(minutes=5)),
        record(first, 4, partition=2, ts=T0),
        record(first, 3, partition=2, ts=T0 + timedelta(minutes=1)),
        record(movement(event_id="e2"), 1, partition=0, ts=T0),
    ]
    clean = {r["event_id"]: r for r in clean_events(flag_events(bronze_from_feed(feed(spark, records)))).collect()}
    assert set(clean) == {"e1", "e2"}
    assert (clean["e1"]["partition"], clean["e1"]["offset"], clean["e1"]["quantity_change"]) == (2, 4, -1)


def test_hot_event_id_is_reduced_to_one_row(spark):
    records = [record(movement(event_id=""), i, ts=T0 + timedelta(seconds=i)) for i in range(300)]
    clean = clean_events(flag_events(bronze_from_feed(feed(spark, records).repartition(7))))
    rows = clean.collect()
    assert len(rows) == 1 and rows[0]["offset"] == 0
