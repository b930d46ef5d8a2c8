"""Daily price-history batches equal a plain Python fold of the same rules, day by day."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from larder.operators.history import price_updates
from larder.plans import history_queries as hq
from larder.plans.layers import feed_layers
from larder.sources.tables import PRODUCT_SEED, read_table

OPEN = datetime(9999, 12, 31, 23, 59, 59)


def _price(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        float(t)
    except ValueError:
        return None
    body = t.lstrip("+-")
    ok = body.replace(".", "", 1).isdigit() and body not in ("", ".") and text.strip(" ") == t
    return float(t) if ok and "e" not in body.lower() else None


def _same_price(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def _fold(seed_rows, updates):
    """Apply one day's batch after another to a list of version dicts."""
    dim, stale = [dict(r) for r in seed_rows], {}
    days = sorted({u["day"] for u in updates})
    for day in days:
        began = {v["product_id"]: v["effective_start_ts"] for v in dim if v["is_current"]}
        for pid in {u["product_id"] for u in updates if u["day"] == day} & set(began):
            times = [u["event_ts"] for u in updates if u["day"] == day and u["product_id"] == pid and u["event_ts"]]
            old = [t for t in times if t < began[pid]]
            if old:
                stale[pid, day] = (len(old), max(old), began[pid], len(old) == len(times))
        latest = {}
        for u in updates:
            if u["day"] != day or u["event_ts"] is None:
                continue
            key = (u["event_ts"], u["kafka_timestamp"], u["partition"], u["offset"])
            if u["product_id"] not in latest or key > latest[u["product_id"]][0]:
                latest[u["product_id"]] = (key, u)
        for pid, (_, u) in latest.items():
            for v in dim:
                if (v["product_id"] == pid and v["is_current"] and v["effective_start_ts"] <= u["event_ts"]
                        and not _same_price(v["unit_price"], u["new_price"])):
                    v["effective_end_ts"] = u["event_ts"]
                    v["is_current"] = False
            if not any(v["product_id"] == pid and v["is_current"] for v in dim):
                dim.append({
                    "product_id": pid, "product_description": u["product_description"],
                    "unit_price": u["new_price"], "effective_start_ts": u["event_ts"],
                    "effective_end_ts": OPEN, "is_current": True,
                })
    return dim, stale


def _key(v):
    p = v["unit_price"]
    return (v["product_id"], v["effective_start_ts"], v["effective_end_ts"],
            "nan" if p is not None and math.isnan(p) else repr(p), v["product_description"] or "", v["is_current"])


def _folded(spark, folder):
    seed = [
        {"product_id": r["StockCode"], "product_description": r["description"],
         "unit_price": _price(r["unit_price"]), "effective_start_ts": datetime(2026, 1, 1),
         "effective_end_ts": OPEN, "is_current": True}
        for r in read_table(spark, folder, PRODUCT_SEED).collect()
    ]
    rows = price_updates(feed_layers(spark, folder).clean).collect()
    updates = [
        {**r.asDict(), "day": r["kafka_timestamp"].date()} for r in rows
    ]
    return _fold(seed, updates)


def test_daily_batches_equal_a_sequential_fold(spark, small_tables):
    expected = sorted(map(_key, _folded(spark, small_tables)[0]))
    got = sorted(_key(r.asDict()) for r in hq.dim_product_daily_batches(spark, small_tables).collect())
    assert got == expected


def test_stale_updates_equal_the_fold(spark, tables):
    expected = _folded(spark, tables)[1]
    assert expected
    got = {(r[0], r[1]): tuple(r[2:]) for r in hq.price_update_staleness(spark, tables).collect()}
    assert got == expected


def test_every_sale_is_valued_at_the_price_of_its_time(spark, small_tables):
    dim, sales = _folded(spark, small_tables)[0], {}
    for e in feed_layers(spark, small_tables).clean.collect():
        if (e["event_type"], e["movement_type"]) != ("inventory_movement", "SALE") or e["event_ts"] is None:
            continue
        prices = [v["unit_price"] for v in dim if v["product_id"] == e["product_id"]
                  and v["effective_start_ts"] <= e["event_ts"] < v["effective_end_ts"]]
        price = next((p for p in prices if p is not None and not math.isnan(p)), None)
        units = -(e["quantity_change"] or 0)
        row = sales.setdefault((e["event_ts"].date(), e["warehouse_id"]), [0, 0, 0.0, 0])
        row[0] += 1
        row[1] += units
        row[2] += units * price if price is not None else 0
        row[3] += units if price is None else 0
    got = {(r[0], r[1]): r[2:] for r in hq.sales_value_daily(spark, small_tables).collect()}
    assert got.keys() == sales.keys()
    for key, row in got.items():
        assert row == pytest.approx(tuple(sales[key]))
