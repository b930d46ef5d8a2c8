"""Builders of small inputs for unit tests.  All rows here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import FEED

T0 = datetime(2026, 3, 1, 12, 0, 0, tzinfo=timezone.utc)


def record(payload, offset: int, partition: int = 0, ts: datetime = T0, raw: str | None = None) -> tuple:
    """One bus record; ``payload`` is a dict encoded as JSON, or ``raw`` text is sent as is."""
    if raw is None and payload is not None:
        raw = json.dumps(payload)
    value = None if raw is None else raw.encode("utf-8")
    key = (payload or {}).get("product_id") if isinstance(payload, dict) else None
    return (
        (key or "unknown").encode("utf-8"),
        value,
        "stock-events",
        partition,
        offset,
        ts,
        0,
    )


def feed(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(records, FEED)


def movement(event_id="e1", product="p1", warehouse="WH-01", kind="SALE", qty=-3,
             when: datetime = T0, country="Norway", description="MUG"):
    p = {
        "event_id": event_id,
        "event_type": "inventory_movement",
        "product_id": product,
        "product_description": description,
        "warehouse_id": warehouse,
        "warehouse_country": country,
        "movement_type": kind,
        "quantity_change": qty,
        "event_timestamp": when.isoformat(),
    }
    return {k: v for k, v in p.items() if v is not None}


def price_update(event_id="u1", product="p1", new=12.0, old=10.0, when: datetime = T0, description="MUG"):
    p = {
        "event_id": event_id,
        "event_type": "price_update",
        "product_id": product,
        "product_description": description,
        "old_price": old,
        "new_price": new,
        "event_timestamp": when.isoformat(),
    }
    return {k: v for k, v in p.items() if v is not None}


def minutes(n: float) -> timedelta:
    return timedelta(minutes=n)
