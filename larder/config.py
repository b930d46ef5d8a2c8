"""Business constants.  Each is the default of a parameter somewhere, never hard-wired."""

from __future__ import annotations

from datetime import datetime, timezone

# Event kinds and movement kinds the feed may carry.
EVENT_TYPES = ("inventory_movement", "price_update")
MOVEMENT_TYPES = ("SALE", "TRANSFER", "RESTOCK", "RETURN", "ADJUSTMENT")

# An event whose lateness against broker time exceeds this many minutes is late.
LATE_THRESHOLD_MINUTES = 30
# Stock strictly below this many units raises a low-stock alert.
LOW_STOCK_THRESHOLD = 10
# Event-time watermark of the streaming clean job: covers a two-hour producer delay.
CLEAN_WATERMARK_DELAY = "3 hours"

# Validity bounds of the price dimension: seeded versions start at SEED_START and
# an open version ends at OPEN_END.
SEED_START = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)

# Reference-data preparation: catalogue size and number of warehouses.
CATALOGUE_SIZE = 300
WAREHOUSE_COUNT = 8

# The price history page shows this many rows.
HISTORY_PAGE_ROWS = 30
