"""Column-level building blocks: each returns a Column built from Spark built-ins."""

from larder.functions.numbers import parse_decimal_text
from larder.functions.payload import encode_payload, parse_payload, payload_fields, sent_fields
from larder.functions.timestamps import (
    constant_timestamp,
    lateness_tenths,
    parse_event_time,
    utc_day,
)

__all__ = [
    "constant_timestamp",
    "encode_payload",
    "lateness_tenths",
    "parse_decimal_text",
    "parse_event_time",
    "parse_payload",
    "payload_fields",
    "sent_fields",
    "utc_day",
]
