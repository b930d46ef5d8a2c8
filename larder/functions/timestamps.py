"""Event-time parsing and lateness arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted wire form of an event time: a date, then T or a blank, hh:mm,
# optional :ss with an optional fraction, and an optional offset Z or +hh:mm/-hh:mm.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
)
# The same with seconds and offset present, which most producers send.
COMPLETE_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 event time text to a UTC timestamp.

    Text without an offset is taken as UTC.  Text outside the accepted form, an
    impossible date or time, or NULL gives NULL; nothing raises.  Text without
    seconds or offset is first rewritten to a complete form, so the result does
    not depend on the session time zone.
    """
    seconds = F.regexp_extract(text, EVENT_TIME_PATTERN, 3)
    offset = F.regexp_extract(text, EVENT_TIME_PATTERN, 4)
    completed = F.concat(
        F.regexp_extract(text, EVENT_TIME_PATTERN, 1),
        F.lit("T"),
        F.regexp_extract(text, EVENT_TIME_PATTERN, 2),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    return F.when(text.rlike(COMPLETE_EVENT_TIME), F.try_to_timestamp(text)).when(
        text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(completed)
    )


def lateness_tenths(broker_ts: Column, event_ts: Column) -> Column:
    """Lateness in tenths of a minute, rounded half away from zero.

    Both times are cut to whole epoch seconds first.  Integer arithmetic keeps
    the rounding exact: 1,802 s gives 300 (30.0 minutes), 1,803 s gives 301.
    """
    seconds = F.unix_seconds(broker_ts) - F.unix_seconds(event_ts)
    return F.signum(seconds).cast("long") * F.floor((F.abs(seconds) + F.lit(3)) / F.lit(6))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def constant_timestamp(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime, built from epoch seconds."""
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))
