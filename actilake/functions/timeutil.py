"""Conversions between instants and epoch nanoseconds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant_ns(value) -> int:
    """Epoch nanoseconds of an ISO instant string, a datetime or an integer (already ns)."""
    if value is None:
        raise ValueError("instant must not be None")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1_000


def ns_to_timestamp(col: Column) -> Column:
    """Epoch nanoseconds to a microsecond TIMESTAMP (sub-microsecond digits dropped)."""
    return F.timestamp_micros(F.floor(col / F.lit(1000)).cast("long"))


def utc_timestamp(text: Column, pattern: str) -> Column:
    """The instant that a text without a zone names in UTC, whatever the session's zone; null if it is none."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{pattern} XXX"))


def utc_text(instant: Column, pattern: str) -> Column:
    """The instant as text in UTC, whatever the session's zone."""
    return F.date_format(F.to_utc_timestamp(instant, F.current_timezone()), pattern)
