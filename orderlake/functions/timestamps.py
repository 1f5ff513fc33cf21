"""Timestamp text handling: the accepted ISO-8601 shape and zoneless conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event timestamp text: date, 'T', time, an optional fraction of up to six digits and
# an optional zone suffix (Z or +hh:mm / -hh:mm), which is dropped rather than applied.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?\z"
# The same texts, with what stands before the zone suffix as the first group.
ISO_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:?\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})\z"


def zoneless(text: Column) -> Column:
    """Wall-clock timestamp_ntz of ISO text, ignoring (not applying) any zone suffix.

    Null when the text is null, not of the accepted shape, or not a real date and time.
    """
    local = F.regexp_replace(text, ZONE_SUFFIX, "")
    return F.when(text.rlike(ISO_TIMESTAMP), local.try_cast("timestamp_ntz"))


def utc_wall_time(ts: Column) -> Column:
    """A session-zone timestamp read as its UTC wall-clock time, as timestamp_ntz."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_instant(wall_time: Column) -> Column:
    """The timestamp at which clocks in UTC show ``wall_time`` (a timestamp_ntz)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall_time))


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (both zoneless)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 86_400_000_000.0
