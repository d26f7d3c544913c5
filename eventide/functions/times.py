"""Wall-clock text to TIMESTAMP, read as UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATETIME_T_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATETIME_FRACTION_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]X"


def _cast_utc(text: Column) -> Column:
    # A trailing 'Z' pins the zone, so the session time zone does not matter.
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_PATTERN))


def utc_seconds(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as a UTC instant; any other form (or an impossible date) is NULL."""
    return F.when(text.rlike(DATETIME_RE), _cast_utc(text))


def utc_seconds_or_t(text: Column) -> Column:
    """As :func:`utc_seconds`, also accepting 'T' between date and time."""
    return F.when(text.rlike(DATETIME_T_RE), _cast_utc(F.regexp_replace(text, "T", " ")))


def utc_millis(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fff...]' as a UTC instant truncated to milliseconds."""
    ts = F.when(text.rlike(DATETIME_FRACTION_RE), _cast_utc(text))
    return F.timestamp_millis(F.unix_millis(ts))
