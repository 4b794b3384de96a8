"""Event-time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, 'T' or one space, hh:mm:ss, optional fraction, then
# optionally 'Z' or a +hh:mm / -hh:mm offset. No zone means UTC.
ISO_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Parse ISO-8601 event text to an instant, or null.

    The text is checked against the accepted layout once and then cast, with 'Z'
    added where it names no zone. Out-of-range fields (February 30, hour 25,
    offset +19:00) give null rather than an error. Fractions beyond microseconds
    are truncated.
    """
    s = _col(c)
    zoned = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    return F.when(s.rlike(ISO_EVENT_TIME), F.when(zoned, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour (0-23) of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def is_blank(c) -> Column:
    """True for text that is empty or only white space."""
    return _col(c).rlike(r"^\s*\z")
