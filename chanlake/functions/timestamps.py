"""ISO-8601 parsing and UTC calendar parts.

Every expression here gives the same answer whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date; then perhaps hour and minute; perhaps seconds; perhaps Z, +hh:mm, +hhmm or +hh.
_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
_ZONE = r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_INSTANT = _DAY + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?" + _ZONE + "?)?$"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; text without an offset is taken as UTC.

    NULL or unparseable text gives NULL instead of failing the job.  A date
    alone is its midnight.  Missing seconds and a missing zone are added, so
    the session time zone never matters; the parse itself is Spark's native
    timestamp cast.
    """
    timed = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    full = F.regexp_replace(timed, _DAY + "([T ][0-9]{2}:[0-9]{2})" + _ZONE + "?$", "$1$2:00$3")
    zoned = F.when(full.rlike(":[0-9.]+$") & ~full.rlike("[+-][0-9]{2}:[0-9]{2}$"), F.concat(full, F.lit("Z"))).otherwise(full)
    return F.when(text.rlike(_INSTANT), zoned.try_cast("timestamp"))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant)


def utc_day(instant: Column) -> Column:
    """UTC midnight of an instant, as a timestamp without zone."""
    return F.to_date(utc_wall_clock(instant)).cast("timestamp_ntz")


def utc_hour(instant: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.hour(utc_wall_clock(instant))


def utc_month_start(instant: Column) -> Column:
    """First day of the instant's UTC month, as a date."""
    return F.trunc(F.to_date(utc_wall_clock(instant)), "month")


def instant_literal(value) -> Column:
    """A Python datetime (aware or UTC-naive) as a timestamp literal."""
    from datetime import timezone

    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
