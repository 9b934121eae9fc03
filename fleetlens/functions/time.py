"""Reading time text as instants, independently of the session time zone.

Readings carry their times as text in several spellings. A time is
*readable* when it is an ISO-8601 date-time: ``yyyy-MM-dd``, then ``T`` or
one space, then ``HH:mm:ss``, an optional fraction of up to six digits and
an optional ``Z`` or ``±HH:mm`` offset. Text without an offset is UTC.
Calendar-invalid values (30 February, hour 24) are unreadable.

Hour and day buckets and their text forms are computed from epoch seconds,
so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
STRICT_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_time(text: Column | str) -> Column:
    """The instant an ISO-8601 date-time text names, or NULL when unreadable."""
    t = _col(text)
    zoned = F.when(t.rlike(HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def strict_time(text: Column | str) -> Column:
    """The instant of text spelled exactly ``yyyy-MM-dd HH:mm:ss`` (UTC), else NULL."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_TIME), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, fractions dropped."""
    return F.unix_seconds(_col(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, each instant truncated to the second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its hour in UTC."""
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(F.floor(secs / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR))


def utc_day_number(ts: Column | str) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_text(ts: Column | str, sep: str = " ", suffix: str = "") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC (``sep`` between date and time)."""
    secs = epoch_seconds(ts)
    of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    text = F.concat(
        utc_date(ts).cast("string"),
        F.lit(sep),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
        F.lit(suffix),
    )
    return F.when(_col(ts).isNotNull(), text)


def iso_millis_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` of an instant in UTC, as search documents store it."""
    t = _col(ts)
    millis = F.lpad(F.pmod(F.floor(F.unix_micros(t) / 1000), F.lit(1000)).cast("string"), 3, "0")
    return F.when(t.isNotNull(), F.concat(utc_text(t, sep="T"), F.lit("."), millis, F.lit("Z")))
