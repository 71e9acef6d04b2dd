"""Column expressions for the two time formats posts carry.

``timestamp_ms`` is epoch milliseconds held as text; ``created_at`` is text
like ``Thu Apr 02 07:01:12 +0000 2026``. Both are parsed with ``try_`` forms so
a malformed value gives null instead of failing the job. Day and hour buckets
are computed from epoch arithmetic, so they are UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
LAST_MS = 253_402_300_799_999

# created_at: weekday, English month, day, time, numeric offset, year.
CREATED_AT_SHAPE = "^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
# The same text without its weekday, as a datetime pattern.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# The export's minute stamp.
MINUTE_STAMP_FORMAT = "dd-MM-yyyy-HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(text: Column | str) -> Column:
    """Epoch milliseconds when the text is all ASCII digits and lies before the year 10000, else null."""
    t = _col(text)
    return F.when(t.rlike("^[0-9]+\\z") & (t.try_cast("bigint") <= LAST_MS), t.try_cast("bigint"))


def utc_day(ms: Column) -> Column:
    """The UTC calendar day of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """The start of the UTC hour holding epoch milliseconds."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def post_time(text: Column | str) -> Column:
    """``timestamp_ms`` text as a timestamp with milliseconds, or null."""
    return F.timestamp_millis(epoch_ms(text))


def event_time(text: Column | str) -> Column:
    """``timestamp_ms`` text as a timestamp cut down to the whole second, or null."""
    ms = epoch_ms(text)
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def parse_created_at(text: Column | str) -> Column:
    """``created_at`` as a timestamp when it has the expected shape and a valid time.

    The weekday name is not checked; impossible dates and times give null.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.substring(t, 5, 64), F.lit(CREATED_AT_PATTERN))
    return F.when(t.rlike(CREATED_AT_SHAPE), parsed)


def minute_stamp(ts: Column) -> Column:
    """A timestamp rendered as ``dd-MM-yyyy-HH:mm`` (seconds dropped).

    Rendering uses the session time zone; jobs pin it to UTC (``session.use_utc``).
    """
    return F.date_format(ts, MINUTE_STAMP_FORMAT)


def normalize_created_at(text: Column | str) -> Column:
    """``created_at`` moved to UTC and written ``dd-MM-yyyy-HH:mm``; null when unparsable."""
    return minute_stamp(parse_created_at(text))


def file_sequence(file_name: Column | str) -> Column:
    """The number after the last dot of an archive file name (its first arrival, epoch ms)."""
    return F.substring_index(_col(file_name), ".", -1).try_cast("decimal(38,0)")
