"""Machine clock handling.

Machines report a 16-digit clock that looks like ``yyyyMMddHHmmss`` plus
centiseconds. The cycle job reads it with a pattern whose last field takes
*all* digits after the minute as seconds, so ``2020062210301545`` lands at
10:55:45. :func:`clock_seconds` reproduces that reading; :func:`clock_seconds_exact`
is the corrected one that reads the first 14 digits as the true second.

All conversions are done in UTC, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tubewise.functions.text import is_blank

# Clock substituted for an absent or non-numeric clock, and the end time shown
# for cycles whose duration is unknown.
SENTINEL_CLOCK = "1970010101010100"
SENTINEL_END_TIME = "1970-01-01 01:01:00"


#: Epoch seconds of the first second of year 1 and the last of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _utc_epoch(text: Column, pattern: str) -> Column:
    """Epoch seconds of ``text`` read with ``pattern`` as a UTC wall time; null when impossible."""
    return F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z")))


def clean_clock(raw: Column, present: Column, absent_value: str = SENTINEL_CLOCK) -> Column:
    """Clock as the jobs store it.

    Absent -> ``absent_value``; blank -> unchanged; all ASCII digits -> unchanged;
    anything else (``2.03E+15``, ``abc``) -> the sentinel clock. A JSON null stays null.
    """
    return (
        F.when(~present, F.lit(absent_value))
        .when(raw.isNull(), F.lit(None).cast("string"))
        .when(is_blank(raw), raw)
        .when(raw.rlike(r"^[0-9]+\z"), raw)
        .otherwise(F.lit(SENTINEL_CLOCK))
    )


def clock_seconds(clock: Column) -> Column:
    """Epoch seconds as the cycle job computes them: the first 12 digits as
    ``yyyyMMddHHmm`` (UTC) plus every remaining digit read as one number of seconds.

    Null for fewer than 12 digits, an impossible date, a non-digit clock or a time after the year 9999.
    """
    base = _utc_epoch(F.substring(clock, 1, 12), "yyyyMMddHHmm")
    rest = F.substring(clock, 13, 1 << 20)
    extra = F.when(rest == "", F.lit(0).cast("long")).otherwise(rest.try_cast("long"))
    return F.when(clock.rlike(r"^[0-9]{12,}\z") & (extra <= LAST_SECOND) & (base + F.least(extra, F.lit(LAST_SECOND)) <= LAST_SECOND), base + F.least(extra, F.lit(LAST_SECOND)))


def clock_seconds_exact(clock: Column) -> Column:
    """Epoch seconds of the first 14 digits read as ``yyyyMMddHHmmss`` (UTC); later digits ignored.

    Null for fewer than 14 digits, an impossible date or a non-digit clock.
    """
    return F.when(clock.rlike(r"^[0-9]{14,}\z"), _utc_epoch(F.substring(clock, 1, 14), "yyyyMMddHHmmss"))


def _wall(seconds: Column) -> Column:
    """Wall time of epoch seconds; null beyond the years 1 to 9999."""
    seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def day_key(seconds: Column) -> Column:
    """``yyyyMMdd`` of epoch seconds, in UTC."""
    return F.date_format(_wall(seconds), "yyyyMMdd")


def display_time(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch seconds, in UTC."""
    return F.date_format(_wall(seconds), "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
