"""Time parsing and formatting with explicit zones, independent of the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web-server log time: day/English month/year:24-hour clock and a numeric offset.
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
# ISO text written into decoded events, with milliseconds and a numeric offset.
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# Epoch-millisecond sentinel for a missing or unreadable time.
MISSING_TIME_MS = 1000
# Epoch milliseconds of the first and last instant that dates can show: years 1 to 9999.
FIRST_MS, LAST_MS = -62135596800000, 253402300799999
# Sentinel timestamp for a missing begin or registration time: 1970-01-01 00:00:01 UTC.
SENTINEL_TS = _dt.datetime(1970, 1, 1, 0, 0, 1, tzinfo=_dt.timezone.utc)


def parse_log_time(text: Column) -> Column:
    """``12/Mar/2024:18:59:44 +0800`` -> timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN))


def log_time_millis(text: Column) -> Column:
    """Log time text -> epoch milliseconds, the 1000 ms sentinel when unreadable."""
    return F.coalesce(F.unix_millis(parse_log_time(text)), F.lit(MISSING_TIME_MS).cast("bigint"))


def millis_text_to_timestamp(text: Column) -> Column:
    """Epoch-millisecond text -> timestamp; missing, non-numeric or outside years 1 to 9999 gives 1000 ms."""
    ms = text.try_cast("bigint")
    return F.timestamp_millis(F.when(ms.between(FIRST_MS, LAST_MS), ms).otherwise(F.lit(MISSING_TIME_MS).cast("bigint")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86400000).cast("int"))


def utc_clock(ts: Column) -> Column:
    """Timestamp -> UTC wall-clock time (as TIMESTAMP_NTZ), counted from the epoch so that no session zone plays a part."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def wall_clock(ts: Column, zone: str) -> Column:
    """Timestamp -> local wall-clock time in ``zone`` (as TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock(ts))


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def iso_millis_text(ts: Column, zone: str) -> Column:
    """Instant -> ``yyyy-MM-dd'T'HH:mm:ss.SSS+hhmm`` in ``zone``."""
    local = wall_clock(ts, zone)
    ahead = local - utc_clock(ts)
    minutes = F.extract(F.lit("DAY"), ahead) * 1440 + F.extract(F.lit("HOUR"), ahead) * 60 + F.extract(F.lit("MINUTE"), ahead)
    a = F.abs(minutes).cast("int")
    offset = F.concat(
        F.when(minutes < 0, "-").otherwise("+"),
        F.lpad(F.floor(a / 60).cast("string"), 2, "0"), F.lpad((a % 60).cast("string"), 2, "0"),
    )
    clock = F.regexp_replace(F.substring(local.cast("string"), 1, 19), " ", "T")
    return F.concat(clock, F.lit("."), F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0"), offset)


def day_key(base: _dt.date | str, offset_days: int, pattern: str) -> Column:
    """A date ``offset_days`` after ``base``, formatted with ``pattern``."""
    return F.date_format(F.date_add(F.lit(str(base)).cast("date"), offset_days), pattern)
