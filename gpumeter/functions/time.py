"""Timestamp parsing and calendar bucketing on UTC wall-clock (``timestamp_ntz``) values.

Every expression here is independent of ``spark.sql.session.timeZone``: epoch and
offset arithmetic is done on ``timestamp_ntz`` values, which carry no zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Accepted raw forms after trimming white space.
_EPOCH_MS = r"^[0-9]+(\.[0-9]+)?$"
_ISO = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]+)?"
    r"(Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9])?$"
)
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the representable range.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def parse_timestamp(raw: Column) -> Column:
    """Parse one raw sample time into a UTC ``timestamp_ntz``, row by row.

    Accepted forms: epoch milliseconds as digits, optionally with a fraction (the
    fraction of a millisecond is dropped); ISO-8601 date and time with optional
    fractional seconds and a zone ``Z`` or ``+hh:mm`` / ``-hh:mm`` (converted to
    UTC); and ``YYYY-MM-DD HH:MM:SS`` or ISO without a zone (taken as UTC).
    Anything else, including impossible dates and leap seconds, gives null. Each row is judged
    on its own value only.
    """
    s = F.regexp_replace(raw, r"^\s+|\s+$", "")
    # Epoch milliseconds: the integer part, so '1795526473126.0' -> 1795526473126.
    ms = F.when(s.rlike(_EPOCH_MS), F.regexp_extract(s, r"^([0-9]+)", 1).try_cast("long"))
    ms_ok = ms.between(_MIN_MS, _MAX_MS)
    from_epoch = F.timestamp_add("MILLISECOND", F.when(ms_ok, ms), epoch())

    def part(i: int) -> Column:
        return F.regexp_extract(s, _ISO, i)

    frac = F.substring(F.concat(F.regexp_replace(part(7), r"^\.", ""), F.lit("000000")), 1, 6)
    seconds = F.concat(part(6), F.lit("."), frac).cast("decimal(8,6)")
    wall = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds,
    )
    zone = part(8)
    digits = F.regexp_replace(zone, "[+:-]", "")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")) * sign
    )
    from_iso = F.timestamp_add("MINUTE", -offset_minutes, wall)
    return (
        F.when(ms_ok, from_epoch)
        .when(s.rlike(_ISO) & wall.isNotNull(), from_iso)
        .cast("timestamp_ntz")
    )


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or a date at midnight), free of any time zone.

    A Python datetime handed to ``lit`` may be read in the driver's local zone;
    going through its ISO text keeps the wall clock exactly.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def local_clock(ts: Column, zone: str | None) -> Column:
    """The wall clock in ``zone`` of a UTC ``timestamp_ntz`` (unchanged for UTC or None)."""
    if zone in (None, "", "UTC", "Z"):
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def to_instant(ts: Column) -> Column:
    """The instant of a UTC ``timestamp_ntz``, whatever the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch(), ts))


def from_instant(instant: Column) -> Column:
    """The UTC wall clock of an instant, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def hour_start(ts: Column) -> Column:
    """The start of the clock hour holding ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_start(ts: Column) -> Column:
    """Midnight of the calendar day holding ``ts``."""
    return F.to_date(ts).cast("timestamp_ntz")


def week_label(ts: Column) -> Column:
    """Midnight of the Sunday closing the Monday-to-Sunday week holding ``ts``."""
    d = F.to_date(ts)
    return F.date_add(d, F.lit(6) - F.weekday(d)).cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """Midnight of the last day of the calendar month holding ``ts``."""
    return F.last_day(F.to_date(ts)).cast("timestamp_ntz")


def is_work_hours(ts: Column, first_hour: int = 9, last_hour: int = 18) -> Column:
    """True Monday to Friday from ``first_hour``:00 through ``last_hour``:59:59.999999; false for null."""
    flag = (F.weekday(ts) < 5) & F.hour(ts).between(first_hour, last_hour)
    return F.coalesce(flag, F.lit(False))


def hours_between(first: Column, last: Column) -> Column:
    """Exact span ``last - first`` in hours, from microsecond differences."""
    return F.timestamp_diff("MICROSECOND", first, last).cast("double") / F.lit(3.6e9)
