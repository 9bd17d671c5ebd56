"""Dates, clock times and durations held as text.

All parsing is written with built-in expressions so that it never throws under
ANSI mode: text that does not parse gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """A ``yyyy-mm-dd`` text as a date; NULL for any other shape or an impossible day."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def clock_seconds(clock: Column | str) -> Column:
    """Seconds after midnight from hours at characters 1-2 and minutes at 4-5.

    Seconds are ignored and hours may exceed 23. NULL unless both pairs of
    characters are digits, so ``7:45:00``, an empty text and the missing marker
    give NULL.
    """
    c = _col(clock)
    hours = F.substring(c, 1, 2)
    minutes = F.substring(c, 4, 2)
    valid = hours.rlike(r"^[0-9]{2}$") & minutes.rlike(r"^[0-9]{2}$")
    return F.when(valid, hours.cast("int") * 3600 + minutes.cast("int") * 60)


def clock_to_interval(clock: Column | str) -> Column:
    """The hours and minutes of a clock text as a day-time interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), clock_seconds(clock).cast("decimal(18,6)"))


def date_plus_clock(date: Column | str, clock: Column | str, date_is_date: bool = True) -> Column:
    """Midnight UTC of ``date`` plus the clock's hours and minutes, as a timestamp.

    ``date`` is a date column, or ``yyyy-mm-dd`` text when ``date_is_date`` is
    False. The result does not
    depend on the session time zone; it is NULL when either part is missing or
    does not parse, and hours of 24 or more run into the next day.
    """
    d = _col(date)
    day = d if date_is_date else iso_date(d)
    days = F.unix_date(day).cast("bigint")
    return F.timestamp_seconds(days * _SECONDS_PER_DAY + clock_seconds(clock))


# A duration: optional +, then s, m:ss or h:mm:ss, with one to three decimals.
_DURATION = r"^\+?(?:(?:([0-9]+):)?([0-9]+):)?([0-9]+)\.([0-9]{1,3})$"


def duration_ms(text: Column | str, allow_hours: bool = True,
                require_minutes: bool = False) -> Column:
    """Milliseconds of a duration text such as ``1:27.452``, ``+5.478`` or ``1:34:50.616``.

    Outer spaces are ignored; anything else (the missing marker, an empty text,
    ``+1 Lap``, ``DNF``) gives NULL. ``allow_hours`` admits the ``h:mm:ss`` form
    and ``require_minutes`` demands the ``m:ss`` form, as lap times use.
    """
    t = F.trim(_col(text))
    matched = t.rlike(_DURATION)
    hours = F.regexp_extract(t, _DURATION, 1)
    minutes = F.regexp_extract(t, _DURATION, 2)
    seconds = F.regexp_extract(t, _DURATION, 3)
    fraction = F.rpad(F.regexp_extract(t, _DURATION, 4), 3, "0")

    def as_long(part: Column) -> Column:
        return F.when(part == "", F.lit(0)).otherwise(part.try_cast("bigint"))

    total = (as_long(hours) * 3600000 + as_long(minutes) * 60000
             + as_long(seconds) * 1000 + fraction.try_cast("bigint"))
    ok = matched
    if not allow_hours:
        ok = ok & (hours == "")
    if require_minutes:
        ok = ok & (minutes != "") & (hours == "") & ~t.startswith("+")
    return F.when(ok, total)
