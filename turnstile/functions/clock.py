"""Clock-time text.

Visits carry entry and exit times as text.  Accepted forms, after stripping
edge spaces:

* ``HH:MM`` or ``HH:MM:SS`` with a two-digit hour, read as that time on
  2000-01-01;
* ``YYYY-MM-DD HH:MM`` or ``YYYY-MM-DD HH:MM:SS``, read as given.

Anything else (``H:MM``, ``tbd``, ``--:--``, an impossible date or time) gives
no time.  Times are turned into whole seconds since 2000-01-01 00:00 with
plain arithmetic, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"^(?:([0-9]{4}-[0-9]{2}-[0-9]{2}) )?([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\z"
_EPOCH = "2000-01-01"


def clock_seconds(text: Column) -> Column:
    """Seconds since 2000-01-01 00:00:00 of a clock text, NULL if unreadable."""
    t = F.trim(text)
    ok = t.rlike(_CLOCK)
    day_txt = F.regexp_extract(t, _CLOCK, 1)
    hh = F.regexp_extract(t, _CLOCK, 2).try_cast("int")
    mm = F.regexp_extract(t, _CLOCK, 3).try_cast("int")
    ss_txt = F.regexp_extract(t, _CLOCK, 4)
    ss = F.when(ss_txt == "", F.lit(0)).otherwise(ss_txt.try_cast("int"))
    day = F.when(day_txt == "", F.lit(_EPOCH).cast("date")).otherwise(
        F.try_to_date(day_txt, "yyyy-MM-dd")
    )
    valid = ok & (hh <= 23) & (mm <= 59) & (ss <= 59) & day.isNotNull()
    secs = (
        F.datediff(day, F.lit(_EPOCH).cast("date")).cast("bigint") * 86400
        + hh.cast("bigint") * 3600
        + mm.cast("bigint") * 60
        + ss.cast("bigint")
    )
    return F.when(valid, secs)


def minutes_between(start_text: Column, end_text: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero; negative past midnight."""
    diff = clock_seconds(end_text) - clock_seconds(start_text)
    return F.when(diff >= 0, F.floor(diff / 60)).otherwise(F.ceil(diff / 60)).cast("bigint")


_HOUR_MINUTE = r"^([0-9]{1,2}):([0-5][0-9])\z"


def clock_hour(text: Column) -> Column:
    """Hour 0-23 of 'HH:MM' or 'H:MM' text (edge spaces ignored), else NULL."""
    t = F.trim(text)
    h = F.regexp_extract(t, _HOUR_MINUTE, 1).try_cast("int")
    return F.when(t.rlike(_HOUR_MINUTE) & (h <= 23), h)


_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} "
_TIME_OF_DAY = r"^(?:[0-9]:[0-5][0-9]|(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)\z"


def second_of_day(text: Column) -> Column:
    """Seconds since midnight of 'H:MM', 'HH:MM' or 'HH:MM:SS' text, else NULL; edge spaces and a leading date are ignored."""
    t = F.regexp_replace(F.trim(text), _DAY_PREFIX, "")
    part = lambda i: F.get(F.split(t, ":"), F.lit(i)).try_cast("int")
    return F.when(t.rlike(_TIME_OF_DAY), part(0) * 3600 + part(1) * 60 + F.coalesce(part(2), F.lit(0)))
