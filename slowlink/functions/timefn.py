"""Local-time column functions.

Local time is a fixed offset from UTC, so every conversion is plain integer arithmetic on
epoch seconds and day numbers: no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400

# Korean weekday names, Monday first: the form the accident records use
KOREAN_WEEKDAYS = ["월", "화", "수", "목", "금", "토", "일"]


def hour_from_label(label: Column) -> Column:
    """Integer hour of a label like '14시', ' 09시' or '9 시 '; null when not an integer."""
    return F.regexp_replace(label, r"[시\s]", "").try_cast("int")


def parse_local_date(text: Column) -> Column:
    """DATE of a 'YYYY-MM-DD' string; null when it does not parse."""
    return F.try_to_date(text, "yyyy-MM-dd")


def local_epoch(date: Column, hour: Column, utc_offset_s: int) -> Column:
    """Epoch seconds of local ``date`` at ``hour``:00:00."""
    return (F.unix_date(date).cast("long") * DAY_S + hour.cast("long") * 3600
            - F.lit(utc_offset_s).cast("long"))


def local_ts_to_epoch(text: Column, utc_offset_s: int) -> Column:
    """Epoch seconds of a local 'YYYY-MM-DD HH:MM:SS' string."""
    date = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hms = F.substring(text, 12, 8)
    hh = F.substring(hms, 1, 2).try_cast("long")
    mm = F.substring(hms, 4, 2).try_cast("long")
    ss = F.substring(hms, 7, 2).try_cast("long")
    return (F.unix_date(date).cast("long") * DAY_S + hh * 3600 + mm * 60 + ss
            - F.lit(utc_offset_s).cast("long"))


def local_date_of_epoch(epoch: Column, utc_offset_s: int) -> Column:
    """Local DATE of epoch seconds."""
    return F.date_from_unix_date(F.floor((epoch + F.lit(utc_offset_s)) / DAY_S).cast("int"))


def ymd_to_date(ymd: Column) -> Column:
    """DATE of an 8-digit 'YYYYMMDD' string."""
    return F.try_to_date(ymd, "yyyyMMdd")


def relative_bin(point_time: Column, t0: Column, bin_s: int) -> Column:
    """Bin index of a time relative to t0, floored (one second before t0 is bin -1)."""
    return F.floor((point_time - t0) / F.lit(bin_s)).cast("int")


def weekday_index(date: Column) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(date)


def korean_weekday(date: Column) -> Column:
    """Korean day name of a date."""
    names = F.array(*[F.lit(n) for n in KOREAN_WEEKDAYS])
    return F.element_at(names, F.weekday(date) + 1)


def week_monday(date: Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_sub(date, F.weekday(date))


def sibling_weekdays(date: Column) -> Column:
    """Monday-to-Friday dates of the date's ISO week without the date itself, ascending.

    Four dates for a weekday, five for a Saturday or Sunday.
    """
    monday = week_monday(date)
    week = F.sequence(monday, F.date_add(monday, 4))
    return F.filter(week, lambda d: d != date)


def comparison_days(date: Column) -> Column:
    """The date followed by its sibling weekdays: array position is the day offset."""
    return F.concat(F.array(date), sibling_weekdays(date))
