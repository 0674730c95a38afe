"""Calendar helpers that never depend on the session time zone.

All times are ``timestamp_ntz``. Literals are built from ISO text so that the
value the caller meant is the value compared, on any cluster time zone, and
they stay literals so Catalyst can fold them and push filters into the scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str


def to_datetime(value: DateLike) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def to_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def ts_lit(value: DateLike) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: DateLike) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by calendar months, clamping to the last day of a shorter month."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def midnights_between(start: Column, end: Column) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(end, start)


def date_key(col: Column) -> Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def sunday_week(col: Column) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on Sunday (1 to 54)."""
    offset = F.dayofyear(col) + F.dayofweek(F.trunc(col.cast("date"), "year")) - 2
    return (F.floor(offset / 7) + 1).cast("int")


def month_start(col: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col.cast("date"), "month")


def day_label(col: Column) -> Column:
    """The date as ``yyyymmdd`` text, built from its parts rather than a zone-aware formatter."""
    return F.format_string("%04d%02d%02d", F.year(col), F.month(col), F.dayofmonth(col))


def default_range(
    start: DateLike | None,
    end: DateLike | None,
    as_of: DateLike,
    *,
    days_back: int | None = None,
    months_back: int | None = None,
) -> tuple[dt.date, dt.date]:
    """Fill missing report bounds from the run time, as dates.

    The start counts back from ``as_of`` even when an end is given; the end
    defaults to the date of ``as_of``.
    """
    today = to_date(as_of)
    if start is None:
        if months_back is not None:
            start = add_months(today, -months_back)
        else:
            start = today - dt.timedelta(days=days_back or 0)
    if end is None:
        end = today
    return to_date(start), to_date(end)


def in_day_range(col: Column, start: DateLike, end: DateLike) -> Column:
    """``start 00:00 <= col <= end 00:00``; later times on the end day fall outside."""
    return col.between(ts_lit(to_date(start)), ts_lit(to_date(end)))


def midnight(col: Column) -> Column:
    """Midnight of the day of a ``timestamp_ntz``, as ``timestamp_ntz`` (no zone involved)."""
    return col.cast("date").cast("timestamp_ntz")


def week_start(col: Column) -> Column:
    """The Monday on or before the date of ``col``, as a date."""
    d = col.cast("date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hour_number(col: Column) -> Column:
    """Hours since 1970-01-01 00:00 of the wall-clock time (a zone-free bucket number)."""
    return F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(col)
