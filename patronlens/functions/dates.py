"""Date rules for log dates, run dates and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# year, then optional -month, then optional -day followed by optional 'T' or space and anything
_LOG_DATE = r"(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\z"


def strip_space(text: Column) -> Column:
    """Text without surrounding white space (space, tab, newline, vertical tab, form feed, return)."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def parse_log_date(text: Column) -> Column:
    """Date of a log's ``logDate`` text, or NULL.

    After trimming white space the text must read year-month-day with a 4-digit year and
    1-2 digit month and day, optionally followed by 'T' or a space and more text; a year
    or year-month alone gives the first day.  Impossible dates and anything else give NULL.
    The result depends on no session setting.
    """
    t = strip_space(text)
    year = F.regexp_extract(t, _LOG_DATE, 1)
    month = F.regexp_extract(t, _LOG_DATE, 2)
    day = F.regexp_extract(t, _LOG_DATE, 3)
    iso = F.concat_ws(
        "-",
        year,
        F.lpad(F.when(month == "", "1").otherwise(month), 2, "0"),
        F.lpad(F.when(day == "", "1").otherwise(day), 2, "0"),
    )
    return F.when(year != "", iso.try_cast("date"))


def season(date: Column) -> Column:
    """Northern meteorological season: winter is December to February."""
    m = F.month(date)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isin(9, 10, 11), "autumn")
    )


def season_year(date: Column) -> Column:
    """Year a season belongs to; December counts toward the next year's winter."""
    return F.when(F.month(date) == 12, F.year(date) + 1).otherwise(F.year(date))


def date_key(date: Column) -> Column:
    """``yyyyMMdd`` as a long, 0 for NULL: the key of the date dimension."""
    key = (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint")
    return F.coalesce(key, F.lit(0).cast("bigint"))


def date_parts(date: Column) -> list[Column]:
    """day, month, year (unpadded numbers as strings, 4-digit year) and season."""
    return [
        F.dayofmonth(date).cast("string").alias("day"),
        F.month(date).cast("string").alias("month"),
        F.lpad(F.year(date).cast("string"), 4, "0").alias("year"),
        season(date).alias("season"),
    ]


def wall_clock_lit(value: dt.datetime | dt.date) -> Column:
    """A literal for comparisons with zone-less columns: a datetime becomes a
    TIMESTAMP_NTZ with the same wall clock, whatever the session time zone."""
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def format_run_date(run_date: dt.date) -> str:
    """``YYYY/MM/DD``, the folder of one day's snapshot."""
    return run_date.strftime("%Y/%m/%d")


def to_run_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
