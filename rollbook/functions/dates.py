"""Date column expressions: calendar dates, digit dates, ages and day distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, _col

ADULT_AGE = 18


def cast_to_date(ts: ColumnOrName) -> Column:
    """Calendar date of a ``timestamp_ntz``; the time of day is dropped, no zone shift."""
    return _col(ts).cast("date")


def date_to_yyyymmdd(ts: ColumnOrName) -> Column:
    """Calendar date as eight characters: 4-digit year, 2-digit month and day."""
    return F.date_format(_col(ts), "yyyyMMdd")


def yyyymmdd_number(ts: ColumnOrName) -> Column:
    """The number spelled by :func:`date_to_yyyymmdd`, computed without text."""
    c = _col(ts)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def integer_div(a: Column, b: int) -> Column:
    """Integer division truncating toward zero, as an int."""
    return F.call_function("div", a, F.lit(b)).cast("int")


def age_in_years(birth: ColumnOrName, as_of: Column) -> Column:
    """Completed years: ``(yyyymmdd(as_of) - yyyymmdd(birth)) div 10000``.

    Only calendar dates matter, so a 29 February birthday advances on 1 March
    in common years. NULL when the birth date is NULL.
    """
    return integer_div(yyyymmdd_number(as_of) - yyyymmdd_number(birth), 10000)


def date_diff_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Midnights crossed from ``start`` to ``end``: the calendar-date difference."""
    return F.datediff(_col(end), _col(start))


def open_end(end: ColumnOrName, as_of: Column) -> Column:
    """An interval end where NULL means "now" (the run's clock), never "forever"."""
    return F.coalesce(_col(end), as_of)
