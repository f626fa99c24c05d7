"""Calendar expressions: month labels, month starts and completed years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(d: Column) -> Column:
    """The month of a date as ``YYYY-MM`` (null for a null date)."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(d, "MM")


def yyyymmdd(d: Column) -> Column:
    """A date written as the integer YYYYMMDD."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``: (YYYYMMDD(end) - YYYYMMDD(start)) / 10000, truncated toward 0.

    A start on 29 February completes its first year on 1 March of the next year; a start one year or
    more after ``end`` gives a negative count.
    """
    diff = yyyymmdd(end) - yyyymmdd(start)
    return ((diff - diff % 10000) / 10000).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` (dates or timestamps, compared by their date)."""
    return F.datediff(F.to_date(later), F.to_date(earlier))
