"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch falls on a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the ``year`` and ``month`` columns of a date, for use in ``withColumns``."""
    return {"year": F.year(date), "month": F.month(date)}


def month_label(month: Column) -> Column:
    """Zero-pad a month number to two digits."""
    return F.lpad(month.cast("string"), 2, "0")


def year_month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyy-MM``, or return null if either is null."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month_label(month))


def month_number(date: Column) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date) * 12 + F.month(date) - 1


def month_parts(index: Column) -> dict[str, Column]:
    """Convert a :func:`month_number` index to ``year`` and ``month`` columns."""
    return {
        "year": F.floor(index / 12).cast("int"),
        "month": (index % 12 + 1).cast("int"),
    }


def week_number(date: Column) -> Column:
    """Return a sequential week index that increments every Monday."""
    return F.floor((F.unix_date(date) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_start_date(week: Column) -> Column:
    """Return the Monday of the week with the given :func:`week_number`."""
    return F.date_from_unix_date(week * 7 - _EPOCH_WEEKDAY)


def last_complete_week(date: Column) -> Column:
    """Return the index of the latest week that ends on or before ``date``."""
    return week_number(F.date_add(date, 1)) - 1


def date_offset(start: Column, days: Column) -> Column:
    """Add a number of days to a start date."""
    return F.date_add(start, days.cast("int"))


def epoch() -> Column:
    """Return the Unix epoch as a ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``TIMESTAMP_NTZ`` values."""
    return (end - start).cast("long")


def received_between(start: str | None, end: str | None) -> Column:
    """Check whether ``received_at`` is in ``[start, end)``. None leaves that side unbounded."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= F.col("received_at") >= F.lit(start).cast("timestamp_ntz")
    if end is not None:
        in_range &= F.col("received_at") < F.lit(end).cast("timestamp_ntz")
    return in_range
