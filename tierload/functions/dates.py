"""Date arithmetic for columns and for driver-side job parameters."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, last_day, trunc


def month_start(time_column: Column | str) -> Column:
    """Return the first day of the month for a date or naive UTC timestamp."""
    return trunc(time_column, "month")


def month_end(time_column: Column | str) -> Column:
    """Return the last day of the month for a date or naive UTC timestamp."""
    return last_day(time_column)


def previous_day(time_column: Column | str) -> Column:
    """Return the day before a date or naive UTC timestamp."""
    return date_sub(time_column, 1)


def month_index(time_column: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(time_column) * 12 + F.month(time_column) - 1


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention throughout the library."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def today(run_date: date | None = None) -> date:
    """Return `run_date` as a date, defaulting to the current UTC date."""
    if run_date is None:
        return utc_now().date()
    return run_date.date() if isinstance(run_date, datetime) else run_date


def yesterday(run_date: date | None = None) -> date:
    """Return the day before the run date."""
    return today(run_date) - timedelta(days=1)


def first_day_of_month(day: date) -> date:
    return date(day.year, day.month, 1)


def last_day_of_month(day: date) -> date:
    return date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def shift_month(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from `start`'s month to `end`'s month, inclusive."""
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(n_months)]
