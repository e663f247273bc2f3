"""UTC timestamp handling, independent of the Spark session and Python process time zones.

The library treats every naive timestamp as UTC. Spark does not: it interprets a Python datetime
in the local time zone and converts between its two timestamp types in the session time zone.
All time values passed into or out of expressions must therefore go through this module.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    left,
    length,
    lit,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TimeLike = datetime | date | str

TIME_TYPES = (DateType, TimestampNTZType, TimestampType)

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
DATE_PATTERN = rf"\A{_DATE}\z"
TIME_PATTERN = (
    rf"\A{_DATE}[T ]{_HOUR_MINUTE}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE})?\z"
)


def to_naive_utc(value: TimeLike, *, end_of_day: bool = False) -> datetime:
    """Convert a datetime, date or ISO string to a naive UTC datetime.

    A date maps to the start of the day, or to its last microsecond if `end_of_day` is set.
    """
    if isinstance(value, str):
        try:
            value = date.fromisoformat(value)
        except ValueError:
            value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    if isinstance(value, date):
        return datetime.combine(value, time.max if end_of_day else time.min)
    raise TypeError(f"expected a date, a datetime or ISO text, got {value!r}")


def convert_time_zone(
    timestamp: datetime, source_zone: str, target_zone: str
) -> datetime:
    """Convert a naive datetime from `source_zone` to `target_zone`.

    Values in the minimum or maximum year are sentinels for an open bound and are left unchanged.
    """
    if source_zone == target_zone or timestamp.year in (date.min.year, date.max.year):
        return timestamp
    source_tz, target_tz = (
        datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)
        for zone in (
            name.replace("UTC", "+00:00") for name in (source_zone, target_zone)
        )
    )
    return (
        timestamp.replace(tzinfo=source_tz).astimezone(target_tz).replace(tzinfo=None)
    )


def time_literal(value: TimeLike, data_type: DataType = TimestampNTZType()) -> Column:
    """Build a literal of the given date or timestamp type, to allow predicate pushdown."""
    timestamp = to_naive_utc(value)
    if isinstance(data_type, DateType):
        return expr(f"DATE '{timestamp.date()}'")
    if isinstance(data_type, TimestampType):
        return expr(f"TIMESTAMP '{timestamp}Z'")
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def literal(value: object) -> Column:
    """Like `F.lit`, but exact for naive datetimes and for dates in any century."""
    if isinstance(value, datetime):
        return time_literal(
            value, TimestampType() if value.tzinfo else TimestampNTZType()
        )
    return time_literal(value, DateType()) if isinstance(value, date) else lit(value)


def to_utc_wall_time(value: Column, data_type: DataType) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC. DATE and TIMESTAMP_NTZ values are unchanged."""
    if isinstance(data_type, TimestampType):
        return timestamp_add(
            "MICROSECOND", unix_micros(value), time_literal("1970-01-01")
        )
    return value


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`, both naive timestamps."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def epoch_micros(value: Column, data_type: DataType) -> Column:
    """Return microseconds since the Unix epoch (UTC) for a DATE, TIMESTAMP or TIMESTAMP_NTZ."""
    if isinstance(data_type, TimestampType):
        return unix_micros(value)
    return micros_between(time_literal("1970-01-01"), value.cast("timestamp_ntz"))


def convert_time(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert between date and timestamp types, treating naive values as UTC."""
    if isinstance(target_type, TimestampType):
        return timestamp_micros(epoch_micros(value, source_type))
    return to_utc_wall_time(value, source_type).cast(target_type)


def parse_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` date, returning null if it is invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with seconds to naive UTC, or null if invalid. No offset means UTC."""
    offset_sign = substring(text, -6, 1)
    offset_hours = substring(text, -6, 3).try_cast("int")
    offset_minutes = concat(offset_sign, substring(text, -2, 2)).try_cast("int")
    local_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    adjusted_ts = timestamp_add(
        "MINUTE", -(offset_hours * 60 + offset_minutes), local_ts
    )
    utc_ts = when(offset_sign.isin("+", "-"), adjusted_ts).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return when(text.rlike(TIME_PATTERN), utc_ts)
