"""Time range filters that support predicate pushdown."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tierload.functions.columns import all_of, any_of, column, one_of
from tierload.functions.dates import first_day_of_month, last_day_of_month, shift_month
from tierload.functions.times import (
    TIME_TYPES,
    TimeLike,
    to_naive_utc,
    convert_time_zone,
    time_literal,
    to_utc_wall_time,
)
from tierload.naming import CREATED_AT, MONTH_OF_PREFIX, PARTITION_MONTH, UTC


def within(
    value: Column, data_type: DataType, start: TimeLike | None, end: TimeLike | None
) -> Column:
    """Return a predicate testing whether `value` is between two optional, inclusive bounds.

    A date passed as `end` includes that entire day. Date values are compared as midnight.
    """
    conditions = []
    if start is not None:
        start_utc = to_naive_utc(start)
        lower_bound = time_literal(start_utc, data_type)
        exclude_start_date = (
            isinstance(data_type, DateType) and start_utc.time() != time.min
        )
        conditions.append(
            value > lower_bound if exclude_start_date else value >= lower_bound
        )
    if end is not None:
        conditions.append(
            value <= time_literal(to_naive_utc(end, end_of_day=True), data_type)
        )
    return all_of(conditions)


def filter_time_range(
    df: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    time_column: str = CREATED_AT,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Filter to rows with `time_column` between `start` and `end`, both inclusive and optional.

    Setting either bound drops null times; with no bounds the column need not exist. Strings are
    parsed as ISO timestamps, and unparseable values fail the job unless `skip_unreadable` is set.
    """
    if start is None and end is None:
        return df
    value = column(time_column)
    data_type = df.schema[time_column].dataType
    if isinstance(data_type, StringType):
        value = _parse_utc_timestamp(value, skip_unreadable)
        data_type = TimestampNTZType()
    elif not isinstance(data_type, TIME_TYPES):
        raise TypeError(
            f"{time_column} is {data_type.simpleString()}, not a date, time or text"
        )
    return df.filter(within(value, data_type, start, end))


def get_partition_timezone(df: DataFrame, time_column: str) -> str | None:
    """Return the time zone recorded for monthly partitioning on `time_column`, or `None`."""
    if PARTITION_MONTH not in df.columns:
        return None
    comment = df.schema[PARTITION_MONTH].metadata.get("comment", "")
    match = re.fullmatch(
        rf"{re.escape(MONTH_OF_PREFIX + time_column)}(?: in (\S+))?", comment
    )
    return match and (match[1] or UTC)


def prune_months(
    df: DataFrame,
    time_column: str,
    start: TimeLike | None,
    end: TimeLike | None,
    zone: str = UTC,
) -> DataFrame:
    """Prune month partitions outside the time range. Spark cannot infer this filter itself."""
    zone = _resolve_partition_timezone(df.schema[time_column].dataType, zone)
    lower_bound = start and first_day_of_month(
        convert_time_zone(to_naive_utc(start), UTC, zone)
    )
    upper_bound = end and convert_time_zone(
        to_naive_utc(end, end_of_day=True), UTC, zone
    )
    return df.filter(
        within(col(PARTITION_MONTH).cast("date"), DateType(), lower_bound, upper_bound)
    )


def _resolve_partition_timezone(data_type: DataType, zone: str) -> str:
    return UTC if isinstance(data_type, DateType) else zone


def month_ranges(months: Iterable[date | None]) -> list[tuple[date, date]]:
    """Merge consecutive months into (first day, last day) ranges."""
    ranges: list[tuple[date, date]] = []
    for month in sorted(set(months) - {None}):
        is_consecutive = ranges and shift_month(ranges[-1][1], 1) == month
        first_day = ranges.pop()[0] if is_consecutive else month
        ranges.append((first_day, last_day_of_month(month)))
    return ranges


def filter_months(
    df: DataFrame, time_column: str, months: Collection[date | None], zone: str = UTC
) -> DataFrame:
    """Filter to whole calendar months, using range predicates so any source can skip other data.

    `None` in `months` selects rows with a null time. If the table is partitioned by these months,
    other partitions are pruned too, so drop its month column if you modify `time_column`.
    """
    if get_partition_timezone(df, time_column) == zone:
        df = df.filter(one_of(col(PARTITION_MONTH).cast("date"), months))
    value = column(time_column)
    data_type = df.schema[time_column].dataType
    zone, conditions = _resolve_partition_timezone(data_type, zone), []
    for first_day, last_day in month_ranges(months):
        bounds = to_naive_utc(first_day), to_naive_utc(last_day, end_of_day=True)
        conditions.append(
            within(
                value,
                data_type,
                *(convert_time_zone(bound, zone, UTC) for bound in bounds),
            )
        )
    return df.filter(
        any_of([*conditions, value.isNull()] if None in months else conditions)
    )


def _parse_utc_timestamp(text: Column, skip_unreadable: bool) -> Column:
    """Parse any castable time string to UTC. A direct `timestamp_ntz` cast drops the offset."""
    has_zone = text.rlike(r":\d+(\.\d*)?\s*[^\d\s:.]")
    utc_time = to_utc_wall_time(text.try_cast("timestamp"), TimestampType())
    parsed = when(has_zone, utc_time).otherwise(text.try_cast("timestamp_ntz"))
    if skip_unreadable:
        return parsed
    parse_error = raise_error(concat(lit("not a date or time: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))
