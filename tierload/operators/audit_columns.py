"""The load timestamp and partition month columns that loads add to a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.types import DataType, DateType

from tierload.errors import InvalidPeriodColumn
from tierload.functions.columns import column
from tierload.functions.dates import month_start, utc_now
from tierload.functions.times import (
    TIME_TYPES,
    TimeLike,
    time_literal,
    to_utc_wall_time,
)
from tierload.naming import LOAD_STAMP, PARTITION_MONTH, UTC

LoadTimestamp = TimeLike | Column | None


def stamp_load_time(df: DataFrame, loaded_at: LoadTimestamp = None) -> DataFrame:
    """Set `utc_upload_dttm`, replacing any column of that name.

    Defaults to the time of this call, as a literal so that it is the same across rows and retries.
    Pass a column for per-row timestamps, for example to preserve them when copying existing rows.
    """
    if not isinstance(loaded_at, Column):
        loaded_at = time_literal(utc_now() if loaded_at is None else loaded_at)
    return df.withColumn(LOAD_STAMP, loaded_at)


def period_type(df: DataFrame, period_column: str | None) -> DataType:
    """Return the period column's type, validating that it exists and is a date or timestamp."""
    if period_column not in df.columns:
        raise InvalidPeriodColumn(
            f"period column {period_column!r} is not in {df.columns}"
        )
    data_type = df.schema[period_column].dataType
    if not isinstance(data_type, TIME_TYPES):
        raise InvalidPeriodColumn(
            f"period column {period_column!r} is {data_type.simpleString()}, not a date or time"
        )
    return data_type


def period_as_utc(df: DataFrame, period_column: str) -> Column:
    """Return the period column as a date or a timezone-naive UTC timestamp."""
    return to_utc_wall_time(column(period_column), period_type(df, period_column))


def period_month(df: DataFrame, period_column: str, time_zone: str = UTC) -> Column:
    """Return the first day of the period column's month in `time_zone`, or null for undated rows.

    Date columns are not converted between time zones.
    """
    period_time = period_as_utc(df, period_column)
    if time_zone != UTC and period_type(df, period_column) != DateType():
        period_time = convert_timezone(lit(UTC), lit(time_zone), period_time)
    return month_start(period_time)


def add_partition_month(
    df: DataFrame, period_column: str, time_zone: str = UTC
) -> DataFrame:
    return df.withColumn(PARTITION_MONTH, period_month(df, period_column, time_zone))
