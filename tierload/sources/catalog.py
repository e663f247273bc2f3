"""Read tables from the session catalog, which may be a Hive metastore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierload.functions.times import TimeLike
from tierload.naming import CREATED_AT, quote
from tierload.operators.time_range import (
    filter_time_range,
    get_partition_timezone,
    prune_months,
)


def scan_table(
    spark: SparkSession,
    database: str,
    name: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    time_column: str = CREATED_AT,
    month_zone: str | None = None,
) -> DataFrame:
    """Read a catalog table by its physical name, such as `ods_payments`.

    Monthly partitions are pruned when they are derived from `time_column`. Tables written by this
    library record that source column. For other tables, pass `month_zone` to declare that
    `partition_month` is the month of `time_column` in that time zone.
    """
    df = spark.table(quote(database, name))
    if timezone := get_partition_timezone(df, time_column) or month_zone:
        df = prune_months(df, time_column, start, end, timezone)
    return filter_time_range(df, start, end, time_column=time_column)
