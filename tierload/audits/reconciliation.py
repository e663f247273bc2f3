"""Reconcile records between two warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from tierload.naming import CREATED_AT, quote
from tierload.operators.audit_columns import period_as_utc
from tierload.operators.distinct import comparable_columns


def compare_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows from both DataFrames with `in_left` and `in_right` flags.

    Uses a single aggregation instead of two deduplications and a full outer join.
    """
    union_df = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    return union_df.groupBy(*comparable_columns(union_df, left.columns)).agg(
        bool_or("_is_left").alias("in_left"),
        bool_or(~col("_is_left")).alias("in_right"),
    )


def reconcile_by_day(
    landed: DataFrame, stored: DataFrame, time_column: str = CREATED_AT
) -> DataFrame:
    """Count each day's distinct records found only in `landed`, only in `stored`, or in both.

    Records are compared on the columns of `landed`. Days with a mismatch are flagged for reload.
    """
    diff_df = compare_sets(landed, stored.select(*map(quote, landed.columns)))
    is_landed = col("in_left")
    is_stored = col("in_right")
    return diff_df.groupBy(
        period_as_utc(diff_df, time_column).cast("date").alias("created_dt")
    ).agg(
        count_if(is_landed & is_stored).alias("n_both"),
        count_if(~is_stored).alias("n_landed_only"),
        count_if(~is_landed).alias("n_stored_only"),
        bool_or(is_landed != is_stored).alias("needs_reload"),
    )
