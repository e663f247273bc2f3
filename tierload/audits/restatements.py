"""Dry-run reports showing how a period load would change a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tierload.audits.reconciliation import compare_sets
from tierload.functions.columns import column
from tierload.functions.times import literal
from tierload.naming import PARTITION_MONTH, quote
from tierload.operators.audit_columns import period_month
from tierload.operators.distinct import count_duplicates, distinct_rows
from tierload.operators.periods import find_period, retain_outside_period
from tierload.operators.skew import join_lookup
from tierload.operators.unions import union_by_name


def preview_period_load(
    stored: DataFrame, batch: DataFrame, period_column: str
) -> DataFrame:
    """Count the rows the load would remove, deduplicate and add in each month.

    Full rows are compared only in the period's first and last months. For all other months, only
    the period column is read.
    """
    period = find_period(batch, period_column)
    month = period_month(stored, period_column).alias(PARTITION_MONTH)
    stored_counts_df = stored.groupBy(month).agg(
        count("*").alias("n_stored"),
        count_if(period.replaces(stored, period_column)).alias("n_removed"),
    )
    retained_df = count_duplicates(retain_outside_period(stored, period, period_column))
    duplicate_counts_df = retained_df.select(
        month, (col("n_copies") - 1).alias("n_collapsed")
    )
    added_df = distinct_rows(batch.filter(column(period_column).isNotNull())).select(
        period_month(batch, period_column).alias(PARTITION_MONTH),
        lit(1).alias("n_added"),
    )
    count_columns = ["n_stored", "n_removed", "n_collapsed", "n_added"]
    action = (
        when(col("n_added") > 0, "rewritten")
        .when(
            col(PARTITION_MONTH).between(literal(period.lo), literal(period.hi)), "gap"
        )
        .otherwise("untouched")
    )
    return (
        union_by_name([stored_counts_df, duplicate_counts_df, added_df])
        .groupBy(PARTITION_MONTH)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
        .select(
            PARTITION_MONTH,
            action.alias("month_action"),
            *count_columns,
            expr("n_stored - n_removed - n_collapsed + n_added").alias("n_after"),
        )
    )


def find_changed_keys(
    stored: DataFrame,
    batch: DataFrame,
    period_column: str,
    key: str,
    amount_column: str,
) -> DataFrame:
    """Return the keys whose rows the load would change, labeled 'added', 'dropped' or 'changed'.

    Distinct rows are compared on the batch's columns, ignoring load timestamps and duplicates.
    """
    period = find_period(batch, period_column)
    old_df = stored.filter(period.replaces(stored, period_column)).select(
        *map(quote, batch.columns)
    )
    new_df = batch.filter(column(period_column).isNotNull())
    is_old = col("in_left")
    is_new = col("in_right")
    change_kind = (
        when(col("n_old") == 0, "added")
        .when(col("n_new") == 0, "dropped")
        .otherwise("changed")
        .alias("change_kind")
    )
    return (
        compare_sets(old_df, new_df)
        .groupBy(column(key))
        .agg(
            count_if(is_old).alias("n_old"),
            count_if(is_new).alias("n_new"),
            F.sum(when(is_old, column(amount_column))).alias("old_amount"),
            F.sum(when(is_new, column(amount_column))).alias("new_amount"),
            bool_or(is_old != is_new).alias("differs"),
        )
        .filter("differs")
        .select(column(key), change_kind, "n_old", "n_new", "old_amount", "new_amount")
    )


def find_stale_duplicates(
    stored: DataFrame, batch: DataFrame, period_column: str, key: str
) -> DataFrame:
    """Find stored rows that the load would retain even though their key is in the batch.

    This happens when a date correction moves a record into the load period from outside it.
    Returns one row per key and stale timestamp, with the key's latest timestamp in the batch.
    """
    period = find_period(batch, period_column)
    ts = column(period_column)
    batch_by_key = batch.filter(ts.isNotNull()).groupBy(column(key))
    latest_df = batch_by_key.agg(F.max(ts).alias(f"batch_{period_column}"))
    retained_df = stored.filter(~period.replaces(stored, period_column)).select(
        column(key), ts.alias(f"stale_{period_column}")
    )
    stale_df = count_duplicates(
        join_lookup(retained_df, latest_df, key, "inner", at_most=period.n_rows)
    )
    return stale_df.select(
        *map(quote, [*retained_df.columns, "n_copies", latest_df.columns[1]])
    )
