"""Upsert and delete by key in a table partitioned by month.

Both operations first scan only the key and period columns to find the affected partitions, then
rewrite only those. Small key sets are broadcast to avoid shuffling the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierload.functions.columns import to_name_list
from tierload.loads.basic import prepare
from tierload.loads.carry_over import recover_carry_over
from tierload.naming import Table, quote
from tierload.operators.audit_columns import LoadTimestamp, period_month, period_type
from tierload.operators.latest import latest_per_key
from tierload.operators.skew import fits_broadcast, join_lookup
from tierload.storage import Staging
from tierload.targets.base import Month, Target


def upsert_by_key(
    batch: DataFrame,
    target: Target,
    key: str | Sequence[str],
    order_by: str | Sequence[str] = (),
    loaded_at: LoadTimestamp = None,
) -> set[Month]:
    """Upsert the latest batch row per key, replacing that key's existing rows in every month.

    Rows are ranked by `order_by`. Unlike a period load, this moves a record whose date was
    corrected and keeps records missing from the batch. Rows with a null date are loaded too.
    Returns the rewritten months.
    """
    key = to_name_list(key)
    period_column = target.table.period_column
    period_type(batch, period_column)
    latest_df = prepare(latest_per_key(batch, key, order_by), target, loaded_at)
    target.create(latest_df.schema)
    with Staging(target.spark) as staging:
        latest_df = staging.keep(latest_df)
        counts_by_month = _count_rows_by_month(latest_df, target.table)
        keys = latest_df.select(*map(quote, key))
        n_keys = sum(counts_by_month.values())
        months = set(counts_by_month)
        if period_column not in key:
            months |= _find_months_with_keys(target, keys, n_keys)
        _rewrite_months(target, months, keys, n_keys, latest_df)
    return months


def erase_by_key(keys: DataFrame, target: Target) -> set[Month]:
    """Delete target rows that match a row of `keys` on all of its columns.

    Keys containing a null are ignored. Returns the rewritten months.
    """
    with Staging(target.spark) as staging:
        keys = staging.keep(keys.dropna().distinct())
        n_keys = keys.count()
        recover_carry_over(target)
        months = _find_months_with_keys(target, keys, n_keys)
        _rewrite_months(target, months, keys, n_keys, None)
    return months


def _count_rows_by_month(df: DataFrame, table: Table) -> dict[Month, int]:
    month = period_month(df, table.period_column, table.month_zone)
    return dict(df.groupBy(month).count().collect())


def _find_months_with_keys(target: Target, keys: DataFrame, n_keys: int) -> set[Month]:
    matched_df = join_lookup(target.read(), keys, keys.columns, "semi", at_most=n_keys)
    return set(_count_rows_by_month(matched_df, target.table))


def _rewrite_months(
    target: Target,
    months: set[Month],
    keys: DataFrame,
    n_keys: int,
    upserts_df: DataFrame | None,
) -> None:
    if months:
        df = join_lookup(
            target.read_months(months), keys, keys.columns, "anti", at_most=n_keys
        )
        df = df if upserts_df is None else df.unionByName(upserts_df)
        target.replace_months(df, months, regroup=not fits_broadcast(n_keys))
