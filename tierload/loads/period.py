"""Period load: overwrite a batch's time range in a table partitioned by month."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tierload.errors import SchemaMismatch
from tierload.functions.columns import any_of, column
from tierload.functions.times import literal
from tierload.loads.basic import add_new_columns, prepare
from tierload.loads.carry_over import CarryOverTable
from tierload.loads.quarantine import ROW, Quarantine, load_id, quarantine_undated
from tierload.naming import LOAD_STAMP
from tierload.operators.audit_columns import LoadTimestamp, period_type, stamp_load_time
from tierload.operators.distinct import distinct_rows
from tierload.operators.periods import Period, find_period, find_periods
from tierload.operators.unions import union_distinct
from tierload.targets.base import FileTarget, Target

logger = logging.getLogger(__name__)

# Maximum number of batches applied in one rewrite. The limit keeps the filter predicates small.
BATCHES_PER_REWRITE = 48


def load_period(
    batch: DataFrame,
    target: Target,
    loaded_at: LoadTimestamp = None,
    *,
    quarantine: Quarantine | None = None,
    clear_gap_months: bool = False,
    safeguard: bool = False,
    batch_name: str | None = None,
    is_distinct: bool = False,
) -> Period:
    """Overwrite the target rows between the batch's minimum and maximum time, inclusive.

    Only months in which the batch has rows are rewritten. Within those months, existing rows
    outside the range keep their load timestamps, and exact duplicates are removed. This is a range
    overwrite, not an upsert: existing rows in the range that the batch omits are deleted.

    Months inside the range with no batch rows are left unchanged, so that one outlier date cannot
    delete years of data. `clear_gap_months` clears those months after the others are written.

    Rows with a null period column go to `quarantine`; without one, the batch is rejected. They
    overwrite the entries of an earlier load with the same load timestamp and `batch_name`, which
    defaults to the time range.

    An empty batch is a no-op. At most two existing months are read, regardless of the range or
    table size. The batch is scanned twice, for its time range and then for its rows, so stage it if
    it is expensive. Set `is_distinct` if it has no duplicates to skip its deduplication shuffle.

    `safeguard` backs up the retained rows of a file target, so that they survive an application
    crash during Spark's commit; the next load restores them.
    """
    period_column = target.table.period_column
    period_type(batch, period_column)
    prepared_df = prepare(batch, target, loaded_at)
    period = find_period(prepared_df, period_column, target.table.month_zone)
    batch_key = batch_name or period.months and (period.lo, period.hi)
    load_key = load_id(loaded_at, batch_key) if batch_key else None
    quarantine_undated(batch, period_column, period.n_undated, quarantine, load_key)
    # If a live source grows between the two scans, defer its newer rows to the next load.
    # Otherwise they could overwrite a month whose existing rows were not carried over.
    bounded_df = prepared_df.filter(period.replaces(prepared_df, period_column))
    months_to_clear = period.gap_months if clear_gap_months else []
    _rewrite_months(
        target,
        bounded_df,
        [period],
        months_to_clear,
        safeguard=safeguard,
        is_distinct=is_distinct,
    )
    return period


def load_period_widening(
    batch: DataFrame,
    target: FileTarget,
    loaded_at: LoadTimestamp = None,
    *,
    quarantine: Quarantine | None = None,
) -> Period:
    """Run a period load with schema evolution: on a mismatch, add the new columns and retry."""
    try:
        return load_period(batch, target, loaded_at, quarantine=quarantine)
    except SchemaMismatch:
        if not add_new_columns(batch, target):
            raise
    return load_period(batch, target, loaded_at, quarantine=quarantine)


def load_periods(
    batches: DataFrame,
    target: Target,
    batch_column: str,
    loaded_at: LoadTimestamp = None,
    *,
    quarantine: Quarantine | None = None,
) -> dict[object, Period]:
    """Run a period load for each batch, ordered by `batch_column`, which is not written.

    `loaded_at` may be a column derived from `batch_column` to give each batch its own timestamp.
    """
    period_column = target.table.period_column
    periods = find_periods(
        batches, period_column, batch_column, target.table.month_zone
    )
    n_undated = sum(period.n_undated for period in periods.values())
    batch_name = column(batch_column).cast("string")
    quarantine_undated(batches, period_column, n_undated, quarantine, batch_name)
    if quarantine:
        quarantine.clear(
            ROW, (str(key) for key, period in periods.items() if not period.n_undated)
        )
    timestamped_df = stamp_load_time(batches, loaded_at)
    for group in group_batches(periods):
        apply_periods(timestamped_df, target, batch_column, group)
    if not periods:
        apply_periods(timestamped_df, target, batch_column, {})
    return periods


def group_batches(periods: Mapping[object, Period]) -> list[dict[object, Period]]:
    """Split the batches into consecutive groups of at most `BATCHES_PER_REWRITE`."""
    items = list(periods.items())
    starts = range(0, len(items), BATCHES_PER_REWRITE)
    return [dict(items[start : start + BATCHES_PER_REWRITE]) for start in starts]


def apply_periods(
    timestamped_df: DataFrame,
    target: Target,
    batch_column: str,
    periods: Mapping[object, Period],
) -> None:
    """Apply the batches in one rewrite, with the same result as loading them sequentially.

    Where time ranges overlap, the last batch takes precedence. Resolving overlaps up front means
    each month is rewritten once instead of once per batch.
    """
    period_column = target.table.period_column
    batch_matches = [
        when(period.replaces(timestamped_df, period_column), literal(batch_key))
        for batch_key, period in reversed(periods.items())
    ]
    is_latest = (
        column(batch_column) == coalesce(*batch_matches)
        if batch_matches
        else lit(False)
    )
    df = prepare(
        timestamped_df.filter(is_latest).drop(batch_column), target, col(LOAD_STAMP)
    )
    _rewrite_months(target, df, list(periods.values()))


def _rewrite_months(
    target: Target,
    df: DataFrame,
    periods: Sequence[Period],
    months_to_clear: Sequence[date] = (),
    *,
    safeguard: bool = False,
    is_distinct: bool = False,
) -> None:
    months = {month for period in periods for month in period.months}
    target.create(df.schema)
    if not months:
        return
    fully_replaced_months = {
        month for period in periods for month in period.months[1:-1]
    }
    existing_df = target.read_months(months - fully_replaced_months)
    retained_df = existing_df.filter(
        ~any_of(p.replaces(existing_df, target.table.period_column) for p in periods)
    )
    # Retained rows fall outside the replaced ranges, so they cannot duplicate a batch row.
    merged_df = (
        df.unionByName(distinct_rows(retained_df))
        if is_distinct
        else union_distinct([df, retained_df])
    )
    needs_backup = safeguard and isinstance(target, FileTarget)
    with CarryOverTable(target).holding(retained_df) if needs_backup else nullcontext():
        target.replace_months(merged_df, months.union(months_to_clear))
    logger.info(
        "%s: rewrote the months %s", target.table, ", ".join(map(str, sorted(months)))
    )
