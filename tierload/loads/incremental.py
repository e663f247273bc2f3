"""Incremental loads that extract only new source rows."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierload.functions.columns import column, create_local_df
from tierload.functions.dates import utc_now
from tierload.functions.times import TimeLike, to_naive_utc
from tierload.loads.period import load_period
from tierload.naming import CREATED_AT
from tierload.operators.periods import find_period
from tierload.operators.time_range import filter_months, filter_time_range
from tierload.targets.base import FileTarget, Target

_RUN_LOG_SCHEMA = (
    "run_dttm timestamp_ntz, mark_before timestamp_ntz, mark_after timestamp_ntz, "
    "n_extracted bigint, n_stored bigint"
)


class IncrementalRun(NamedTuple):
    """The run log entry for one run of `extract_increment`."""

    run_dttm: datetime
    mark_before: datetime | None
    mark_after: datetime | None
    n_extracted: int
    n_stored: int


def run_log(target: FileTarget) -> FileTarget:
    """Return the `<name>_runs` table, which persists the high watermark between runs."""
    return target.companion("runs")


def extract_increment(
    source: DataFrame, target: FileTarget, run_time: TimeLike | None = None
) -> IncrementalRun:
    """Period-load source rows at or after the saved watermark, then advance it to the latest row.

    The watermark tracks the target's period column. Rows exactly at the watermark are reread and
    overwritten, since more may have arrived with that timestamp. The watermark advances only after
    the load, so a failed run can be retried. Late-arriving rows older than the watermark are
    missed; see `reload_late_months` for those.
    """
    run_time = utc_now() if run_time is None else to_naive_utc(run_time)
    period_column = target.table.period_column
    log = run_log(target)
    watermark = log.read().agg(F.max("mark_after")).first()[0] if log.exists() else None
    dated_df = source.filter(column(period_column).isNotNull())
    batch_df = filter_time_range(dated_df, start=watermark, time_column=period_column)
    period = load_period(batch_df, target, run_time)
    new_watermark = watermark if period.hi is None else to_naive_utc(period.hi)
    run = IncrementalRun(
        run_time, watermark, new_watermark, period.n_rows, target.read().count()
    )
    log.append(create_local_df(target.spark, [run], _RUN_LOG_SCHEMA))
    return run


def reload_late_months(
    source: DataFrame,
    target: Target,
    since: TimeLike,
    loaded_at: TimeLike | None = None,
    *,
    arrival_column: str = CREATED_AT,
) -> tuple[date, ...]:
    """Fully reload each month containing a row that arrived at or after `since`.

    Period-loading only the late rows would delete the existing rows between them. Undated
    rows belong to no month and are ignored. Returns the months that were reloaded.
    """
    period_column = target.table.period_column
    arrivals_df = filter_time_range(source, since, time_column=arrival_column)
    time_zone = target.table.month_zone
    months = find_period(arrivals_df, period_column, time_zone).months
    load_period(
        filter_months(source, period_column, months, time_zone), target, loaded_at
    )
    return months
