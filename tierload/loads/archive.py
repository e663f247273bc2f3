"""Archive monthly partitions that are past their retention period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tierload.functions.dates import shift_month, today
from tierload.loads.carry_over import recover_carry_over
from tierload.naming import PARTITION_MONTH
from tierload.targets.base import FileTarget


def archive_months(
    table: FileTarget,
    archive: FileTarget,
    retention_months: int,
    run_date: date | None = None,
) -> list[date]:
    """Move partitions more than `retention_months` before the run date's month to `archive`.

    Load timestamps and duplicates are preserved, and rows with a null date stay in the table. A
    partition is dropped only after it is archived, so an interrupted run is safe to retry. Returns
    the archived months.
    """
    months = copy_to_archive(table, archive, retention_months, run_date)
    table.drop_partitions(table.partitions_of(months))
    return months


def copy_to_archive(
    table: FileTarget,
    archive: FileTarget,
    retention_months: int,
    run_date: date | None = None,
) -> list[date]:
    """Run the copy step of `archive_months` without dropping the source partitions.

    For a month already in the archive, only missing rows are appended. This makes retries
    idempotent and stops late-arriving rows from overwriting a previously archived month.
    """
    recover_carry_over(table)
    recover_carry_over(archive)
    cutoff_month = shift_month(today(run_date), -retention_months)
    expired_months = sorted(
        month for month in table.months() if month and month < cutoff_month
    )
    archived_months = (
        set(expired_months) & archive.months() if archive.exists() else set()
    )

    def read_expired_rows(months: set[date]) -> DataFrame:
        return archive.fit(table.read_months(months).drop(PARTITION_MONTH))

    df = read_expired_rows(set(expired_months) - archived_months)
    if archived_months:
        df = df.union(
            read_expired_rows(archived_months).exceptAll(
                archive.read_months(archived_months)
            )
        )
    archive.append(df, regroup=bool(archived_months))
    return expired_months
