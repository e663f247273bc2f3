"""Period loads that can be rolled back, even after later loads have run.

Three companion tables support this: `<name>_journal_base` holds a snapshot of each month before
its first journalled load, `<name>_journal_rows` holds the batches, and `<name>_journal` holds
their time ranges. Each month is snapshotted once, however many loads overwrite it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tierload.errors import LoadRefused
from tierload.functions.columns import any_of, column, one_of, create_local_df
from tierload.functions.times import to_naive_utc, literal
from tierload.loads.basic import prepare
from tierload.loads.carry_over import recover_carry_over
from tierload.loads.mirror import compute_month_fingerprints
from tierload.loads.period import load_periods
from tierload.loads.quarantine import Quarantine
from tierload.naming import LOAD_STAMP, PARTITION_MONTH
from tierload.operators.audit_columns import LoadTimestamp, stamp_load_time
from tierload.operators.periods import Period, find_periods
from tierload.operators.unions import union_distinct
from tierload.targets.base import FileTarget

_SPAN_SCHEMA = "month date, lo timestamp_ntz, hi timestamp_ntz, is_withdrawn boolean"


class Journal:
    """A journal of a target's period loads, with batches ordered by `batch_column`."""

    def __init__(self, target: FileTarget, batch_column: str) -> None:
        self.target = target
        self.batch_column = batch_column
        table = target.table
        self._spans = target.companion("journal")
        self._base = target.with_table(
            replace(table, name=f"{table.name}_journal_base")
        )
        partition_by = (*table.partition_by, batch_column)
        rows_table = replace(
            table, name=f"{table.name}_journal_rows", partition_by=partition_by
        )
        self._rows = target.with_table(rows_table)

    def load(self, batches: DataFrame, loaded_at: LoadTimestamp = None) -> None:
        """Record the batches, then period-load them in order, quarantining undated rows.

        Rolled-back batches are skipped. Rerun an interrupted load with the same batches.
        """
        target = self.target
        batch_col = column(self.batch_column)
        recorded_periods, rolled_back_ids = self._read_spans()
        stamped_df = stamp_load_time(batches, loaded_at).filter(
            ~one_of(batch_col, rolled_back_ids)
        )
        table = target.table
        periods = find_periods(
            stamped_df, table.period_column, self.batch_column, table.month_zone
        )
        target.create(prepare(stamped_df.drop(self.batch_column), target).schema)
        first_batch = min(periods, default=None)
        if periods and any(
            name > first_batch and name not in {*periods, *rolled_back_ids}
            for name in recorded_periods
        ):
            raise LoadRefused(
                f"{target.table} already has a later batch than {first_batch}"
            )

        new_months = _months_of(periods) - _months_of(recorded_periods)
        self._base.replace_months(
            target.read_months(new_months), new_months, regroup=False
        )
        dated_df = stamped_df.filter(column(target.table.period_column).isNotNull())
        self._rows.replace_partitions(self._rows.fit(dated_df))
        self._note(
            {
                name: period
                for name, period in periods.items()
                if name not in recorded_periods
            },
            False,
        )
        quarantine = Quarantine.beside(target)
        load_periods(
            stamped_df,
            target,
            self.batch_column,
            col(LOAD_STAMP),
            quarantine=quarantine,
        )

    def withdraw(self, batch_id: object) -> set[date]:
        """Roll back a batch as if it had never been loaded, and return the months rewritten.

        Only the batch's months are affected, and no source is read. Raises `LoadRefused` if they
        were modified outside the journal, since the rollback would undo that change too. The
        operation is idempotent, and a no-op for an unknown batch.
        """
        recorded_periods, rolled_back_ids = self._read_spans()
        if batch_id not in recorded_periods:
            return set()
        recover_carry_over(self.target)
        months = set(recorded_periods[batch_id].months)
        remaining_periods = {
            name: period
            for name, period in recorded_periods.items()
            if name not in {*rolled_back_ids, batch_id}
        }
        restored_df = self._replayed(remaining_periods, months)
        current_fingerprints = self._fingerprints(
            self.target.read_months(months), months
        )
        changed_months = {
            month
            for month, _ in current_fingerprints
            - self._fingerprints(restored_df, months)
        }
        if changed_months:
            expected_df = self._replayed(
                {**remaining_periods, batch_id: recorded_periods[batch_id]},
                changed_months,
            )
            if (
                not self._fingerprints(expected_df, changed_months)
                <= current_fingerprints
            ):
                raise LoadRefused(
                    f"{self.target.table} was changed outside its journal"
                )
        if batch_id not in rolled_back_ids:
            self._note({batch_id: recorded_periods[batch_id]}, True)
        if changed_months:
            self.target.replace_months(
                self._replayed(remaining_periods, changed_months), changed_months
            )
        return changed_months

    def _replayed(
        self, periods: Mapping[object, Period], months: Collection[date]
    ) -> DataFrame:
        """Replay the loads in order over the base snapshot, deduplicating the months they write."""
        periods = {
            name: period
            for name, period in periods.items()
            if set(period.months) & set(months)
        }
        time_column = self.target.table.period_column
        batch_col = column(self.batch_column)
        base_df, batches = self._base.read_months(months), self._rows.read_months(
            months
        )
        is_overwritten = any_of(
            period.replaces(batches, time_column) & (batch_col < literal(name))
            for name, period in periods.items()
        )
        batches = batches.filter(one_of(batch_col, periods) & ~is_overwritten).drop(
            self.batch_column
        )
        retained_df = base_df.filter(
            ~any_of(
                period.replaces(base_df, time_column) for period in periods.values()
            )
        )
        is_rewritten = one_of(col(PARTITION_MONTH), _months_of(periods))
        deduplicated_df = union_distinct([retained_df.filter(is_rewritten), batches])
        return self.target.fit(
            deduplicated_df.unionByName(retained_df.filter(~is_rewritten))
        )

    def _fingerprints(self, df: DataFrame, months: Collection[date]) -> set[tuple]:
        fingerprints = compute_month_fingerprints(
            df, self.target.table.period_column
        ).collect()
        return set(
            (dict.fromkeys(months) | {row[0]: row[1:] for row in fingerprints}).items()
        )

    def _read_spans(self) -> tuple[dict[object, Period], set[object]]:
        """Return each batch's period and the rolled-back IDs, from one row per batch and month."""
        rows = self._spans.read().collect() if self._spans.exists() else []
        months_by_batch = defaultdict(set)
        for row in rows:
            months_by_batch[row[0], row.lo, row.hi].add(row.month)
        periods = {
            name: Period(
                *bounds, tuple(sorted(months)), zone=self.target.table.month_zone
            )
            for (name, *bounds), months in months_by_batch.items()
        }
        return periods, {row[0] for row in rows if row.is_withdrawn}

    def _note(self, periods: Mapping[object, Period], is_withdrawn: bool) -> None:
        """Append the periods to the journal as a single file, so the write is atomic."""
        batch_field = StructField(
            self.batch_column, self._rows.schema()[self.batch_column].dataType
        )
        rows = [
            (
                batch_id,
                month,
                to_naive_utc(period.lo),
                to_naive_utc(period.hi),
                is_withdrawn,
            )
            for batch_id, period in periods.items()
            for month in period.months
        ]
        schema = StructType([batch_field, *StructType.fromDDL(_SPAN_SCHEMA)])
        self._spans.append(create_local_df(self.target.spark, rows, schema).coalesce(1))


def _months_of(periods: Mapping[object, Period]) -> set[date]:
    return {month for period in periods.values() for month in period.months}
