"""Validate a backlog of batches, load the valid ones, and record each decision in a ledger."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StructField, StructType

from tierload.functions.columns import column, one_of, create_local_df
from tierload.functions.times import literal
from tierload.loads.basic import prepare
from tierload.loads.batch_sizes import BatchSizes
from tierload.loads.period import apply_periods, group_batches
from tierload.loads.quarantine import UNDATED, Quarantine
from tierload.operators.audit_columns import LoadTimestamp, stamp_load_time
from tierload.operators.periods import Period, find_periods
from tierload.targets.base import FileTarget

LOADED = "loaded"
TOO_SMALL = "too_small"
OUT_OF_ORDER = "out_of_order"

_LEDGER_SCHEMA = "verdict string, n_batch bigint, n_replaced bigint, n_table bigint, is_finished boolean"


class BatchDecision(NamedTuple):
    """The validation result for a batch. Row counts are set only when the size check is enabled."""

    verdict: str
    n_batch: int | None = None
    n_replaced: int | None = None
    n_table: int | None = None


def load_backlog(
    batches: DataFrame,
    target: FileTarget,
    batch_column: str,
    loaded_at: LoadTimestamp = None,
    *,
    min_percent: int | None = None,
) -> DataFrame:
    """Run a period load for each unfinished batch, in `batch_column` order.

    An entire batch is rejected and written to the target's quarantine with one of these verdicts:

    - 'undated': at least one row has a null period column;
    - 'out_of_order': a later batch is already loaded, whose rows it would overwrite;
    - 'too_small': its distinct row count is below `min_percent` percent of the existing rows it
      would replace, after the preceding batches are applied.

    Returns the `<name>_batches` ledger, with one row per finished batch across all runs. Each row
    has the verdict and, if `min_percent` is set, `n_batch`, `n_replaced` and `n_table` (the table's
    row count after that batch).
    """
    timestamped_df = stamp_load_time(batches, loaded_at)
    schema = prepare(timestamped_df.drop(batch_column), target).schema
    ledger = _BatchLedger(target.companion("batches"), batches.schema[batch_column])
    finished_ids, prior_decisions = ledger.entries(
        batches.agg(F.min(column(batch_column))).first()[0]
    )
    pending_df = timestamped_df.filter(~one_of(column(batch_column), finished_ids))
    table = target.table
    periods = find_periods(
        pending_df, table.period_column, batch_column, table.month_zone
    )
    target.create(schema)

    for group in group_batches(periods):
        # Reuse an interrupted run's decisions: it may have changed the table they were based on.
        resumed = {
            batch: prior_decisions[batch] for batch in group if batch in prior_decisions
        }
        _apply_decisions(pending_df, target, ledger, group, resumed)
        new_periods = {
            batch: period
            for batch, period in group.items()
            if batch not in prior_decisions
        }
        decisions = {
            batch: _check_batch_order(batch, period, prior_decisions)
            for batch, period in new_periods.items()
        }
        if min_percent is not None and new_periods:
            sizes = BatchSizes(pending_df, target, batch_column, new_periods)
            decisions = _check_sizes(decisions, sizes, min_percent)
            ledger.record(decisions, is_finished=False)
        _apply_decisions(pending_df, target, ledger, new_periods, decisions)
    return ledger.finished_batches()


def _check_batch_order(
    batch: object, period: Period, decisions: Mapping[object, BatchDecision]
) -> BatchDecision:
    if period.n_undated:
        return BatchDecision(UNDATED)
    if any(
        other > batch and entry.verdict == LOADED for other, entry in decisions.items()
    ):
        return BatchDecision(OUT_OF_ORDER)
    return BatchDecision(LOADED)


def _check_sizes(
    decisions: Mapping[object, BatchDecision], sizes: BatchSizes, min_percent: int
) -> dict[object, BatchDecision]:
    checked = {}
    for batch, (verdict, *_) in decisions.items():
        n_batch = sizes.n_batch(batch)
        n_replaced = sizes.n_replaced(batch)
        if verdict == LOADED and n_batch * 100 < n_replaced * min_percent:
            verdict = TOO_SMALL
        if verdict == LOADED:
            sizes.accept(batch)
        checked[batch] = BatchDecision(verdict, n_batch, n_replaced, sizes.n_table)
    return checked


def _apply_decisions(
    batches: DataFrame,
    target: FileTarget,
    ledger: _BatchLedger,
    periods: Mapping[object, Period],
    decisions: Mapping[object, BatchDecision],
) -> None:
    if not decisions:
        return
    batch_col = column(ledger.batch_field.name)
    rejected = {
        batch: entry.verdict
        for batch, entry in decisions.items()
        if entry.verdict != LOADED
    }
    if rejected:
        reasons = [
            when(batch_col == literal(batch), verdict)
            for batch, verdict in rejected.items()
        ]
        rejected_df = batches.filter(one_of(batch_col, rejected))
        Quarantine.beside(target).put_rows(
            rejected_df, coalesce(*reasons), batch_col.cast("string")
        )
    accepted = {batch: periods[batch] for batch in decisions if batch not in rejected}
    apply_periods(batches, target, ledger.batch_field.name, accepted)
    ledger.record(decisions, is_finished=True)


@dataclass(frozen=True)
class _BatchLedger:
    """An append-only log of batch decisions.

    Decisions are recorded on completion. Size-checked ones are also recorded before being applied.
    """

    target: FileTarget
    batch_field: StructField

    @property
    def schema(self) -> StructType:
        return StructType([self.batch_field, *StructType.fromDDL(_LEDGER_SCHEMA)])

    def entries(
        self, first_batch: object
    ) -> tuple[set[object], dict[object, BatchDecision]]:
        """Return the finished batch ids and all decisions from `first_batch` onwards.

        Earlier batches cannot affect this run.
        """
        is_relevant = column(self.batch_field.name) >= literal(first_batch)
        rows = (
            self.target.read().filter(is_relevant).collect()
            if self.target.exists()
            else []
        )
        finished_ids = {row[0] for row in rows if row.is_finished}
        return finished_ids, {row[0]: BatchDecision(*row[1:-1]) for row in rows}

    def record(
        self, decisions: Mapping[object, BatchDecision], *, is_finished: bool
    ) -> None:
        """Append the decisions as a single file, so that the write is atomic."""
        rows = [
            (batch, *decision, is_finished) for batch, decision in decisions.items()
        ]
        self.target.append(
            create_local_df(self.target.spark, rows, self.schema).coalesce(1)
        )

    def finished_batches(self) -> DataFrame:
        self.target.create(self.schema)
        return self.target.read().filter("is_finished").drop("is_finished")
