"""Simulate how a series of period loads would change a table's row count.

The batches' time ranges split each month into segments, and a load either keeps or removes an
entire segment. Counting all segments in one pass therefore gives the exact row count after each
load, with no writes needed between batch checks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tierload.functions.columns import column, one_of
from tierload.naming import PARTITION_MONTH
from tierload.operators.audit_columns import period_month
from tierload.operators.distinct import count_duplicates
from tierload.operators.periods import Period
from tierload.operators.unions import union_by_name
from tierload.targets.base import Target


class _Segment(NamedTuple):
    """Row counts within one source and month. Bit i of `covered_by` means batch i covers the rows."""

    month: date
    covered_by: int
    n_rows: int
    n_distinct: int


class BatchSizes:
    """Track projected row counts for up to 63 timestamped batches as each is accepted."""

    def __init__(
        self,
        batches: DataFrame,
        target: Target,
        batch_column: str,
        periods: Mapping[object, Period],
    ) -> None:
        self._periods = periods
        self._bits = {batch: 1 << position for position, batch in enumerate(periods)}
        self._offered = self._count_stretches(batches, target, batch_column)
        self._stored = self._offered.pop(None, [])
        self._n_elsewhere = target.read().count() - sum(s.n_rows for s in self._stored)

    @property
    def n_table(self) -> int:
        return self._n_elsewhere + sum(segment.n_rows for segment in self._stored)

    def n_batch(self, batch: object) -> int:
        """Count the batch's distinct rows with a non-null period column."""
        return sum(segment.n_distinct for segment in self._offered[batch])

    def n_replaced(self, batch: object) -> int:
        """Count the existing rows that the batch would replace, including duplicates."""
        return sum(s.n_rows for s in self._stored if s.covered_by & self._bits[batch])

    def accept(self, batch: object) -> None:
        """Simulate loading the batch: replace its time range and deduplicate the affected months."""
        retained = [s for s in self._stored if not s.covered_by & self._bits[batch]]
        affected_months = self._periods[batch].months
        self._stored = [
            (
                segment._replace(n_rows=segment.n_distinct)
                if segment.month in affected_months
                else segment
            )
            for segment in retained + self._offered[batch]
        ]

    def _count_stretches(
        self, batches: DataFrame, target: Target, batch_column: str
    ) -> dict[object, list[_Segment]]:
        """Return segments by batch, with the target's segments for affected months under `None`."""
        period_column = target.table.period_column
        batch_col = column(batch_column)
        months = {month for period in self._periods.values() for month in period.months}
        incoming_df = batches.filter(
            one_of(batch_col, self._periods) & column(period_column).isNotNull()
        )
        df = union_by_name(
            [target.read_months(months).drop(PARTITION_MONTH), incoming_df]
        )
        coverage_mask = sum(
            period.replaces(df, period_column).cast("bigint") * self._bits[batch]
            for batch, period in self._periods.items()
        )
        counts = (
            count_duplicates(df, "_copies")
            .groupBy(
                batch_col,
                period_month(df, period_column, target.table.month_zone),
                coverage_mask,
            )
            .agg(F.sum("_copies"), count("*"))
        )
        segments = defaultdict(list)
        for batch, *segment_fields in counts.collect():
            segments[batch].append(_Segment(*segment_fields))
        return segments
