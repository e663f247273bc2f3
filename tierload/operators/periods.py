"""Compute a batch's time range and find the stored rows that a period load retains."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import TimestampType

from tierload.functions.columns import column, one_of
from tierload.functions.dates import (
    month_end,
    month_index,
    month_start,
    month_range,
    shift_month,
)
from tierload.functions.times import time_literal
from tierload.naming import UTC
from tierload.operators.audit_columns import period_as_utc, period_month, period_type
from tierload.operators.time_range import filter_months


@dataclass(frozen=True)
class Period:
    """The time range and row counts of a batch, used to plan its load.

    `lo` and `hi` are the minimum and maximum times in UTC, or `None` if no row has a time.
    `months` holds the first day of each month with rows, in time zone `zone`, in ascending order.
    """

    lo: date | None = None
    hi: date | None = None
    months: tuple[date, ...] = ()
    n_rows: int = 0
    n_undated: int = 0
    zone: str = UTC

    @property
    def boundary_months(self) -> set[date]:
        """The first and last months, the only loaded months that can retain stored rows."""
        return {*self.months[:1], *self.months[-1:]}

    @property
    def gap_months(self) -> list[date]:
        """The months within the period for which the batch has no rows."""
        all_months = month_range(self.months[0], self.months[-1]) if self.months else []
        return sorted(set(all_months) - set(self.months))

    def replaces(self, df: DataFrame, period_column: str) -> Column:
        """Return a predicate matching rows within the period, excluding its gap months."""
        if not self.months:
            return lit(False)
        value = column(period_column)
        data_type = period_type(df, period_column)
        in_period = value.between(
            time_literal(self.lo, data_type), time_literal(self.hi, data_type)
        )
        if shift_month(self.months[-1], 1 - len(self.months)) != self.months[0]:
            in_period &= one_of(period_month(df, period_column, self.zone), self.months)
        return value.isNotNull() & in_period


def find_period(batch: DataFrame, period_column: str, zone: str = UTC) -> Period:
    """Compute a batch's period in one pass over `period_column`, collecting one row per month."""
    return _period_from_spans(
        _aggregate_month_spans(batch, period_column, zone=zone).collect(), zone
    )


def find_periods(
    batches: DataFrame, period_column: str, batch_column: str, zone: str = UTC
) -> dict[object, Period]:
    """Compute the period of each batch in one pass, ordered by batch ID."""
    if isinstance(batches.schema[batch_column].dataType, TimestampType):
        raise TypeError(
            f"{batch_column} names the batch and must not depend on a time zone"
        )
    spans_by_batch = defaultdict(list)
    for span in _aggregate_month_spans(
        batches, period_column, batch_column, zone=zone
    ).collect():
        spans_by_batch[span[batch_column]].append(span)
    if None in spans_by_batch:
        raise ValueError(f"{batch_column} names the batch and must not be null")
    return {
        batch_id: _period_from_spans(spans_by_batch[batch_id], zone)
        for batch_id in sorted(spans_by_batch)
    }


def period_bounds(
    batches: DataFrame, period_column: str, batch_column: str
) -> DataFrame:
    """Report each batch's time range, enclosing month boundaries and number of gap months."""
    min_time = F.min("lo")
    max_time = F.max("hi")
    n_months = count("month").cast("int")
    return (
        _aggregate_month_spans(batches, period_column, batch_column)
        .groupBy(column(batch_column))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(col("month").isNull(), col("n_rows")).otherwise(0)).alias(
                "n_undated"
            ),
            min_time.alias("lo_dttm"),
            max_time.alias("hi_dttm"),
            month_start(min_time).alias("first_day"),
            month_end(max_time).alias("last_day"),
            n_months.alias("n_months"),
            coalesce(
                month_index(max_time) - month_index(min_time) + 1 - n_months, lit(0)
            ).alias("n_gap_months"),
        )
    )


def retain_outside_period(
    stored_df: DataFrame, period: Period, period_column: str
) -> DataFrame:
    """Return the stored rows in the boundary months that fall outside the period."""
    boundary_df = filter_months(
        stored_df, period_column, period.boundary_months, period.zone
    )
    return boundary_df.filter(~period.replaces(boundary_df, period_column))


def _aggregate_month_spans(
    df: DataFrame, period_column: str, *group_columns: str, zone: str = UTC
) -> DataFrame:
    utc_time = period_as_utc(df, period_column)
    month = period_month(df, period_column, zone)
    return df.groupBy(*map(column, group_columns), month.alias("month")).agg(
        F.min(utc_time).alias("lo"),
        F.max(utc_time).alias("hi"),
        count("*").alias("n_rows"),
    )


def _period_from_spans(spans: Iterable[Row], zone: str) -> Period:
    spans = list(spans)
    dated_spans = sorted(
        (span for span in spans if span.month), key=lambda span: span.month
    )
    return Period(
        lo=dated_spans[0].lo if dated_spans else None,
        hi=dated_spans[-1].hi if dated_spans else None,
        months=tuple(span.month for span in dated_spans),
        n_rows=sum(span.n_rows for span in spans),
        n_undated=sum(span.n_rows for span in spans if span.month is None),
        zone=zone,
    )
