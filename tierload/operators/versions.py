"""Build SCD Type 2 versions with validity ranges from a change feed.

A window partitioned only by key would put a hot key's entire history in one task, so the work is
split into time slices. A slice holds at most one row per key and timestamp, and only the first and
last rows of each slice enter the cross-slice step. Window sizes in both steps are therefore
bounded by the time range rather than by the size of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tierload.functions.columns import to_name_list, column
from tierload.functions.dates import month_index
from tierload.functions.times import TimeLike, to_naive_utc, time_literal
from tierload.naming import quote
from tierload.operators.audit_columns import period_as_utc
from tierload.operators.latest import latest_per_key
from tierload.operators.skew import time_slice

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

SLICE_WIDTH = timedelta(days=1)


def build_versions(
    changes: DataFrame,
    key: str | Sequence[str],
    changed_at: str,
    tiebreak: str | Sequence[str],
    tracked_columns: str | Sequence[str],
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return one row per version with the key, `valid_from`, `valid_to` and the tracked columns.

    Changes with the same key and timestamp are deduplicated, keeping the greatest `tiebreak`, and
    changes with a null timestamp are ignored. The first change starts a version, as does each later
    change to a tracked value. `valid_to` is exclusive, and null for the current version.
    """
    key = to_name_list(key)
    tiebreak = to_name_list(tiebreak)
    tracked_columns = to_name_list(tracked_columns)
    keys = list(map(quote, key))
    required_columns = dict.fromkeys([*key, changed_at, *tiebreak, *tracked_columns])
    dated_df = changes.filter(column(changed_at).isNotNull()).select(
        *map(quote, required_columns)
    )
    states_df = latest_per_key(dated_df, [*key, changed_at], tiebreak).select(
        *keys,
        column(changed_at).alias(VALID_FROM),
        struct(*map(quote, tracked_columns)).alias("_state"),
        time_slice(dated_df, changed_at, slice_width).alias("_slice"),
    )
    state = col("_state")
    is_first_in_slice = col("_opens_slice")
    valid_from = col(VALID_FROM)
    valid_to = col(VALID_TO)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(VALID_FROM)
    prev_state = lag(state).over(slice_window)
    sliced_df = (
        states_df.withColumns(
            {
                "_opens_slice": prev_state.isNull(),
                "_alters": ~state.eqNullSafe(prev_state),
            }
        )
        .filter("_alters")
        .withColumn(VALID_TO, lead(valid_from).over(slice_window))
    )

    # The first and last versions of each slice share one window partition per key (null `_lane`).
    # Interior versions stay partitioned by slice.
    interior_slice = when(~is_first_in_slice & valid_to.isNotNull(), col("_slice"))
    desc_window = Window.partitionBy(*keys, "_lane").orderBy(valid_from.desc())
    is_continuation = is_first_in_slice & state.eqNullSafe(
        lead(state).over(desc_window)
    )
    next_valid_from = F.min(
        when(col("_continues"), valid_to).otherwise(valid_from)
    ).over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        sliced_df.withColumn("_lane", interior_slice)
        .withColumn("_continues", is_continuation)
        .withColumn(VALID_TO, coalesce(valid_to, next_valid_from))
        .filter(~col("_continues"))
        .select(*keys, VALID_FROM, VALID_TO, "_state.*")
    )


def number_versions(
    versions: DataFrame, key: str | Sequence[str], slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Add `version_no`, numbering each key's versions chronologically from 1."""
    keys = list(map(quote, to_name_list(key)))
    sliced_df = versions.withColumn(
        "_slice", time_slice(versions, VALID_FROM, slice_width)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"))
        .select(*keys, "_slice", F.sum("_size").over(preceding_window).alias("_offset"))
    )
    # Each slice's offset row has a null `valid_from`, so it sorts before the slice's versions.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_first(VALID_FROM)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = coalesce(first("_offset").over(running_window), lit(0))
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn("version_no", offset + count(VALID_FROM).over(running_window))
        .filter(col(VALID_FROM).isNotNull())
        .drop("_slice", "_offset")
    )


def members_at_month_ends(
    changes: DataFrame,
    key: str,
    changed_at: str,
    tiebreak: str,
    attribute: str,
    first_month: TimeLike,
    last_month: TimeLike,
) -> DataFrame:
    """Count keys by their `attribute` value as of each month end.

    Changes are first reduced to one per key and month, bounding each window by the months reported.
    """
    first_index, last_index = (
        month_index(time_literal(to_naive_utc(bound)))
        for bound in (first_month, last_month)
    )
    change_month = month_index(period_as_utc(changes, changed_at))
    in_scope_df = changes.filter(change_month <= last_index).select(
        key,
        changed_at,
        tiebreak,
        attribute,
        greatest(change_month, first_index).alias("_month"),
    )
    next_change_month = lead("_month").over(Window.partitionBy(key).orderBy("_month"))
    interval_counts_df = (
        latest_per_key(in_scope_df, [key, "_month"], [changed_at, tiebreak])
        .withColumn("_until", coalesce(next_change_month - 1, last_index))
        .groupBy(attribute, "_month", "_until")
        .agg(count("*").alias("n_members"))
    )
    month_end = last_day(
        add_months(time_literal(to_naive_utc(first_month)), col("_at") - first_index)
    )
    return (
        interval_counts_df.withColumn("_at", explode(sequence("_month", "_until")))
        .groupBy(month_end.alias("month_end"), attribute)
        .agg(F.sum("n_members").alias("n_members"))
    )
