"""Slowly changing dimensions of types 1 and 2 (Kimball and Ross, The Data Warehouse Toolkit).

The stored result depends only on the set of changes loaded so far. Batches may be late, duplicated
or out of order, and an interrupted load is completed by rerunning it.

With a `PatchedTable`, a load writes only the changed rows. With a plain target, it also merges
them immediately, which rewrites their partitions but makes them visible to any reader.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, when

from tierload.errors import LoadRefused
from tierload.functions.columns import to_name_list, column
from tierload.functions.times import literal, time_literal
from tierload.loads.quarantine import Quarantine, quarantining_undated
from tierload.naming import PARTITION_MONTH, quote
from tierload.operators.audit_columns import period_type
from tierload.operators.extracts import diff_extracts, list_extract_dates
from tierload.operators.latest import latest_per_key
from tierload.operators.periods import Period, find_period
from tierload.operators.skew import join_lookup
from tierload.operators.time_range import within
from tierload.operators.versions import VALID_FROM, VALID_TO, build_versions
from tierload.session import meanwhile
from tierload.storage import Staging
from tierload.targets.base import FileTarget
from tierload.targets.patched import PatchedTable

FIRST_CHANGED = "first_changed_dttm"
IS_CURRENT = "is_current"
IS_REMOVED = "is_removed"

# A status marker next to the change log records whether it is fully applied to the history.
PROGRESS = "progress"
UNDER_WAY = "under way"
DONE = "done"

# The timestamp of a key's earliest change in a batch.
START = "_start"


@dataclass(frozen=True)
class Dimension:
    """Column configuration for a change feed in which each record holds a key's full state.

    `tiebreak` orders a key's changes that share a timestamp. A change whose `removed_flag` is true
    closes the key's current version without opening a new one.
    """

    key: str | Sequence[str]
    changed_at: str
    tiebreak: str | Sequence[str]
    attributes: Sequence[str]
    removed_flag: str | None = None

    @property
    def tracked(self) -> list[str]:
        return [*self.attributes, *filter(None, [self.removed_flag])]

    def dated(self, changes: DataFrame) -> DataFrame:
        """Return the changes with a non-null timestamp, selecting only the dimension's columns."""
        period_type(changes, self.changed_at)
        names = [
            *to_name_list(self.key),
            *to_name_list(self.tiebreak),
            self.changed_at,
            *self.tracked,
        ]
        return changes.filter(column(self.changed_at).isNotNull()).select(
            *map(quote, names)
        )


def key_buckets(count: int = 16) -> tuple[str]:
    """Return the `partition_by` for a type 1 dimension hashed by key into `count` buckets.

    The count is part of the column name, which prevents loading with a different count by mistake.
    """
    return (f"bucket_of_{count}",)


def scd_type1(
    changes: DataFrame,
    target: FileTarget | PatchedTable,
    dimension: Dimension,
    quarantine: Quarantine | None = None,
    load_name: str | None = None,
) -> None:
    """Upsert one row per key, holding its full latest change and the timestamp of its first.

    The target is partitioned by `key_buckets`. A key always maps to the same bucket, so unchanged
    buckets are not read. Only the batch's keys are shuffled, unless there are too many to
    broadcast. `load_name` identifies the batch in the quarantine.
    """
    table = PatchedTable.around(target)
    bucket_column, bucket_expr = _bucket(table.base, dimension)
    is_dated = column(dimension.changed_at).isNotNull()
    incoming_df = table.base.fit(
        dimension.dated(changes).withColumns(
            {FIRST_CHANGED: column(dimension.changed_at), bucket_column: bucket_expr}
        )
    )
    bucket_counts = dict(changes.groupBy(when(is_dated, bucket_expr)).count().collect())
    n_undated = bucket_counts.pop(None, 0)
    keys = to_name_list(dimension.key)
    n_changes = sum(bucket_counts.values())
    with (
        quarantining_undated(
            changes, dimension.changed_at, n_undated, quarantine, load_name
        ),
        Staging(table.spark) as staging,
    ):
        if not table.exists():
            table.discard_patches()
            table.base.append(_get_latest_states(incoming_df, dimension))
            return
        incoming_df = staging.keep(_get_latest_states(incoming_df, dimension))

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            df = df.filter(col(bucket_column).isin(list(bucket_counts)))
            return join_lookup(
                df, incoming_df.select(*map(quote, keys)), keys, "semi", n_changes
            )

        existing_df = table.look_up(filter_to_batch_keys)
        table.patch(
            existing_df,
            _get_latest_states(existing_df.union(incoming_df), dimension),
            keys,
        )


def get_change_log(history: FileTarget, dimension: Dimension) -> FileTarget:
    """Return the `<name>_changes` table, partitioned by change month, that backs the history."""
    name = f"{history.table.name}_changes"
    table = replace(
        history.table, name=name, period_column=dimension.changed_at, partition_by=()
    )
    return history.with_table(table)


def scd_type2(
    changes: DataFrame,
    history: FileTarget | PatchedTable,
    dimension: Dimension,
    quarantine: Quarantine | None = None,
    load_name: str | None = None,
) -> None:
    """Maintain one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    Every change is logged exactly once, because a no-op change opens a version as soon as a
    late-arriving change precedes it. Versions are recomputed for each key from its earliest change
    in the batch, and only those that differ are written.

    The history's period column must be `valid_to`. History and log partitions before the batch's
    first month cannot affect the result and are not read. The log, history and quarantine are
    written concurrently.
    """
    if history.table.period_column != VALID_TO:
        raise LoadRefused(f"the period column of {history.table} must be {VALID_TO}")
    with Staging(history.spark) as staging:
        changes = staging.keep(changes)
        time_column = dimension.changed_at
        period = find_period(changes, time_column, history.table.month_zone)
        history = PatchedTable.around(history)
        dated_df = get_change_log(history.base, dimension).fit(dimension.dated(changes))
        with quarantining_undated(
            changes, time_column, period.n_undated, quarantine, load_name
        ):
            _load_history(dated_df, period, history, dimension)


def scd_type2_from_extracts(
    extracts: DataFrame,
    history: FileTarget | PatchedTable,
    key: str | Sequence[str],
    date_column: str,
    attributes: Sequence[str],
) -> None:
    """Maintain a type 2 history from full extracts, closing the versions of deleted keys.

    Any number of extracts are loaded in one pass. They must extend at least to the history's last
    change, since deletes are detected only by comparing consecutive extracts. An extract can be
    reloaded, but raises `LoadRefused` if its contents contradict a logged change.
    """
    dimension = Dimension(key, date_column, (), attributes, removed_flag=IS_REMOVED)
    history = PatchedTable.around(history)
    keys = list(map(quote, to_name_list(key)))
    extract_date = column(date_column)
    snapshots_df = extracts.select(*keys, extract_date, *map(quote, attributes))
    dates = list_extract_dates(extracts, date_column)
    change_log = get_change_log(history.base, dimension)
    has_history = bool(dates) and change_log.exists()
    if has_history:
        _recover_interrupted_load(history, dimension)
    if dates:
        # Treat the prior state as a baseline extract, dated one day before the first extract.
        baseline_date = dates[0] - timedelta(days=1)
        if has_history:
            existing_df = history.read(
                _months_from(history.base, dates[0].replace(day=1))
            )
            baseline_df = _get_versions_before(existing_df, dates[0]).drop(VALID_FROM)
            snapshots_df = snapshots_df.unionByName(
                baseline_df.withColumn(date_column, literal(baseline_date))
            )
        dates = [baseline_date, *dates]
    diff_df = diff_extracts(snapshots_df, key, date_column, attributes, dates)
    changes = diff_df.select(
        *keys, extract_date, "new.*", isnull("new").alias(IS_REMOVED)
    )
    with Staging(history.spark) as staging:
        changes = staging.keep(changes)
        if has_history:
            logged_df = change_log.read_months(
                _months_from(change_log, baseline_date.replace(day=1))
            )
            logged_df = logged_df.filter(extract_date > literal(baseline_date)).select(
                *map(quote, changes.columns)
            )
            if not logged_df.subtract(changes).isEmpty():
                raise LoadRefused(
                    f"{history.table} has changes that these extracts contradict"
                )
        scd_type2(changes, history, dimension)


def _get_latest_states(df: DataFrame, dimension: Dimension) -> DataFrame:
    order_by = [dimension.changed_at, *to_name_list(dimension.tiebreak)]
    latest_df = latest_per_key(
        df, dimension.key, order_by, F.min(FIRST_CHANGED).alias("_first")
    )
    return latest_df.withColumn(FIRST_CHANGED, col("_first")).drop("_first")


def _load_history(
    dated_df: DataFrame, period: Period, history: PatchedTable, dimension: Dimension
) -> None:
    """Log a batch and apply it to the history. On failure, the next load recovers from the log."""
    base = history.base
    change_log = get_change_log(history.base, dimension)
    _recover_interrupted_load(history, dimension)
    if not period.months:
        base.create(base.fit(_versions(dated_df, dimension)).schema)
        return

    keys = map(quote, to_name_list(dimension.key))
    start_times_df = dated_df.groupBy(*keys).agg(
        F.min(column(dimension.changed_at)).alias(START)
    )

    def filter_affected_rows(df: DataFrame, time_column: str) -> DataFrame:
        """Return rows for the batch's keys, excluding those before each key's earliest change."""
        df = join_lookup(df, start_times_df, dimension.key, "inner", period.n_rows)
        return df.filter(
            column(time_column).isNull() | (column(time_column) >= col(START))
        )

    change_log.create(dated_df.schema)
    logged_months = _months_from(change_log, period.months[0])
    logged_df = change_log.read_months(logged_months)

    def append_new_changes() -> None:
        new_df = dated_df.distinct()
        if shared_months := logged_months.intersection(period.months):
            existing_df = filter_affected_rows(
                change_log.read_months(shared_months), dimension.changed_at
            ).drop(START)
            new_df = join_lookup(new_df, existing_df, new_df.columns, "anti")
        change_log.append(new_df)

    change_log.leave_note(PROGRESS, UNDER_WAY)
    with meanwhile(history.spark, append_new_changes):
        if history.exists():
            # Duplicate changes count once, so it is safe if the log already has part of the batch.
            changes = logged_df.unionByName(dated_df)
            _revise_history(
                history, dimension, changes, filter_affected_rows, period.months[0]
            )
        else:
            history.discard_patches()
            base.append(base.fit(_versions(dated_df, dimension)))
    change_log.leave_note(PROGRESS, DONE)


def _revise_history(
    history: PatchedTable,
    dimension: Dimension,
    changes: DataFrame,
    filter_affected_rows: Callable[[DataFrame, str], DataFrame],
    first_month: date,
) -> None:
    """Recompute each batch key's versions, starting from the one active at its earliest change."""
    months = _months_from(history.base, first_month)
    existing_df = history.look_up(lambda df: filter_affected_rows(df, VALID_TO), months)
    baseline_df = existing_df.filter(col(VALID_FROM) < col(START)).drop(
        VALID_TO, IS_CURRENT
    )
    baseline_df = baseline_df.withColumnRenamed(VALID_FROM, dimension.changed_at)
    if dimension.removed_flag:
        baseline_df = baseline_df.withColumn(dimension.removed_flag, lit(False))
    changes = filter_affected_rows(changes, dimension.changed_at)
    versions = _versions(
        changes.unionByName(baseline_df, allowMissingColumns=True), dimension
    )
    history.patch(
        existing_df,
        history.base.fit(versions),
        [*to_name_list(dimension.key), VALID_TO],
    )


def _recover_interrupted_load(history: PatchedTable, dimension: Dimension) -> None:
    """Rebuild a partially written or missing history from the full change log."""
    change_log = get_change_log(history.base, dimension)
    if change_log.exists() and (
        change_log.note(PROGRESS) != DONE or not history.exists()
    ):
        change_log.leave_note(PROGRESS, UNDER_WAY)
        history.base.replace_all(
            history.base.fit(_versions(change_log.read(), dimension))
        )
        history.discard_patches()
        change_log.leave_note(PROGRESS, DONE)


def _months_from(target: FileTarget, first_month: date) -> set[date | None]:
    return {month for month in target.months() if month is None or month >= first_month}


def _get_versions_before(versions: DataFrame, cutoff: date) -> DataFrame:
    """Return each key's version that was active immediately before `cutoff`, without `valid_to`."""
    data_type = versions.schema[VALID_TO].dataType
    valid_to = col(VALID_TO)
    has_started = col(VALID_FROM) < time_literal(cutoff, data_type)
    active_df = versions.filter(
        has_started & (valid_to.isNull() | within(valid_to, data_type, cutoff, None))
    )
    return active_df.drop(VALID_TO, IS_CURRENT, PARTITION_MONTH)


def _versions(changes: DataFrame, dimension: Dimension) -> DataFrame:
    versions = build_versions(
        changes,
        dimension.key,
        dimension.changed_at,
        dimension.tiebreak,
        dimension.tracked,
    )
    if dimension.removed_flag:
        is_removed = column(dimension.removed_flag).eqNullSafe(True)
        versions = versions.filter(~is_removed).drop(dimension.removed_flag)
    return versions.withColumn(IS_CURRENT, col(VALID_TO).isNull())


def _bucket(target: FileTarget, dimension: Dimension) -> tuple[str, Column]:
    bucket_match = re.fullmatch(
        r"bucket_of_(\d+)", ",".join(target.table.partition_columns)
    )
    if not bucket_match:
        raise LoadRefused(f"{target.table} must be partitioned by key_buckets() alone")
    # Cast keys to string so the hash does not depend on the integer type a batch uses.
    keys = [column(name).cast("string") for name in to_name_list(dimension.key)]
    return bucket_match[0], pmod(F.hash(*keys), lit(int(bucket_match[1])))
