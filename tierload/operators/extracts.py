"""Detect changes between consecutive full extracts of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tierload.functions.columns import to_name_list, column, create_local_df
from tierload.naming import quote


def list_extract_dates(extracts: DataFrame, date_column: str) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    dates = [
        row[0] for row in extracts.select(column(date_column)).distinct().collect()
    ]
    if None in dates:
        raise ValueError(f"{date_column} names the extract and must not be null")
    return sorted(dates)


def diff_extracts(
    extracts: DataFrame,
    key: str | Sequence[str],
    date_column: str,
    tracked_columns: Sequence[str],
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Find the keys added, removed or changed in each extract relative to the previous one.

    Returns the date, the key, `change_kind`, and the tracked values as `old` and `new` structs,
    which are null on the side where the key is absent. Pass `dates` to list the extracts
    explicitly, including empty ones; it defaults to the dates present in the data.

    All extracts are compared in a single pass, using at most one row per key and extract.
    """
    keys = list(map(quote, to_name_list(key)))
    extract_date = column(date_column)
    dates = list_extract_dates(extracts, date_column) if dates is None else list(dates)
    date_type = extracts.schema[date_column].dataType
    adjacent_dates_df = create_local_df(
        extracts.sparkSession,
        list(zip(dates, [None, *dates], [*dates[1:], None])),
        StructType(
            [
                StructField(name, date_type)
                for name in (date_column, "_before", "_after")
            ]
        ),
    )
    states_df = (
        extracts.groupBy(*keys, extract_date)
        .agg(F.max(struct(*map(quote, tracked_columns))).alias("_state"))
        .join(broadcast(adjacent_dates_df), date_column)
    )
    key_window = Window.partitionBy(*keys).orderBy(extract_date)
    state = col("_state")
    prev_date = col("_before")
    next_date = col("_after")
    compared_df = states_df.withColumns(
        {
            "_old": when(
                lag(extract_date).over(key_window) == prev_date,
                lag(state).over(key_window),
            ),
            "_stays": lead(extract_date).over(key_window).eqNullSafe(next_date),
        }
    )
    old_state = col("_old")
    upsert_event = _change(
        extract_date,
        when(old_state.isNull(), "added").otherwise("changed"),
        old_state,
        state,
    )
    delete_event = _change(next_date, lit("removed"), state, lit(None))
    changes = array(
        when(prev_date.isNotNull() & ~state.eqNullSafe(old_state), upsert_event),
        when(~col("_stays"), delete_event),
    )
    return (
        compared_df.select(*keys, explode(changes).alias("_change"))
        .filter(col("_change").isNotNull())
        .select(
            col("_change.day").alias(date_column),
            *keys,
            "_change.change_kind",
            "_change.old",
            "_change.new",
        )
    )


def _change(extract_date: Column, kind: Column, old: Column, new: Column) -> Column:
    return struct(
        extract_date.alias("day"),
        kind.alias("change_kind"),
        old.alias("old"),
        new.alias("new"),
    )
