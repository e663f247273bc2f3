"""As-of (point-in-time) join: enrich each fact with the values in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, expr, last, lit, max_by, struct

from tierload.functions.columns import to_name_list, column
from tierload.functions.times import epoch_micros
from tierload.naming import quote
from tierload.operators.skew import HOT_KEY_ROWS, find_hot_keys, join_lookup
from tierload.operators.unions import union_many


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    *,
    key: str,
    fact_time: str,
    change_time: str,
    tiebreak: str | Sequence[str],
    values: Sequence[str],
    found_column: str = "has_version",
    hot_key_rows: int | None = HOT_KEY_ROWS,
    slice_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each fact once, with `values` from its key's latest change at or before its time.

    `tiebreak` resolves changes with the same timestamp. `found_column` indicates whether a change
    matched; facts with a null key or time never match.

    Facts and changes are sorted together and the latest change is forward-filled, so no fact is
    compared with more than one change. To handle skew, an initial key-only pass finds keys with
    more than `hot_key_rows` rows, which are then processed in time slices. Pass `None` to skip that
    pass when both sides are known to be bounded per key.
    """
    fact_micros = epoch_micros(column(fact_time), facts.schema[fact_time].dataType)
    change_micros = epoch_micros(
        column(change_time), changes.schema[change_time].dataType
    )
    state = max_by(
        struct(*map(quote, values)), struct(*map(quote, to_name_list(tiebreak)))
    )
    states = (
        changes.filter(column(key).isNotNull() & column(change_time).isNotNull())
        .groupBy(column(key).alias("_key"), change_micros.alias("_at"))
        .agg(state.alias("_state"))
    )
    can_match = column(key).isNotNull() & column(fact_time).isNotNull()
    joinable_facts = facts.filter(can_match).withColumns(
        {"_key": column(key), "_at": fact_micros}
    )

    hot_keys = None
    if hot_key_rows is not None:
        keys = union_many(
            [joinable_facts.select("_key"), changes.select(column(key)).dropna()]
        )
        hot_keys = find_hot_keys(keys, hot_key_rows)
    if hot_keys is None:
        joined_df = _forward_fill(joinable_facts, states, ["_key"])
    else:
        regular_dfs = [
            df.join(hot_keys, "_key", "anti") for df in (joinable_facts, states)
        ]
        skewed_dfs = [
            df.join(hot_keys, "_key", "semi") for df in (joinable_facts, states)
        ]
        joined_df = _forward_fill(*regular_dfs, ["_key"]).unionByName(
            _forward_fill_by_slice(*skewed_dfs, slice_width)
        )
    return joined_df.unionByName(
        facts.filter(~can_match), allowMissingColumns=True
    ).select(
        *map(quote, facts.columns),
        "_state.*",
        col("_state").isNotNull().alias(found_column),
    )


def _forward_fill(
    facts: DataFrame, states: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Add the latest `_state` at or before each fact; states with a null time sort first."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(asc_nulls_first("_at"), asc_nulls_first("_is_fact"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        facts.withColumn("_is_fact", lit(True))
        .unionByName(states, allowMissingColumns=True)
        .withColumn("_state", last("_state", ignorenulls=True).over(running_window))
        .filter("_is_fact")
        .drop("_is_fact")
    )


def _forward_fill_by_slice(
    facts: DataFrame, states: DataFrame, width: timedelta
) -> DataFrame:
    """Forward-fill distinct timestamps per time slice, seeding each slice with the prior state."""
    slice_number = expr(f"_at div {width // timedelta(microseconds=1)}")
    fact_times = (
        facts.select("_key", "_at").distinct().withColumn("_slice", slice_number)
    )
    states = states.withColumn("_slice", slice_number)
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        states.unionByName(fact_times.drop("_at"), allowMissingColumns=True)
        .groupBy("_key", "_slice")
        .agg(max_by("_state", "_at").alias("_state"))
        .withColumn("_state", last("_state", ignorenulls=True).over(preceding_window))
    )
    timeline = states.unionByName(initial_states, allowMissingColumns=True)
    state_lookup = _forward_fill(fact_times, timeline, ["_key", "_slice"]).drop(
        "_slice"
    )
    return join_lookup(facts, state_lookup, ["_key", "_at"])
