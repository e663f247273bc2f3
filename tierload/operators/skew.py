"""Utilities for handling data skew and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, call_function, col, count, lit

from tierload.functions.columns import all_of, to_name_list, column
from tierload.functions.times import epoch_micros
from tierload.naming import quote

HOT_KEY_ROWS = 20_000
MAX_BROADCAST_KEYS = 500_000


def fits_broadcast(n_keys: int | None) -> bool:
    """Return whether `n_keys` is within the broadcast limit; false if it is unknown (`None`)."""
    return n_keys is not None and n_keys <= MAX_BROADCAST_KEYS


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` with one row per key, using null-safe equality.

    `at_most` is a measured upper bound on the row count of a narrow lookup. If it is within the
    broadcast limit, the lookup is broadcast and `rows` is not shuffled.

    Otherwise the join relies on adaptive query execution (AQE), which splits a skewed partition
    only if both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning. A plain join to a freshly aggregated lookup meets neither condition, leaving a
    hot key in one task for the join and every subsequent aggregation. A null-safe join is
    partitioned by its own derived expressions, so it meets both.
    """
    aliases = {name: f"_lookup_{index}" for index, name in enumerate(to_name_list(key))}
    join_condition = all_of(
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    lookup = lookup.withColumnsRenamed(aliases)
    if fits_broadcast(at_most):
        lookup = broadcast(lookup)
    return rows.join(lookup, join_condition, how).drop(*aliases.values())


def find_hot_keys(keys_df: DataFrame, min_rows: int = HOT_KEY_ROWS) -> DataFrame | None:
    """Return the keys that occur more than `min_rows` times, or `None` if there are none.

    The result has a broadcast hint if it is small enough.
    """
    key_columns = list(map(quote, keys_df.columns))
    counts_df = keys_df.groupBy(*key_columns).agg(count("*").alias("_n_rows"))
    hot_keys_df = counts_df.filter(col("_n_rows") > min_rows).select(*key_columns)
    n_hot_keys = hot_keys_df.count()
    if n_hot_keys == 0:
        return None
    return broadcast(hot_keys_df) if fits_broadcast(n_hot_keys) else hot_keys_df


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of few or unsplittable files before expensive per-row work.

    Skips the shuffle if the scan already has at least one partition per two cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def time_slice(rows: DataFrame, time_column: str, width: timedelta) -> Column:
    """Return the index of each row's fixed-width time slice. Indexes increase with time."""
    micros = epoch_micros(column(time_column), rows.schema[time_column].dataType)
    return call_function("div", micros, lit(width // timedelta(microseconds=1)))
