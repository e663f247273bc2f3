"""Audits based on mergeable sketches: a single scan, with shuffle size independent of cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    substring,
)

from tierload.functions.columns import column
from tierload.functions.times import micros_between
from tierload.naming import CREATED_AT, quote
from tierload.operators.audit_columns import period_as_utc, period_month
from tierload.operators.unions import union_by_name

# 2**15 registers give a standard error of 0.6%, and low cardinalities are almost exact.
HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with k counters is off by at most 3.5 / k of the rows. With 50 counters
# for each value that could reach the threshold, that is 7% of the threshold.
COUNTERS_PER_HEAVY_HITTER = 50


def estimate_distinct_keys_by_month(
    df: DataFrame, period_column: str, key_columns: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per month, for 'undated' rows and for the whole table ('all').

    `key_columns` maps output column names to the columns to count. Table totals are computed by
    merging the monthly sketches, so a key that occurs in several months counts once.
    """
    sketches_df = df.groupBy(period_month(df, period_column).alias("month")).agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(column(key), HLL_BITS).alias(name)
            for name, key in key_columns.items()
        ],
    )
    label = coalesce(substring(col("month").cast("string"), 1, 7), lit("undated"))
    labelled_df = sketches_df.withColumn(
        "month_label", explode(array(label, lit("all")))
    )
    default_total_df = df.sparkSession.sql("SELECT 'all' AS month_label, 0L AS n_rows")
    grouped = union_by_name([labelled_df, default_total_df]).groupBy("month_label")
    merged_df = grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in key_columns],
    )
    # Union each sketch with itself so the estimate depends only on its registers, not on row order.
    return merged_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in key_columns}
    )


def estimate_arrival_lag(
    df: DataFrame,
    group_column: str,
    period_column: str,
    arrival_column: str = CREATED_AT,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate per-group percentiles of the lag from event time to arrival, in microseconds."""
    lag = micros_between(
        period_as_utc(df, period_column), period_as_utc(df, arrival_column)
    )
    lags_df = df.select(column(group_column), lag.alias("lag")).filter(
        col("lag").isNotNull()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = lags_df.groupBy(column(group_column)).agg(
        count("*").alias("n_rows"),
        percentile_approx("lag", probabilities, QUANTILE_ACCURACY).alias("quantiles"),
        F.max("lag").alias("max_lag_us"),
    )
    # Cap at the exact maximum: the sketch uses doubles, which can round up a lag of centuries.
    quantiles = [
        least(get("quantiles", index), "max_lag_us").alias(f"p{percentile}_lag_us")
        for index, percentile in enumerate(percentiles)
    ]
    return summary_df.select(column(group_column), "n_rows", *quantiles, "max_lag_us")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Return the frequent values of each column, with estimated counts.

    Includes every value whose fraction of the column's non-null rows is at least `support`, and
    none below half of `support`. The columns must have a common type.
    """
    top_k = math.ceil(2 / support)
    n_counters = math.ceil(COUNTERS_PER_HEAVY_HITTER / support)
    unpivoted_df = df.unpivot(
        [], list(map(quote, columns)), "column_name", "key_value"
    ).dropna()
    top_k_df = unpivoted_df.groupBy("column_name").agg(
        count("*").alias("n_filled"),
        expr(f"approx_top_k(key_value, {top_k}, {n_counters})").alias("top"),
    )
    return (
        top_k_df.select("*", inline("top").alias("key_value", "approx_rows"))
        .filter(col("approx_rows") >= col("n_filled") * support * 0.75)
        .select("column_name", "key_value", "n_filled", "approx_rows")
    )
