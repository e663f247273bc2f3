"""Select the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tierload.functions.columns import to_name_list, column
from tierload.naming import quote
from tierload.operators.distinct import comparable_columns, is_comparable


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str | Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the full row with the greatest `order_by` values for each key.

    Nulls sort lowest and strings sort by code point. Ties are broken by the remaining columns in
    order, so the result does not depend on partitioning. `extra_aggs` are additional aggregates
    over all rows of the key.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for
    a hot key.
    """
    key, order_by = to_name_list(key), to_name_list(order_by)
    sort_columns = order_by + [
        name for name in df.columns if name not in key + order_by
    ]
    row_struct = struct(*map(quote, sort_columns))
    if is_comparable(df.schema):
        latest_row = F.max(row_struct)
    else:
        latest_row = max_by(row_struct, struct(*comparable_columns(df, sort_columns)))
    grouped_df = df.groupBy(*map(column, key)).agg(
        latest_row.alias("_winner"), *extra_aggs
    )
    select_exprs = [
        quote(name) if name in key else f"{quote('_winner', name)} AS {quote(name)}"
        for name in df.columns
    ]
    return grouped_df.selectExpr(
        *select_exprs, *map(quote, grouped_df.columns[len(key) + 1 :])
    )
