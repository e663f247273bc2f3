"""Union any number of DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierload.errors import SchemaMismatch
from tierload.operators.distinct import distinct_rows


def union_many(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position, keeping duplicates and the first input's column names."""
    dfs = list(dfs)
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) > 1:
        raise SchemaMismatch(
            f"frames of different widths cannot be stacked: {column_counts}"
        )
    return _tree_reduce(dfs, lambda left, right: left.union(right))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return _tree_reduce(list(dfs), lambda left, right: left.unionByName(right, True))


def union_labelled(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames by column name, adding each input's label as the first column."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names and deduplicate the result."""
    return distinct_rows(
        _tree_reduce(list(dfs), lambda left, right: left.unionByName(right))
    )


def _tree_reduce(
    dfs: list[DataFrame], union_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Union as a balanced tree. Spark analyses each step, so a linear chain would be O(n^2)."""
    if not dfs:
        raise ValueError("a union needs at least one frame")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_fn(
        _tree_reduce(dfs[:middle], union_fn), _tree_reduce(dfs[middle:], union_fn)
    )
