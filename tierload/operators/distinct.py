"""Deduplicate rows and count duplicates, including rows with map columns.

Both operations are aggregations, so duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    first,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tierload.functions.columns import column
from tierload.naming import quote


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can group and sort by this type, i.e. it has no maps or variants."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert `value` to a form that Spark can group by, preserving equality and inequality.

    Maps at any depth become sorted arrays of entries, so key order is ignored.
    """
    if is_comparable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    if isinstance(data_type, MapType):
        if not is_comparable(data_type.valueType):
            value = transform_values(
                value, lambda _, item: to_comparable(item, data_type.valueType)
            )
        return sort_array(map_entries(value))
    field_exprs = [
        to_comparable(value[field.name], field.dataType) for field in data_type
    ]
    return when(value.isNotNull(), struct(*field_exprs))


def comparable_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [
        to_comparable(column(name), df.schema[name].dataType).alias(name)
        for name in names
    ]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    comparison_keys, comparable_names = _build_comparison_keys(df)
    if not comparison_keys:
        return df.distinct()
    return (
        df.withColumns(comparison_keys)
        .dropDuplicates([*comparable_names, *comparison_keys])
        .drop(*comparison_keys)
    )


def count_duplicates(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    comparison_keys, comparable_names = _build_comparison_keys(df)
    first_values = [
        first(column(name)).alias(name)
        for name in df.columns
        if name not in comparable_names
    ]
    return (
        df.withColumns(comparison_keys)
        .groupBy(*map(quote, comparable_names), *comparison_keys)
        .agg(count("*").alias(count_column), *first_values)
        .select(*map(quote, df.columns), count_column)
    )


def _build_comparison_keys(df: DataFrame) -> tuple[dict[str, Column], list[str]]:
    """Return key expressions for the non-comparable columns, and the other columns' names."""
    comparison_keys = {
        f"_comparable_{index}": to_comparable(column(field.name), field.dataType)
        for index, field in enumerate(df.schema)
        if not is_comparable(field.dataType)
    }
    return comparison_keys, [
        field.name for field in df.schema if is_comparable(field.dataType)
    ]
