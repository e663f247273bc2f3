"""Exact data profiling for stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    count,
    count_distinct,
    count_if,
    day,
    exists,
    inline,
    isnotnull,
    lit,
    map_values,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tierload.functions.columns import column, create_empty_df
from tierload.functions.dates import month_end
from tierload.naming import LOAD_STAMP, PARTITION_MONTH
from tierload.operators.audit_columns import period_as_utc, period_month
from tierload.operators.distinct import count_duplicates
from tierload.sources.inference import column_kind, get_source_name

_Predicate = Callable[[Column], Column]


def profile_months(df: DataFrame, period_column: str, key: str) -> DataFrame:
    """Return each month's time range and counts of rows, duplicates, keys, empty days and loads."""
    counts_df = count_duplicates(df)
    utc_ts = period_as_utc(df, period_column)
    days_with_rows = bit_count(
        bit_or(call_function("shiftleft", lit(1), day(utc_ts) - 1))
    )
    return counts_df.groupBy(
        period_month(df, period_column).alias(PARTITION_MONTH)
    ).agg(
        F.sum("n_copies").alias("n_rows"),
        (F.sum("n_copies") - count("*")).alias("n_repeats"),
        count_distinct(column(key)).alias("n_keys"),
        F.min(utc_ts).alias(f"first_{period_column}"),
        F.max(utc_ts).alias(f"last_{period_column}"),
        (day(month_end(F.max(utc_ts))) - days_with_rows).alias("n_empty_days"),
        count_distinct(LOAD_STAMP).alias("n_loads"),
        F.max(LOAD_STAMP).alias("last_upload_dttm"),
    )


def profile_inferred_columns(df: DataFrame) -> DataFrame:
    """Return the source JSON name, type and non-null count of each inferred column."""
    field_specs = [
        (get_source_name(field), column_kind(field), column(field.name).isNotNull())
        for field in df.schema
        if field.name != LOAD_STAMP
    ]
    return _count_populated(df, field_specs, "column_name", "column_kind")


def profile_nested_columns(df: DataFrame) -> DataFrame:
    """Return the path, type and non-null row count of every column and nested field.

    A field inside an array or map, such as `terminals[].model` or `campaigns{}.clicks`, counts as
    populated if it is non-null in any element or value.
    """
    field_specs = [
        (path, dtype, is_populated(column(field.name)))
        for field in df.schema
        for path, dtype, is_populated in _iter_field_paths(field.name, field.dataType)
    ]
    return _count_populated(df, field_specs, "column_path", "data_type")


def _iter_field_paths(
    path: str, data_type: DataType
) -> Iterator[tuple[str, str, _Predicate]]:
    """Yield the path, type name and non-null predicate for a field and all its nested fields."""
    is_nested = isinstance(data_type, (StructType, ArrayType, MapType))
    yield path, (
        data_type.typeName() if is_nested else data_type.simpleString()
    ), isnotnull
    if isinstance(data_type, ArrayType):
        for subpath, dtype, predicate in _iter_field_paths(
            f"{path}[]", data_type.elementType
        ):
            yield subpath, dtype, _any_element_predicate(predicate)
    if isinstance(data_type, MapType):
        for subpath, dtype, predicate in _iter_field_paths(
            f"{path}{{}}", data_type.valueType
        ):
            yield subpath, dtype, _any_map_value_predicate(predicate)
    if isinstance(data_type, StructType):
        for field in data_type:
            for subpath, dtype, predicate in _iter_field_paths(
                f"{path}.{field.name}", field.dataType
            ):
                yield subpath, dtype, _struct_field_predicate(field.name, predicate)


def _any_element_predicate(predicate: _Predicate) -> _Predicate:
    return lambda array_col: exists(array_col, lambda element: predicate(element))


def _any_map_value_predicate(predicate: _Predicate) -> _Predicate:
    return lambda map_col: _any_element_predicate(predicate)(map_values(map_col))


def _struct_field_predicate(field_name: str, predicate: _Predicate) -> _Predicate:
    return lambda struct_col: predicate(struct_col[field_name])


def _count_populated(
    df: DataFrame,
    field_specs: list[tuple[str, str, Column]],
    name_column: str,
    type_column: str,
) -> DataFrame:
    """Count populated rows for all fields in a single pass, returning one row per field."""
    schema = StructType.fromDDL(
        f"{name_column} string, {type_column} string, n_filled bigint"
    )
    if not field_specs:
        return create_empty_df(df.sparkSession, schema)
    counts = [
        struct(lit(name), lit(dtype), count_if(cond))
        for name, dtype, cond in field_specs
    ]
    return df.agg(array(*counts).alias("all")).select(
        inline("all").alias(*schema.names)
    )
