"""Helpers for building column expressions and DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import StructType

from tierload.functions.times import literal
from tierload.naming import quote


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, without treating dots as nested field access."""
    return col(quote(name))


def to_name_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def one_of(value: Column, choices: Iterable[object]) -> Column:
    """Like `isin`, but `None` in `choices` matches null and timestamps get no time zone shift."""
    choices = list(choices)
    is_in_choices = value.isin(
        [literal(choice) for choice in choices if choice is not None]
    )
    return is_in_choices | value.isNull() if None in choices else is_in_choices


def collection_size(collection: Column | str) -> Column:
    """Return the size of an array or map, or null for null input regardless of ANSI mode."""
    collection = col(collection) if isinstance(collection, str) else collection
    return when(collection.isNotNull(), size(collection))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return create_empty_df(spark, schema)
    columns = [pa.array([row[index] for row in rows]) for index in range(len(schema))]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
