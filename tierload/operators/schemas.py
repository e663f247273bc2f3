"""Conform a batch to the schema of a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierload.errors import SchemaMismatch
from tierload.functions.columns import column
from tierload.functions.times import TIME_TYPES, convert_time

# Decimal precision needed to hold the maximum value of each integer type.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of `df` to `schema`, matching names case-insensitively.

    Raises `SchemaMismatch` for missing or extra columns and for potentially lossy casts.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.schema):
        raise SchemaMismatch(f"the batch names a column twice: {df.columns}")
    missing = [name for name in schema.names if name.lower() not in source_fields]
    extra = [field.name for field in find_new_fields(df.schema, schema)]
    if missing or extra:
        raise SchemaMismatch(
            f"the batch lacks columns {missing} and has unknown columns {extra}"
        )
    return df.select(
        *[
            _cast_losslessly(source_fields[field.name.lower()], field)
            for field in schema
        ]
    )


def find_new_fields(
    incoming_schema: StructType, stored_schema: StructType
) -> list[StructField]:
    """Return the fields of `incoming_schema` that are missing from `stored_schema`."""
    stored_names = {name.lower() for name in stored_schema.names}
    return [
        field for field in incoming_schema if field.name.lower() not in stored_names
    ]


def is_additive_change(old_type: DataType, new_type: DataType) -> bool:
    """Return whether `old_type` files can be read as `new_type`, with nulls for added fields."""
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        new_field_types = {field.name: field.dataType for field in new_type}
        return all(
            is_additive_change(field.dataType, new_field_types.get(field.name))
            for field in old_type
        )
    if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
        return is_additive_change(old_type.elementType, new_type.elementType)
    if isinstance(old_type, MapType) and isinstance(new_type, MapType):
        same_key_type = old_type.keyType == new_type.keyType
        return same_key_type and is_additive_change(
            old_type.valueType, new_type.valueType
        )
    return old_type == new_type


def _cast_losslessly(source_field: StructField, target_field: StructField) -> Column:
    value = column(source_field.name)
    source = source_field.dataType
    target = target_field.dataType
    if source.simpleString() == target.simpleString():
        return value.alias(target_field.name)
    if isinstance(source, TIME_TYPES) and isinstance(
        target, (TimestampType, TimestampNTZType)
    ):
        return convert_time(value, source, target).alias(target_field.name)
    if _is_widening_cast(source, target):
        return value.cast(target).alias(target_field.name)
    raise SchemaMismatch(
        f"{target_field.name} is stored as {target.simpleString()} "
        f"and cannot take {source.simpleString()} without loss"
    )


def _is_widening_cast(source: DataType, target: DataType) -> bool:
    if isinstance(source, NullType) or source.simpleString() == target.simpleString():
        return True
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _is_widening_cast(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return source.keyType == target.keyType and _is_widening_cast(
            source.valueType, target.valueType
        )
    if isinstance(source, StructType) and isinstance(target, StructType):
        field_pairs = zip(source, target)
        return source.names == target.names and all(
            _is_widening_cast(left.dataType, right.dataType)
            for left, right in field_pairs
        )
    if isinstance(source, IntegralType) and isinstance(target, IntegralType):
        return _INTEGER_DIGITS[type(source)] <= _INTEGER_DIGITS[type(target)]
    if isinstance(source, IntegralType):
        source = DecimalType(_INTEGER_DIGITS[type(source)], 0)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits = source.precision - source.scale
        return (
            source.scale <= target.scale
            and integer_digits <= target.precision - target.scale
        )
    return (type(source), type(target)) in {
        (FloatType, DoubleType),
        (DateType, StringType),
    }
