"""Strict JSON parsing using Spark's variant type.

Spark's JSON reader is permissive: it rounds decimals, coerces any value to a string, drops time
zone offsets and ignores content after the first value. A variant preserves each value's original
JSON type, which lets a load separate valid records from invalid ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    get,
    is_variant_null,
    lit,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierload.functions.columns import all_of
from tierload.functions.times import convert_time, parse_date, parse_time

VARIANT_MAP_TYPE = "map<string,variant>"
VARIANT_ARRAY_TYPE = "array<variant>"

# Nonzero numbers that would underflow to zero are replaced with the smallest positive double.
_UNDERFLOW_EXPONENT_PATTERN = r"[eE]-0*(?:32[4-9]|3[3-9]\d|[4-9]\d\d|[1-9]\d{3,})"
_UNDERFLOW_NUMBER_PATTERN = (
    rf"-?(?:[1-9]\d*+(?:\.\d++)?|0\.0*+[1-9]\d*+){_UNDERFLOW_EXPONENT_PATTERN}"
)
_MIN_POSITIVE_DOUBLE = "4.9e-324"


def replace_number_literals(
    text: Column, prefilter: Column, pattern: str, replacement: str
) -> Column:
    """Replace JSON numbers that fully match `pattern`. In `replacement`, `$2` is the matched number.

    A variant loses the original representation of extreme numbers, so they are rewritten before
    parsing. String literals are unchanged. Only rows where `prefilter` is true are searched.
    """
    token_pattern = rf"{pattern}(?![-+.\deE])"
    skip_pattern = rf'"(?:[^"\\]++|\\.)*+"|(?!{token_pattern})[-+.\deE]++|[^-+.\deE"]++'
    replaced = regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({token_pattern})", f"$1{replacement}"
    )
    return when(prefilter, replaced).otherwise(text)


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse `[text, sentinel]` into an array of variants, or return null if it is invalid JSON.

    The parser stops silently after the first value. Wrapping the text in an array that ends with
    its hash forces a full parse; `extract_single_object` verifies that the sentinel was reached.
    """
    has_negative_exponent = text.contains("e-") | text.contains("E-")
    normalized = replace_number_literals(
        text, has_negative_exponent, _UNDERFLOW_NUMBER_PATTERN, _MIN_POSITIVE_DOUBLE
    )
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), normalized, lit(","), sentinel, lit("]"))
    return try_parse_json(wrapped).cast(VARIANT_ARRAY_TYPE)


def extract_single_object(parsed: Column, text: Column) -> Column:
    """Return the fields of `text` as a map if it is exactly one JSON object, otherwise null."""
    sentinel = get(parsed, 1).try_cast("bigint")
    is_single_value = (size(parsed) == 2) & (sentinel == xxhash64(text))
    return when(is_single_value, get(parsed, 0).try_cast(VARIANT_MAP_TYPE))


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    json_types = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = create_map(
        *[lit(part) for pair in json_types.items() for part in pair]
    )
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_by_prefix, prefix), lit("number"))


def is_filled(value: Column) -> Column:
    """Return whether a field is present and not a JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def typed_value(value: Column, data_type: DataType) -> Column:
    """Strictly cast a variant to `data_type`, returning null for null input or a type mismatch."""
    if isinstance(data_type, ArrayType):
        elements, item_type = value.try_cast(VARIANT_ARRAY_TYPE), data_type.elementType
        all_valid = forall(
            elements,
            lambda item: _matches_type(item, item_type, data_type.containsNull),
        )
        return when(
            all_valid,
            transform(elements, lambda item: _cast_validated_value(item, item_type)),
        )
    if isinstance(data_type, MapType):
        fields, item_type = value.try_cast(VARIANT_MAP_TYPE), data_type.valueType
        all_valid = forall(
            map_values(fields),
            lambda item: _matches_type(item, item_type, data_type.valueContainsNull),
        )
        converted = transform_values(
            fields, lambda _, item: _cast_validated_value(item, item_type)
        )
        return when(all_valid, converted)
    if isinstance(data_type, StructType):
        return _cast_struct(value.try_cast(VARIANT_MAP_TYPE), data_type)
    return _cast_scalar(value, data_type)


def _matches_type(value: Column, data_type: DataType, nullable: bool) -> Column:
    if isinstance(data_type, StringType):
        is_valid = schema_of_variant(value).eqNullSafe("STRING")
    else:
        is_valid = typed_value(value, data_type).isNotNull()
    return ~is_filled(value) | is_valid if nullable else is_valid


def _cast_validated_value(value: Column, data_type: DataType) -> Column:
    """Cast an already validated value, skipping revalidation for strings (the common case)."""
    is_string = isinstance(data_type, StringType)
    return value.cast("string") if is_string else typed_value(value, data_type)


def _cast_struct(fields: Column, schema: StructType) -> Column:
    field_values = [
        (field, try_element_at(fields, lit(field.name))) for field in schema
    ]
    all_valid = all_of(
        _matches_type(value, field.dataType, field.nullable)
        for field, value in field_values
    )
    converted = [
        _cast_validated_value(value, field.dataType).alias(field.name)
        for field, value in field_values
    ]
    return when(fields.isNotNull() & all_valid, struct(*converted))


def _cast_scalar(value: Column, data_type: DataType) -> Column:
    source_type = schema_of_variant(value)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        timestamp = parse_time(value.try_cast("string"))
        return convert_time(timestamp, TimestampNTZType(), data_type)
    if isinstance(data_type, DateType):
        return parse_date(value.try_cast("string"))
    converted = value.try_cast(data_type)
    if isinstance(data_type, StringType):
        return when(source_type == "STRING", converted)
    if isinstance(data_type, BooleanType):
        return when(source_type == "BOOLEAN", converted)
    if isinstance(data_type, IntegralType):
        return when(source_type == "BIGINT", converted)
    if isinstance(data_type, DecimalType):
        allowed_scales = "|".join(str(scale) for scale in range(data_type.scale + 1))
        is_exact = source_type.rlike(rf"\A(BIGINT|DECIMAL\(\d+,({allowed_scales})\))")
        is_lossless_double = (source_type == "DOUBLE") & (
            converted.cast("double") == value.try_cast("double")
        )
        return when(is_exact | is_lossless_double, converted)
    if isinstance(data_type, FractionalType):
        return when(source_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"), converted)
    raise TypeError(f"JSON has no form for {data_type.simpleString()}")
