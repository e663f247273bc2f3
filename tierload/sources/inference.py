"""Infer a table schema from schemaless JSON.

Inference scans every line without sampling, so a single line can add or widen a column.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tierload.functions.json_values import is_filled, replace_number_literals
from tierload.naming import LOAD_STAMP
from tierload.sources.json_paths import (
    ELEMENT,
    MAP_VALUE,
    OVERSIZED_INTEGER_PLACEHOLDER,
    Path,
    PathTypeTree,
    infer_path_types,
)
from tierload.sources.lines import parse_json_objects

# Comment prefix for string columns that store integers too large for Spark's numeric types.
DIGITS_COMMENT_PREFIX = "digits of "

_INTEGER_TYPES = {"integer", "wide", "huge", "overlong"}
_LARGE_DECIMAL_PATTERN = r"-?[1-9]\d{18,}+\.\d++"
_OVERSIZED_INTEGER_PATTERN = r"-?[1-9]\d{38,}+"


def objects_to_infer(lines_df: DataFrame) -> DataFrame:
    """Parse lines with `parse_json_objects`, preserving the value and type of very large numbers.

    Integers over 38 digits are stored as strings in `fields`. For those lines, `stand_ins`
    contains a copy of the fields with a numeric placeholder for each such integer.
    """
    body = col("body")
    normalized_body = replace_number_literals(
        body, body.rlike(r"\d{19}"), _LARGE_DECIMAL_PATTERN, "$2e0"
    )
    has_oversized_digits = body.rlike(r"\d{39}")
    quoted_body, placeholder_body = (
        replace_number_literals(
            normalized_body,
            has_oversized_digits,
            _OVERSIZED_INTEGER_PATTERN,
            replacement,
        )
        for replacement in ('"$2"', OVERSIZED_INTEGER_PLACEHOLDER)
    )
    temp_columns = {
        "_exact": quoted_body,
        "_marked": when(has_oversized_digits, placeholder_body),
    }
    placeholder_df = parse_json_objects(lines_df.withColumns(temp_columns), "_marked")
    return parse_json_objects(
        placeholder_df.withColumnRenamed("fields", "stand_ins"), "_exact"
    ).drop(*temp_columns)


def infer_json_schema(
    objects_df: DataFrame,
    existing_schema: StructType | None = None,
    map_paths: Collection[str] = (),
) -> StructType:
    """Infer one column per JSON field in `objects_df`, the output of `objects_to_infer`.

    A numeric field is an integer if none of its values has a fraction or exponent, and a double
    otherwise. Booleans, objects and arrays keep their type. Text, mixed-type and all-null fields
    become strings.

    Nested objects with dynamic keys become typed maps rather than structs with one field per key.
    `infer_path_types` detects them from their keys; use `map_paths` to specify others.

    Catalogs are case-insensitive, so when names differ only in case, all but one get a numeric
    suffix and keep the source name in the column comment. Nested objects with such keys are maps.

    Columns in a previously inferred `existing_schema` keep their names. They also keep their types
    when the new values are guaranteed to be compatible.
    """
    existing_fields = {
        get_source_name(field): field
        for field in existing_schema or ()
        if field.name != LOAD_STAMP
    }
    is_map_by_path = dict(
        _iter_stored_object_paths(
            (f".{name}", field.dataType) for name, field in existing_fields.items()
        )
    )
    objects_df = objects_df.select(coalesce("stand_ins", "fields").alias("fields"))
    path_types = infer_path_types(objects_df, map_paths, is_map_by_path)

    used_names = {
        LOAD_STAMP,
        *(field.name.lower() for field in existing_fields.values()),
    }
    fields = dict(existing_fields)
    for step in sorted(path_types.steps(()), key=lambda step: not step.islower()):
        name, json_types, data_type = (
            step[1:],
            path_types.kinds((step,)),
            _infer_type_at_path((step,), path_types),
        )
        if name not in existing_fields:
            column_name = reserve_unique_name(name, used_names)
            comment = (
                DIGITS_COMMENT_PREFIX + name
                if "overlong" in json_types and json_types <= _INTEGER_TYPES
                else name
            )
            metadata = {} if comment == column_name else {"comment": comment}
            fields[name] = StructField(column_name, data_type, metadata=metadata)
        elif json_types and not _is_compatible_type(
            existing_fields[name].dataType, data_type
        ):
            fields[name] = StructField(
                existing_fields[name].name,
                data_type,
                metadata=existing_fields[name].metadata,
            )
    return StructType([fields[name] for name in sorted(fields)])


def _iter_stored_object_paths(
    fields: Iterable[tuple[str, DataType]], path: Path = ()
) -> Iterator[tuple]:
    """Yield `(path, is_map)` for each struct or map in the existing schema."""
    for step, data_type in fields:
        if isinstance(data_type, StructType):
            yield (*path, step), False
            yield from _iter_stored_object_paths(
                ((f".{field.name}", field.dataType) for field in data_type),
                (*path, step),
            )
        elif isinstance(data_type, MapType):
            yield (*path, step), True
            yield from _iter_stored_object_paths(
                [(MAP_VALUE, data_type.valueType)], (*path, step)
            )
        elif isinstance(data_type, ArrayType):
            yield from _iter_stored_object_paths(
                [(ELEMENT, data_type.elementType)], (*path, step)
            )


def _infer_type_at_path(path: Path, path_types: PathTypeTree) -> DataType:
    json_types = path_types.kinds(path)
    child_steps = path_types.steps(path)
    if json_types == {"array"}:
        return ArrayType(_infer_type_at_path((*path, ELEMENT), path_types))
    if json_types == {"object"}:
        if child_steps in ([], [MAP_VALUE]):
            return MapType(
                StringType(), _infer_type_at_path((*path, MAP_VALUE), path_types)
            )
        fields = [
            (step[1:], _infer_type_at_path((*path, step), path_types))
            for step in child_steps
        ]
        return StructType([StructField(*field) for field in fields])
    if json_types == {"boolean"}:
        return BooleanType()
    if json_types and json_types <= {"integer", "wide"}:
        return LongType()
    if "number" in json_types and json_types <= {"number", *_INTEGER_TYPES}:
        return DoubleType()
    if "huge" in json_types and json_types <= {"integer", "wide", "huge"}:
        return DecimalType(38, 0)
    return StringType()


def _is_compatible_type(existing_type: DataType, inferred_type: DataType) -> bool:
    """Return whether JSON values of `inferred_type` can be read as `existing_type`."""
    if isinstance(existing_type, StructType) and isinstance(inferred_type, StructType):
        return all(
            field.name in existing_type.names
            and _is_compatible_type(existing_type[field.name].dataType, field.dataType)
            for field in inferred_type
        )
    if isinstance(existing_type, ArrayType) and isinstance(inferred_type, ArrayType):
        return _is_compatible_type(existing_type.elementType, inferred_type.elementType)
    if isinstance(existing_type, MapType) and isinstance(inferred_type, MapType):
        return _is_compatible_type(existing_type.valueType, inferred_type.valueType)
    is_long_to_double = isinstance(existing_type, DoubleType) and isinstance(
        inferred_type, LongType
    )
    return (
        existing_type == inferred_type
        or is_long_to_double
        or isinstance(existing_type, StringType)
    )


def get_source_name(field: StructField) -> str:
    """Return the source JSON field name of an inferred column."""
    comment = field.metadata.get("comment", field.name)
    return (
        comment.removeprefix(DIGITS_COMMENT_PREFIX)
        if _has_digits_marker(field)
        else comment
    )


def _has_digits_marker(field: StructField) -> bool:
    """Return whether the column comment marks oversized integers stored as strings.

    A comment that only repeats the column name without its suffix does not count.
    """
    comment = field.metadata.get("comment", "")
    return comment.startswith(DIGITS_COMMENT_PREFIX) and not field.name.startswith(
        comment
    )


def read_inferred(objects_df: DataFrame, schema: StructType) -> DataFrame:
    """Convert each JSON object to a row of `schema`. String columns store other types as JSON."""
    return objects_df.filter(col("fields").isNotNull()).select(
        *map(_read_field, schema)
    )


def column_kind(field: StructField) -> str:
    """Classify a column as 'integer', 'number', 'boolean', 'struct', 'array' or 'string'."""
    data_type = field.dataType
    if isinstance(data_type, (LongType, DecimalType)) or _has_digits_marker(field):
        return "integer"
    type_aliases = {"double": "number", "map": "struct"}
    return type_aliases.get(data_type.typeName(), data_type.typeName())


def _read_field(field: StructField) -> Column:
    value = try_element_at("fields", lit(get_source_name(field)))
    typed_column = when(is_filled(value), value.cast(field.dataType))
    return typed_column.alias(field.name, metadata=field.metadata)


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Return `name`, with a numeric suffix if needed, and add it to `used_names` in lowercase."""
    candidate, suffix = name or "unnamed", 1
    while candidate.lower() in used_names:
        suffix += 1
        candidate = f"{name}_{suffix}"
    used_names.add(candidate.lower())
    return candidate
