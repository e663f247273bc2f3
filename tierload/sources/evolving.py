"""Typed columns for JSON whose fields come, go and change their kind.

A field gets one column for each shape in which it occurs, such as `phone` for texts and
`phone_array` for lists of them, at any depth. Each value is stored in exactly one: the first that
holds it exactly. So a schema only ever gains fields, and no stored file has to be rewritten.

Lists and maps with values of several kinds become parallel ones, with null for the other kinds. A
field that is null or empty in every document has no shape yet, and so no column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    map_entries,
    replace,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tierload.functions.columns import column
from tierload.functions.json_values import (
    VARIANT_ARRAY_TYPE,
    VARIANT_MAP_TYPE,
    typed_value,
)
from tierload.sources.inference import reserve_unique_name
from tierload.sources.json_paths import (
    ELEMENT,
    MAP_VALUE,
    Path,
    PathTypeTree,
    infer_path_types,
    classify_json_value,
)

# The metadata of each derived column has the name that its field has in the documents.
JSON_NAME = "json_name"

# The types of single values, in the order in which they are chosen, and the kinds that each holds.
LOSSLESS_JSON_TYPES = {
    StringType(): {"string"},
    BooleanType(): {"boolean"},
    DoubleType(): {"number", "integer"},
    LongType(): {"integer", "wide"},
    DecimalType(38, 0): {"huge", "overlong"},
}

_LEAF_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "bool_value": "boolean",
}
_LEAF_FIELDS = ", ".join(map(": ".join, _LEAF_TYPES.items()))


def evolve_schema(
    objects: DataFrame, stored: StructType, maps: Collection[str] = ()
) -> StructType:
    """`stored` with the fields that `objects`, as `json_objects` gives them, need besides.

    Columns of `stored` that do not come from documents keep their names to themselves.
    """
    return _evolve_struct(
        stored,
        (),
        infer_path_types(objects, maps, dict.fromkeys(_iter_map_paths(stored), True)),
    )


def build_typed_columns(schema: StructType) -> list[Column]:
    """The derived columns of `schema`, as read from the `fields` of `json_objects`."""
    return _extract_fields(col("fields"), schema)


def leaf_values(stored: DataFrame, *keep: str) -> DataFrame:
    """One row for each text, number and boolean in the derived columns, after the columns `keep`.

    `path` is its JSON pointer (RFC 6901), and one of `text_value`, `number_value` and `bool_value`
    holds it. These are the same whichever columns the batches' order has led to.
    """
    document = struct(*map(column, stored.columns))
    return stored.select(
        *map(column, keep), inline(_flatten_leaves(document, stored.schema, lit("")))
    )


def _iter_derived_fields(
    schema: StructType,
) -> Iterator[tuple[StructField, Path, DataType]]:
    """Each derived field, the steps from its object to its innermost values, and their type."""
    for field in schema:
        if JSON_NAME in field.metadata:
            steps = (f".{field.metadata[JSON_NAME]}",)
            inner = field.dataType
            while isinstance(inner, (ArrayType, MapType)):
                is_list = isinstance(inner, ArrayType)
                steps += (ELEMENT if is_list else MAP_VALUE,)
                inner = inner.elementType if is_list else inner.valueType
            yield field, steps, inner


def _build_nested_type(steps: Path, inner: DataType) -> DataType:
    for step in reversed(steps[1:]):
        inner = ArrayType(inner) if step == ELEMENT else MapType(StringType(), inner)
    return inner


def _iter_map_paths(schema: StructType, path: Path = ()) -> Iterator[Path]:
    for _, steps, inner in _iter_derived_fields(schema):
        yield from (
            path + steps[:place]
            for place, step in enumerate(steps)
            if step == MAP_VALUE
        )
        if isinstance(inner, StructType):
            yield from _iter_map_paths(inner, path + steps)


def _evolve_struct(stored: StructType, path: Path, found: PathTypeTree) -> StructType:
    """The fields for the objects at `path`."""
    fields = {field.name: field for field in stored}
    held = defaultdict(set)
    for field, steps, inner in _iter_derived_fields(stored):
        held[steps] |= LOSSLESS_JSON_TYPES.get(inner, {"object"})
        if isinstance(inner, StructType):
            wider = _build_nested_type(
                steps, _evolve_struct(inner, path + steps, found)
            )
            fields[field.name] = StructField(field.name, wider, metadata=field.metadata)

    def lacking(steps: Path) -> Iterator[DataType]:
        kinds = found.kinds(path + steps) - held[steps]
        for inner, exact in LOSSLESS_JSON_TYPES.items():
            if "number" in kinds if isinstance(inner, DoubleType) else kinds & exact:
                kinds -= exact
                yield _build_nested_type(steps, inner)
        if "object" in kinds and len(
            members := _evolve_struct(StructType(), path + steps, found)
        ):
            yield _build_nested_type(steps, members)
        for step in found.steps(path + steps):
            if step in (ELEMENT, MAP_VALUE):
                yield from lacking((*steps, step))

    taken = {name.lower() for name in fields}
    named = {steps[0] for steps in held}
    own = [step for step in found.steps(path) if step not in (ELEMENT, MAP_VALUE)]
    for step in sorted(own, key=lambda step: not step.islower()):
        for data_type in lacking((step,)):
            suffix = f"_{data_type.typeName()}" if step in named else ""
            name = reserve_unique_name(step[1:] + suffix, taken)
            fields[name] = StructField(name, data_type, metadata={JSON_NAME: step[1:]})
            named.add(step)
    return StructType(list(fields.values()))


def _extract_fields(fields: Column, schema: StructType) -> list[Column]:
    members = []
    held = defaultdict(set)
    maps = set(_iter_map_paths(schema))
    for field, steps, inner in _iter_derived_fields(schema):
        kinds = LOSSLESS_JSON_TYPES.get(inner, set()) - held[steps]
        held[steps] |= kinds
        if isinstance(inner, StructType) and steps in maps:
            # Its names have since turned out to be data, and a map takes these objects now.
            typed = lit(None).cast(field.dataType)
        else:
            value = try_element_at(fields, lit(field.metadata[JSON_NAME]))
            typed = _cast_variant(value, field.dataType, kinds)
        members.append(typed.alias(field.name))
    return members


def _cast_variant(value: Column, data_type: DataType, kinds: set[str]) -> Column:
    """The part of a variant that has this shape, with innermost values of these kinds."""
    if isinstance(data_type, ArrayType):
        inner = data_type.elementType
        return transform(
            value.try_cast(VARIANT_ARRAY_TYPE),
            lambda item: _cast_variant(item, inner, kinds),
        )
    if isinstance(data_type, MapType):
        inner, fields = data_type.valueType, value.try_cast(VARIANT_MAP_TYPE)
        return transform_values(
            fields, lambda _, item: _cast_variant(item, inner, kinds)
        )
    if isinstance(data_type, StructType):
        # A list of one binds the object to a name, so that it is taken apart only once.
        return transform(
            array(value.try_cast(VARIANT_MAP_TYPE)),
            lambda fields: when(
                fields.isNotNull(), struct(*_extract_fields(fields, data_type))
            ),
        )[0]
    if not isinstance(data_type, NumericType):
        return typed_value(value, data_type)
    return when(classify_json_value(value).isin(kinds), value.try_cast(data_type))


def _flatten_leaves(value: Column, data_type: DataType, path: Column) -> Column:
    def below(name: Column) -> Column:
        escaped = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
        return concat(path, lit("/"), escaped)

    nothing = array().cast(f"array<struct<path: string, {_LEAF_FIELDS}>>")
    if isinstance(data_type, StructType):
        members = (
            _flatten_leaves(
                value[field.name], field.dataType, below(lit(field.metadata[JSON_NAME]))
            )
            for field, _, _ in _iter_derived_fields(data_type)
        )
        return concat(nothing, *members)
    if isinstance(data_type, ArrayType):
        inner = data_type.elementType
        each = transform(
            value,
            lambda item, at: _flatten_leaves(item, inner, below(at.cast("string"))),
        )
        return coalesce(flatten(each), nothing)
    if isinstance(data_type, MapType):
        inner, entries = data_type.valueType, map_entries(value)
        each = transform(
            entries, lambda it: _flatten_leaves(it["value"], inner, below(it["key"]))
        )
        return coalesce(flatten(each), nothing)
    own = "double" if isinstance(data_type, NumericType) else data_type.simpleString()
    values = (
        (value if kind == own else lit(None)).cast(kind).alias(name)
        for name, kind in _LEAF_TYPES.items()
    )
    return when(value.isNull(), nothing).otherwise(
        array(struct(path.alias("path"), *values))
    )
