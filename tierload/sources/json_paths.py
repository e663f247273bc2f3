"""Infer the value types at each JSON path and detect objects with dynamic keys (maps).

Documents are traversed one nesting level at a time. Keys are counted on the executors, and map keys
are never sent to the driver: only one row per schema path is collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tierload.functions.json_values import (
    VARIANT_ARRAY_TYPE,
    VARIANT_MAP_TYPE,
    json_kind,
)
from tierload.operators.skew import join_lookup

# Path segments for array elements and map values. Struct fields use ".name".
ELEMENT, MAP_VALUE = "[]", "{}"
Path = tuple[str, ...]

OVERSIZED_INTEGER_PLACEHOLDER = "9" * 38
MAX_SAFE_INTEGER = 2**53

# Objects at a path are maps if they have at least MIN_MAP_KEYS keys and a key recurs in another
# object with probability below MAX_MAP_KEY_FREQUENCY. Above MAX_STRUCT_FIELDS, they always are.
MIN_MAP_KEYS = 10
MAX_MAP_KEY_FREQUENCY = 0.2
MAX_STRUCT_FIELDS = 1_000


class PathTypeTree:
    """A tree of JSON paths and the non-null value types observed at each."""

    def __init__(self) -> None:
        self._below: dict[Path, dict[str, set[str]]] = defaultdict(dict)

    def add(self, parent: Path, step: str, kinds: Collection[str]) -> None:
        self._below[parent].setdefault(step, set()).update(set(kinds) - {"null"})

    def kinds(self, path: Path) -> set[str]:
        return set(self._below[path[:-1]].get(path[-1], ()))

    def steps(self, path: Path) -> list[str]:
        return sorted(self._below[path])


def classify_json_value(value: Column) -> Column:
    """Classify a value like `json_kind`, but distinguish integers by the type they require.

    'integer' fits a double, 'wide' fits a long and 'huge' fits a decimal. 'overlong' marks the
    placeholder that `objects_to_infer` substitutes for anything larger.
    """
    variant_type = schema_of_variant(value)
    long_value = value.try_cast("bigint")
    is_safe_integer = long_value.between(-MAX_SAFE_INTEGER, MAX_SAFE_INTEGER)
    is_oversized = value.cast("string") == OVERSIZED_INTEGER_PLACEHOLDER
    return (
        when(
            variant_type == "BIGINT", when(is_safe_integer, "integer").otherwise("wide")
        )
        .when(
            variant_type.endswith(",0)") & long_value.isNull(),
            when(is_oversized, "overlong").otherwise("huge"),
        )
        .otherwise(json_kind(value))
    )


def infer_path_types(
    df: DataFrame,
    map_paths: Collection[str] = (),
    overrides: Mapping[Path, bool] | None = None,
) -> PathTypeTree:
    """Infer the value types at each path in the `fields` column of `df`.

    Nested objects are treated as maps if their keys rarely recur, are too numerous for a struct, or
    differ only in case. `map_paths` lists additional maps, such as `attrs` or `items[].labels`.
    `overrides` marks paths as maps (True) or structs (False) regardless of their keys.
    """
    is_forced_map, is_forced_struct = (
        _is_path_in(
            [path for path, is_map in (overrides or {}).items() if is_map == expected]
        )
        for expected in (True, False)
    )
    is_listed = array_join("path", "").isin([f".{name}" for name in map_paths])
    is_map = (
        is_forced_map
        | is_listed
        | (_is_map_like() & (size("path") > 0) & ~is_forced_struct)
    )
    value, step = col("value"), col("step")
    kind = when(value.isNotNull(), classify_json_value(value))
    nested = coalesce(
        _object_child_nodes(value.try_cast(VARIANT_MAP_TYPE)),
        _array_child_nodes(value.try_cast(VARIANT_ARRAY_TYPE)),
    )

    level_df = df.withColumn("path", array().cast("array<string>"))
    tree = PathTypeTree()
    children = _object_child_nodes(col("fields"))
    has_children = True
    while has_children:
        level_df = level_df.select("path", inline(children))
        stats_df = level_df.groupBy("path", "step").agg(
            count("*").cast("double").alias("n"),
            F.sum("share").alias("share"),
            collect_set(kind).alias("kinds"),
        )
        map_flags_df = (
            stats_df.filter(step != ELEMENT).groupBy("path").agg(is_map.alias("is_map"))
        )
        joined_df = join_lookup(stats_df, map_flags_df, "path")
        rows = joined_df.select(
            "path", _step(col("is_map")), array_sort("kinds")
        ).distinct()
        rows = [(tuple(path), name, kinds) for path, name, kinds in rows.collect()]
        for row in rows:
            tree.add(*row)
        has_children = any(
            {"object", "array"}.intersection(kinds) for _, _, kinds in rows
        )
        in_map = _is_path_in({path for path, name, _ in rows if name == MAP_VALUE})
        level_df = level_df.select(
            array_append("path", _step(in_map)).alias("path"), "value"
        )
        children = nested
    return tree


def _is_map_like() -> Column:
    """Aggregate a path's key statistics to detect maps. Each object's `share` values sum to 1."""
    n = col("n")
    n_keys = count("*")
    n_objects = F.round(F.sum("share"))
    key_frequency = try_divide(F.sum(n * (n - 1)), F.sum(n) * (n_objects - 1))
    has_sparse_keys = (n_keys >= MIN_MAP_KEYS) & (key_frequency < MAX_MAP_KEY_FREQUENCY)
    has_case_collision = count_distinct(lower("step")) < n_keys
    return has_sparse_keys | has_case_collision | (n_keys > MAX_STRUCT_FIELDS)


def _step(in_map: Column) -> Column:
    return when(in_map & (col("step") != ELEMENT), MAP_VALUE).otherwise(col("step"))


def _is_path_in(paths: Collection[Path]) -> Column:
    return (
        col("path").isin([lit(list(path)) for path in paths]) if paths else lit(False)
    )


def _object_child_nodes(fields: Column) -> Column:
    def build_node(entry: Column, share: Column) -> Column:
        return _build_child_node(concat(lit("."), entry["key"]), entry["value"], share)

    def build_nodes(entries: Column) -> Column:
        return transform(entries, lambda entry: build_node(entry, 1 / size(entries)))

    # A single-element array binds the entries to a lambda variable, so they are evaluated once.
    return transform(array(map_entries(fields)), build_nodes)[0]


def _array_child_nodes(items: Column) -> Column:
    return transform(
        items, lambda item: _build_child_node(lit(ELEMENT), item, lit(0.0))
    )


def _build_child_node(step: Column, value: Column, share: Column) -> Column:
    return struct(step.alias("step"), value.alias("value"), share.alias("share"))
