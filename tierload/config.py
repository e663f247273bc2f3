"""Build table loads from a TOML config file. The files in `examples` show every setting."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Mapping
from copy import deepcopy
from dataclasses import fields
from functools import partial
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tierload.functions.columns import to_name_list
from tierload.functions.times import TimeLike
from tierload.loads import Quarantine, RunLog, Strategy, TableLoad, run_loads
from tierload.naming import Table, catalog_location
from tierload.sources import (
    Bucket,
    Collection,
    LargeCsv,
    LineSource,
    SqlDatabase,
    scan_collection,
    scan_files,
    scan_jdbc,
    scan_table,
)
from tierload.targets import (
    DatedKey,
    Folder,
    JdbcTable,
    LandingZone,
    PublishedFolder,
    PublishedTable,
    Target,
    Warehouse,
)

Settings = Mapping[str, Any]

DEFAULT_PARALLELISM = 4


def read_config(path: str, variables: Mapping[str, str] = os.environ) -> Settings:
    """Read a TOML config, expanding `${NAME}` from the environment. Use this syntax for secrets."""
    with open(path, "rb") as file:
        return _substitute_variables(tomllib.load(file), variables)


def run_config(
    spark: SparkSession,
    config: Settings,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    run_time: TimeLike | None = None,
    parallel: int | None = None,
    resume: TimeLike | None = None,
) -> DataFrame:
    """Run the configured loads in dependency order and report the outcome of each.

    If `run_log` is configured, pass the run time of an earlier run as `resume` to complete it.
    """
    loads = build_loads(spark, config, start, end)
    run_log = RunLog(spark, config["run_log"]) if "run_log" in config else None
    parallel = parallel or config.get("parallel", DEFAULT_PARALLELISM)
    return run_loads(spark, loads, run_time, parallel, log=run_log, resume=resume)


def connect_buckets(spark: SparkSession, config: Settings) -> None:
    for name, settings in config.get("buckets", {}).items():
        Bucket(name, **settings).connect(spark)


def build_loads(
    spark: SparkSession,
    config: Settings,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> list[TableLoad]:
    """Build the configured loads, applying `start` and `end` to each source with a `time_column`.

    These bounds override the ones configured on the source.
    """
    connect_buckets(spark, config)
    databases = {
        name: SqlDatabase(**settings)
        for name, settings in config.get("sql", {}).items()
    }
    bounds = {
        name: bound
        for name, bound in (("start", start), ("end", end))
        if bound is not None
    }
    loads = []
    for entry in config["loads"]:
        entry = {**config.get("defaults", {}), **entry}
        source_config, target_config = deepcopy(entry.pop("source")), dict(
            entry.pop("target", {})
        )
        strategy = Strategy(entry.pop("strategy"))
        options = entry.pop("options", {})
        quarantine_config = entry.pop("quarantine", None)
        depends_on = to_name_list(entry.pop("after", ()))
        label = entry.pop("label", "")
        for leaf in _collect_leaf_sources(source_config):
            if "time_column" in leaf:
                if strategy == Strategy.SNAPSHOT and start is not None:
                    raise ValueError(
                        f"a start bound would cut the full refresh of {entry['name']}"
                    )
                leaf.update(bounds)
        table = Table(**entry)
        target = _target(spark, table, databases, **target_config)
        quarantine = (
            None
            if quarantine_config is None
            else _build_quarantine(spark, table, quarantine_config)
        )
        source = _build_source(spark, databases, **source_config)
        inputs = [
            loc
            for leaf in _collect_leaf_sources(source_config)
            for loc in _places(leaf, databases)
        ]
        loads.append(
            TableLoad(
                source, target, strategy, options, quarantine, inputs, depends_on, label
            )
        )
    return loads


def _collect_leaf_sources(source: dict) -> list[dict]:
    """Recursively expand a query into its leaf sources. Any other source is itself a leaf."""
    if source["kind"] != "query":
        return [source]
    return [
        leaf
        for child in source["inputs"].values()
        for leaf in _collect_leaf_sources(child)
    ]


def _places(source: Settings, databases: Mapping[str, SqlDatabase]) -> list[str]:
    match source["kind"]:
        case "table":
            return [catalog_location(source["database"], source["name"])]
        case "sql":
            return [databases[source["connection"]].place(source["table"])]
        case "collection":
            return [source["uri"]]
        case "published":
            return [f"{source['root']}/{Table(**source['table']).relative_path}"]
    return to_name_list(source["paths"])


def _build_quarantine(
    spark: SparkSession, table: Table, target_config: Settings
) -> Quarantine:
    if target_config.get("kind", "table") not in (
        "table",
        "folder",
        "published",
        "published_table",
    ):
        raise ValueError(f"the quarantine of {table} must be a table or a folder")
    return Quarantine.beside(_target(spark, table, {}, **target_config))


def _build_source(
    spark: SparkSession,
    databases: Mapping[str, SqlDatabase],
    kind: str,
    **settings: Any,
) -> Callable[[], DataFrame] | LineSource | LargeCsv:
    if kind == "large_csv":
        return LargeCsv(spark, **settings)
    if kind == "lines":
        schema = StructType.fromDDL(settings.pop("schema"))
        if not settings.pop("null_elements", True):
            schema = _with_non_nullable_elements(schema)
        return LineSource(spark, schema=schema, **settings)
    if kind == "query":
        inputs = {
            name: _build_source(spark, databases, **child)
            for name, child in settings["inputs"].items()
        }
        if any(isinstance(source, LineSource | LargeCsv) for source in inputs.values()):
            raise ValueError(
                "load lines into a table of their own before a query reads them"
            )
        return lambda: spark.sql(
            settings["sql"], **{name: scan() for name, scan in inputs.items()}
        )
    if kind == "published":
        folder = PublishedFolder(
            spark, Table(**settings.pop("table")), settings.pop("root")
        )
        return partial(folder.extract, **settings)
    if kind == "files":
        return partial(scan_files, spark, **settings)
    if kind == "table":
        return partial(scan_table, spark, **settings)
    if kind == "sql":
        return partial(
            scan_jdbc, spark, databases[settings.pop("connection")], **settings
        )
    if kind == "collection":
        collection_keys = [
            field.name for field in fields(Collection) if field.name in settings
        ]
        collection_config = {name: settings.pop(name) for name in collection_keys}
        return partial(
            scan_collection, spark, Collection(**collection_config), **settings
        )
    raise ValueError(f"unknown kind of source: {kind!r}")


def _target(
    spark: SparkSession,
    table: Table,
    databases: Mapping[str, SqlDatabase],
    kind: str = "table",
    **settings: Any,
) -> Target | DatedKey:
    if kind == "landing":
        return DatedKey(LandingZone(spark, settings.pop("root")), table, **settings)
    if kind == "table":
        return Warehouse(spark, table.database, **settings).table(
            table.layer,
            table.name,
            table.period_column,
            table.partition_by,
            table.month_zone,
        )
    if kind == "folder":
        return Folder(spark, table, **settings)
    if kind == "published":
        return PublishedFolder(spark, table, **settings)
    if kind == "published_table":
        return PublishedTable(spark, table, **settings)
    if kind == "sql":
        return JdbcTable(
            spark, table, databases[settings.pop("connection")], **settings
        )
    raise ValueError(f"unknown kind of target: {kind!r}")


def _with_non_nullable_elements(kind: DataType) -> DataType:
    """Recursively mark array elements and map values as non-nullable, which DDL cannot express."""
    if isinstance(kind, ArrayType):
        return ArrayType(_with_non_nullable_elements(kind.elementType), False)
    if isinstance(kind, MapType):
        return MapType(kind.keyType, _with_non_nullable_elements(kind.valueType), False)
    if isinstance(kind, StructType):
        field_specs = (
            (f.name, _with_non_nullable_elements(f.dataType), f.nullable) for f in kind
        )
        return StructType([StructField(*spec) for spec in field_specs])
    return kind


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    return Template(value).substitute(variables) if isinstance(value, str) else value
