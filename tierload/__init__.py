"""Extract and load data into a layered warehouse (raw, ods, mart) with Spark.

`sources` read data, `operators` transform it, `targets` store it, and `loads` define how a batch
is applied to a target. `streaming` runs the same loads on streams, and `audits` validate results.
"""

from tierload.errors import (
    InvalidPeriodColumn,
    LoadRefused,
    SchemaMismatch,
    UndatedRows,
)
from tierload.loads import (
    Dimension,
    Quarantine,
    append_rows,
    ensure_table,
    load_partitions,
    load_period,
    load_snapshot,
    scd_type1,
    scd_type2,
    upsert_by_key,
)
from tierload.naming import Layer, Table
from tierload.operators.time_range import filter_time_range
from tierload.operators.unions import union_by_name, union_distinct, union_many
from tierload.session import build_session
from tierload.sources import (
    Bucket,
    Collection,
    SqlDatabase,
    scan_collection,
    scan_files,
    scan_jdbc,
    scan_json,
    scan_table,
)
from tierload.targets import (
    CatalogTable,
    Folder,
    LandingZone,
    PatchedTable,
    PublishedFolder,
    PublishedTable,
    Warehouse,
)

__all__ = [
    "Bucket",
    "CatalogTable",
    "Collection",
    "Dimension",
    "Folder",
    "InvalidPeriodColumn",
    "LandingZone",
    "Layer",
    "LoadRefused",
    "PatchedTable",
    "PublishedFolder",
    "PublishedTable",
    "Quarantine",
    "SchemaMismatch",
    "SqlDatabase",
    "Table",
    "UndatedRows",
    "Warehouse",
    "append_rows",
    "build_session",
    "ensure_table",
    "filter_time_range",
    "load_partitions",
    "load_period",
    "load_snapshot",
    "scan_collection",
    "scan_files",
    "scan_jdbc",
    "scan_json",
    "scan_table",
    "scd_type1",
    "scd_type2",
    "union_by_name",
    "union_distinct",
    "union_many",
    "upsert_by_key",
]
