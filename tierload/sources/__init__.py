"""Read files, catalog tables, document collections and SQL databases into DataFrames.

Every `scan_*` function takes optional, inclusive `start` and `end` bounds on a time column,
by default `utc_created_dttm`, and applies them as filters that can be pushed down to the source.
"""

from tierload.sources.catalog import scan_table
from tierload.sources.collection import Collection, scan_collection
from tierload.sources.evolving import leaf_values
from tierload.sources.files import scan_files, scan_json, write_files
from tierload.sources.inference import (
    infer_json_schema,
    objects_to_infer,
    read_inferred,
)
from tierload.sources.jdbc import SqlDatabase, scan_jdbc
from tierload.sources.large_csv import LargeCsv, locate_csv_records, scan_large_csv
from tierload.sources.lines import (
    LineSource,
    ParsedLines,
    parse_csv_lines,
    parse_json_lines,
    scan_lines,
)
from tierload.sources.object_store import Bucket
from tierload.sources.positions import locate_lines

__all__ = [
    "Bucket",
    "Collection",
    "LargeCsv",
    "LineSource",
    "ParsedLines",
    "SqlDatabase",
    "infer_json_schema",
    "leaf_values",
    "locate_csv_records",
    "locate_lines",
    "objects_to_infer",
    "parse_csv_lines",
    "parse_json_lines",
    "read_inferred",
    "scan_collection",
    "scan_files",
    "scan_jdbc",
    "scan_json",
    "scan_large_csv",
    "scan_lines",
    "scan_table",
    "write_files",
]
