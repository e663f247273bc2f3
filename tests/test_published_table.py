"""Tests for published tables as seen by readers that access them only by catalog name."""

from dataclasses import replace

import pytest

from tests.support import at, to_multiset, create_df, values
from tierload import (
    Quarantine,
    append_rows,
    load_period,
    load_snapshot,
)
from tierload.config import run_config
from tierload.loads import load_partitions, load_period_widening
from tierload.sources.files import write_files
from tierload.targets import published_table

SCHEMA_DDL = "id bigint, ts timestamp_ntz"
JANUARY, FEBRUARY, MARCH = (at(f"2024-0{month}-10") for month in (1, 2, 3))
EXISTING_ROWS = [(1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None)]


def raise_interrupted(*_, **__):
    raise InterruptedError


def test_run_config_loads_large_csv_to_ods_via_published_table(
    spark, warehouse, tmp_path
):
    schema = "id int, note string"
    rows = [(1, 'two\n"lines"'), (2, ""), (3, None)]
    write_files(
        create_df(spark, schema, rows).coalesce(1), str(tmp_path / "csv"), "csv"
    )
    raw_source = {"kind": "table", "database": warehouse.database, "name": "raw_notes"}
    loads = [
        {"layer": "ods", "source": raw_source},
        {
            "layer": "raw",
            "source": {
                "kind": "large_csv",
                "paths": str(tmp_path / "csv"),
                "schema": schema,
            },
            "target": {"kind": "published_table", "root": str(tmp_path / "lake")},
        },
    ]
    defaults = {"database": warehouse.database, "name": "notes", "strategy": "snapshot"}
    outcomes = run_config(spark, {"defaults": defaults, "loads": loads})
    assert values(outcomes, "outcome") == ["loaded", "loaded"]
    assert to_multiset(
        warehouse.table("ods", "notes").read(), "id", "note"
    ) == to_multiset(rows)
