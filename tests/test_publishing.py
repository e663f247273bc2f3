"""Tests for loads that commit by switching a published folder's version or a table's location."""

from pathlib import Path

import pytest

from tests.support import at, values
from tierload import (
    PublishedFolder,
    Warehouse,
    append_rows,
    load_period,
    load_snapshot,
)

SCHEMA_DDL = "id bigint, ts timestamp_ntz"
JANUARY, FEBRUARY, MARCH = (at(f"2024-0{month}-10") for month in (1, 2, 3))
EXISTING_ROWS = [(1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None)]


def raise_interrupted(*_, **__):
    raise InterruptedError


def another(target):
    return PublishedFolder(target.spark, target.table, target.root)


def test_table_retains_at_most_two_versions_and_can_be_recreated(spark, tmp_path):
    warehouse = Warehouse(spark, "spaced_out", str(tmp_path / "a b"))
    table = warehouse.table("raw", "t")
    appended_table = warehouse.table("raw", "u")
    append_rows(spark.range(1), appended_table)
    for row_count in 1, 2, 3, 4:
        for target in table, appended_table:
            load_snapshot(spark.range(row_count), target)
            assert spark.newSession().table(target.identifier).count() == row_count
    assert len({file.parent for file in (tmp_path / "a b").rglob("*.parquet")}) == 4
    spark.sql(f"DROP TABLE {table.identifier}")
    append_rows(spark.range(1), table)
    assert table.read().count() == 1
