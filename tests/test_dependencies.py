"""Tests for dependencies between loads."""

import threading

import pytest

from tests.support import values
from tierload import Table
from tierload.config import build_loads
from tierload.loads import Strategy, TableLoad, run_loads
from tierload.loads.dependencies import find_upstream_loads


def outcomes(report_df):
    return [row.outcome for row in report_df.collect()]


def make_copy_load(source, target, strategy=Strategy.APPEND):
    return TableLoad(source.read, target, strategy, reads=[source.place])


def test_resolves_config_dependencies_across_source_and_target_kinds(spark, warehouse):
    table_config = {"layer": "raw", "database": warehouse.database}
    sql_source = {
        "kind": "sql",
        "connection": "db",
        "table": f"{warehouse.database}.RAW_B",
    }
    published_config = {"kind": "published", "root": "/lake"}
    loads = [
        {
            "name": "a",
            "source": {"kind": "query", "sql": "", "inputs": {"rows": sql_source}},
        },
        {
            "name": "b",
            "source": {**published_config, "table": {**table_config, "name": "c"}},
            "target": {"kind": "sql", "connection": "db"},
        },
        {
            "name": "c",
            "source": {"kind": "files", "paths": "/in"},
            "target": published_config,
        },
    ]
    defaults = {**table_config, "strategy": "snapshot"}
    config = {
        "defaults": defaults,
        "sql": {"db": {"url": "jdbc:derby:unused"}},
        "loads": loads,
    }
    assert find_upstream_loads(build_loads(spark, config)) == {0: {1}, 1: {2}, 2: set()}
