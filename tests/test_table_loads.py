from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import at, day, values
from tierload import (
    Layer,
    Table,
    append_rows,
    ensure_table,
    load_partitions,
    load_period,
    load_snapshot,
    upsert_by_key,
)
from tierload.loads import (
    archive_months,
    compact_partitions,
    copy_to_archive,
    erase_by_key,
    extract_increment,
    mirror_changed_months,
    reload_late_months,
)

TARGET_KINDS = ["table", "folder", "published", "sql"]
SCHEMA_DDL = "id bigint, ts timestamp_ntz"
JANUARY = at("2024-01-10")
FEBRUARY = at("2024-02-10")
MARCH = at("2024-03-10")
EXISTING_ROWS = [(1, JANUARY), (1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None)]


def test_table_name_includes_layer_and_invalid_names_are_rejected():
    table = Table("ods", "billing", "payments")
    assert (str(table), table.relative_path) == (
        "billing.ods_payments",
        "ods/billing/payments",
    )
    for layer, name in (
        ("gold", "payments"),
        (Layer.RAW, "../payments"),
        (Layer.RAW, "a; DROP"),
    ):
        with pytest.raises(ValueError):
            Table(layer, "billing", name)
