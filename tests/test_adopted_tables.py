"""Tests for externally created tables with their own partition time zone and value format."""

import pytest

from tests.support import (
    at,
    to_multiset,
    list_data_files,
    create_df,
    count_scanned_partitions,
    values,
)
from tierload import (
    InvalidPeriodColumn,
    LoadRefused,
    append_rows,
    load_period,
    scan_table,
    upsert_by_key,
)
from tierload.loads import reload_late_months

SCHEMA_DDL = "id int, ts timestamp_ntz"

# Timestamps are in UTC; partition months are derived at +08:00.
EXISTING_ROWS = [
    (1, "2024-01-31 15:59:59", "2024-01"),
    (2, "2024-01-31 16:00:00", "2024-02"),
    (3, "2024-01-31 20:00:00", "2024-02"),
    (4, "2024-02-29 17:00:00", "2024-03"),
]


def create_preexisting_table(warehouse, partition_suffixes, month_zone="+08:00"):
    table = warehouse.table("ods", "theirs", "ts", month_zone=month_zone)
    warehouse.spark.sql(
        f"CREATE TABLE {table.identifier} (id int, ts timestamp, utc_upload_dttm timestamp) "
        "USING parquet PARTITIONED BY (partition_month string)"
    )
    rows = (
        f"({key}, TIMESTAMP '{ts}Z', NULL, '{month}{suffix}')"
        for (key, ts, month), suffix in zip(EXISTING_ROWS, partition_suffixes)
    )
    warehouse.spark.sql(f"INSERT INTO {table.identifier} VALUES {', '.join(rows)}")
    return table


def test_load_preserves_partition_zone_and_format_in_any_session_zone(
    spark, warehouse, any_zone
):
    table = create_preexisting_table(warehouse, ["-01 00:00:00"] * 4)
    schema = table.schema()
    untouched_files = list_data_files(table.read()) - list_data_files(
        table.read(), "2024-02"
    )
    batch = [(5, at("2024-01-31 18:00")), (6, at("2024-03-31 18:00"))]
    load_period(create_df(spark, SCHEMA_DDL, batch), table)
    expected_months = {1: 1, 2: 2, 5: 2, 4: 3, 6: 4}
    assert to_multiset(table.read(), "id", "partition_month") == to_multiset(
        (key, f"2024-0{month}-01 00:00:00") for key, month in expected_months.items()
    )
    assert table.schema() == schema and untouched_files < list_data_files(table.read())

    bounds = "2024-01-31 16:00", "2024-01-31"
    options = {"time_column": "ts", "month_zone": "+08:00"}
    scanned_df = scan_table(spark, warehouse.database, "ods_theirs", *bounds, **options)
    for extract_df in scanned_df, table.extract(*bounds, "ts"):
        assert (
            values(extract_df, "id") == [2, 5]
            and count_scanned_partitions(extract_df) == 1
        )


def test_upsert_and_month_reload_use_partition_time_zone(spark, warehouse):
    table = create_preexisting_table(warehouse, [""] * 4, "Asia/Shanghai")
    upsert_by_key(
        create_df(spark, SCHEMA_DDL, [(4, at("2024-03-31 17:00"))]), table, "id"
    )
    source_df = create_df(
        spark, SCHEMA_DDL, [(7, at("2024-01-31 17:00")), (8, at("2024-02-05"))]
    )
    reload_late_months(source_df, table, "2024-02-01", arrival_column="ts")
    assert to_multiset(table.read(), "id", "partition_month") == to_multiset(
        [(1, "2024-01"), (2, "2024-02"), (7, "2024-02"), (8, "2024-02"), (4, "2024-04")]
    )


def test_rejects_mixed_partition_formats_and_time_zone_mismatch(spark, warehouse):
    batch_df = create_df(spark, SCHEMA_DDL, [(5, at("2024-01-01"))])
    with pytest.raises(LoadRefused, match="spelled"):
        load_period(
            batch_df, create_preexisting_table(warehouse, ["-01", "-01 00:00:00"])
        )
    append_rows(batch_df, warehouse.table("ods", "ours", "ts", month_zone="-05:00"))
    with pytest.raises(InvalidPeriodColumn, match="-05:00"):
        load_period(batch_df, warehouse.table("ods", "ours", "ts"))
