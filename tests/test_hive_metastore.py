"""Embedded Hive metastore tests. They run in a separate process because a JVM has one catalog."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    at,
    to_multiset,
    create_df,
    local_session,
    count_scanned_partitions,
    values,
)
from tierload import (
    PublishedTable,
    Table,
    Warehouse,
    load_period,
    load_snapshot,
    scan_table,
)
from tierload.loads import load_period_widening

SCHEMA_DDL = "id int, ts timestamp_ntz"
HIVE_SCHEMA_DDL = "id int, ts timestamp, utc_upload_dttm timestamp"


@pytest.fixture(scope="module")
def with_hive(tmp_path_factory):
    worker_init = local_session, (tmp_path_factory.mktemp("hive"), True)
    with ProcessPoolExecutor(1, get_context("spawn"), *worker_init) as pool:
        yield lambda check, *args: pool.submit(check, *args).result()


def load_a_period_in_place(file_format):
    spark = SparkSession.active()
    table = Warehouse(spark, "theirs").table(
        "ods", file_format, "ts", month_zone="+08:00"
    )
    spark.sql(
        f"CREATE TABLE {table.identifier} ({HIVE_SCHEMA_DDL}) "
        f"PARTITIONED BY (partition_month string) STORED AS {file_format}"
    )
    for month in 1, 2, 3:
        spark.sql(
            f"INSERT INTO {table.identifier} PARTITION (partition_month = '2024-0{month}-01') "
            f"VALUES ({month}, TIMESTAMP '2024-0{month}-02 00:00:00Z', NULL)"
        )
    batch_df = create_df(
        spark, SCHEMA_DDL, [(5, at("2024-02-20")), (6, at("2024-03-31 18:00"))]
    )
    load_period(batch_df, table, clear_gap_months=True)
    expected = [
        (1, "2024-01-01"),
        (2, "2024-02-01"),
        (5, "2024-02-01"),
        (6, "2024-04-01"),
    ]
    assert to_multiset(table.read(), "id", "partition_month") == to_multiset(expected)
    assert (
        count_scanned_partitions(table.extract("2024-02-02", "2024-02-21", "ts")) == 1
    )


def refresh_without_partitions():
    spark = SparkSession.active()
    hive_table, native_table = (
        Warehouse(spark, "plain").table("raw", name) for name in ("theirs", "ours")
    )
    spark.sql(
        f"CREATE TABLE {hive_table.identifier} ({HIVE_SCHEMA_DDL}) STORED AS parquet"
    )
    for key in 1, 2, 3:
        for table in hive_table, native_table:
            load_snapshot(
                create_df(spark, SCHEMA_DDL, [(key, at("2024-01-01"))]), table
            )
            assert values(table.read(), "id") == [key]


def publish(root):
    spark = SparkSession.active()
    table = PublishedTable(spark, Table("ods", "lake", "payments", "ts"), root)
    january = at("2024-01-10")
    march = at("2024-03-10")
    load_snapshot(
        create_df(spark, SCHEMA_DDL, [(1, january), (2, march), (3, None)]), table
    )
    load_period_widening(
        create_df(spark, f"{SCHEMA_DDL}, fee int", [(4, march, 7)]), table
    )
    assert table.clear_unused() == []
    expected = [(1, january, None), (4, march, 7), (3, None, None)]
    assert to_multiset(
        spark.table("lake.ods_payments"), "id", "ts", "fee"
    ) == to_multiset(expected)
    extract_df = scan_table(
        spark, "lake", "ods_payments", "2024-03-01", time_column="ts"
    )
    assert values(extract_df, "id") == [4] and count_scanned_partitions(extract_df) == 1


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_period_load_supports_hive_format_tables(with_hive, file_format):
    with_hive(load_a_period_in_place, file_format)


def test_snapshot_load_overwrites_unpartitioned_hive_and_native_tables(with_hive):
    with_hive(refresh_without_partitions)


def test_published_table_supports_republishing_schema_evolution_and_cleanup(
    with_hive, tmp_path
):
    with_hive(publish, str(tmp_path))
