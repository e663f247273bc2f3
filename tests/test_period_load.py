import shutil
from dataclasses import replace

import pytest
from hypothesis import strategies as st
from tests.support import at, to_multiset, day, create_df, values
from tierload import (
    Quarantine,
    append_rows,
    load_period,
    load_snapshot,
)
from tierload.loads import load_period_widening
from tierload.operators.periods import find_period, period_bounds

TARGET_KINDS = ["table", "folder", "sql"]
SCHEMA_DDL = "id bigint, ts timestamp_ntz"
OLD = at("2024-06-01 03:00")
NEW = at("2024-07-01 03:00")

EXISTING_ROWS = [
    (0, None),
    (0, None),
    (1, at("2023-12-31 23:59:59.999999")),
    (2, at("2024-01-01 00:00:00")),
    (3, at("2024-01-15 09:59:59.999999")),
    (4, at("2024-01-15 10:00:00")),
    (5, at("2024-01-20 00:00:00")),
    (6, at("2024-02-29 12:00:00")),
    (7, at("2024-03-10 02:30:00")),
    (8, at("2024-03-10 02:30:00.000001")),
    (8, at("2024-03-10 02:30:00.000001")),
    (9, at("2024-03-31 18:00:00")),
    (10, at("2024-04-01 00:00:00")),
    (10, at("2024-04-01 00:00:00")),
]
BATCH = [
    (20, at("2024-01-15 10:00")),
    (21, at("2024-03-10 02:30")),
    (21, at("2024-03-10 02:30")),
]
RETAINED_IDS = [0, 0, 1, 2, 3, 6, 8, 9, 10, 10]


def collect_upload_timestamps(target):
    return to_multiset(target.read(), "id", "utc_upload_dttm")


def expected(retained_ids=RETAINED_IDS):
    return to_multiset(
        [*((row_id, OLD) for row_id in retained_ids), (20, NEW), (21, NEW)]
    )


def create_preexisting_table(spark, target, ddl_suffix):
    spark.sql(
        f"CREATE TABLE {target.identifier} ({SCHEMA_DDL}, utc_upload_dttm timestamp, "
        f"partition_month string) USING parquet {ddl_suffix}"
    )
    append_rows(create_df(spark, SCHEMA_DDL, EXISTING_ROWS), target, OLD)


def test_bounds_are_reported_for_each_batch(spark):
    rows = [*((1, *row) for row in BATCH), (1, 0, None), (2, 0, None)]
    assert to_multiset(
        period_bounds(create_df(spark, f"batch int, {SCHEMA_DDL}", rows), "ts", "batch")
    ) == to_multiset(
        [
            (
                1,
                4,
                1,
                BATCH[0][1],
                BATCH[1][1],
                day("2024-01-01"),
                day("2024-03-31"),
                2,
                1,
            ),
            (2, 1, 1, None, None, None, None, 0, 0),
        ]
    )


ROW_STRATEGY = st.tuples(
    st.integers(0, 2), st.sampled_from([ts for _, ts in EXISTING_ROWS if ts])
)
