from decimal import Decimal

from tests.period_model import simulate_period_load, get_year_month
from tests.support import at, to_multiset, day, create_df
from tests.test_period_load import BATCH, SCHEMA_DDL, EXISTING_ROWS
from tierload.audits import inventory, landing, reconciliation, restatements


def test_preview_predicts_action_and_row_count_per_month(spark):
    stored_df = create_df(spark, SCHEMA_DDL, EXISTING_ROWS)
    batch_df = create_df(spark, SCHEMA_DDL, [*BATCH, (22, None)])
    preview = restatements.preview_period_load(stored_df, batch_df, "ts").collect()
    assert {
        get_year_month(row.partition_month): row.month_action for row in preview
    } == {
        None: "untouched",
        (2023, 12): "untouched",
        (2024, 1): "rewritten",
        (2024, 2): "gap",
        (2024, 3): "rewritten",
        (2024, 4): "untouched",
    }
    predicted = [
        (get_year_month(row.partition_month),)
        for row in preview
        for _ in range(row.n_after)
    ]
    assert to_multiset(predicted) == to_multiset(
        (get_year_month(ts),) for _, ts in simulate_period_load(EXISTING_ROWS, BATCH)
    )


def test_batch_with_only_null_timestamps_reports_no_changes(spark):
    stored_df = create_df(spark, SCHEMA_DDL, EXISTING_ROWS)
    batch_df = create_df(spark, SCHEMA_DDL, [(1, None)])
    preview_df = restatements.preview_period_load(stored_df, batch_df, "ts")
    assert preview_df.filter(
        "month_action <> 'untouched' OR n_after <> n_stored"
    ).isEmpty()
    assert restatements.find_changed_keys(
        stored_df, batch_df, "ts", "id", "id"
    ).isEmpty()
    assert restatements.find_stale_duplicates(stored_df, batch_df, "ts", "id").isEmpty()


def test_finds_changed_keys_and_stale_duplicates(spark):
    schema = f"{SCHEMA_DDL}, amount decimal(12,2)"
    in_period = at("2024-02-10")
    out_of_period = at("2024-01-10")
    amount = Decimal(1)
    unchanged = (1, in_period, None)
    dropped = (2, in_period, amount)
    repriced = (3, in_period, amount)
    redated = [
        (4, out_of_period, amount),
        (4, out_of_period, amount),
        (4, None, amount),
    ]
    stored_df = create_df(
        spark, schema, [unchanged, unchanged, dropped, repriced, *redated]
    )
    batch_df = create_df(
        spark, schema, [unchanged, (3, in_period, None), (4, in_period, amount)]
    )
    assert to_multiset(
        restatements.find_changed_keys(stored_df, batch_df, "ts", "id", "amount")
    ) == to_multiset(
        [
            (2, "dropped", 1, 0, 1, None),
            (3, "changed", 1, 1, 1, None),
            (4, "added", 0, 1, None, 1),
        ]
    )
    assert to_multiset(
        restatements.find_stale_duplicates(stored_df, batch_df, "ts", "id")
    ) == to_multiset([(4, out_of_period, 2, in_period), (4, None, 1, in_period)])


def test_reconciliation_compares_layers_as_sets(spark):
    schema = "note string, ts timestamp_ntz"
    jan_1 = at("2024-01-01")
    jan_2 = at("2024-01-02")
    landed_df = create_df(spark, schema, [(None, jan_1), (None, jan_1), ("", jan_2)])
    stored_df = create_df(
        spark, f"{schema}, stamp int", [(None, jan_1, 1), (None, jan_2, 2)]
    )
    assert to_multiset(
        reconciliation.reconcile_by_day(landed_df, stored_df, "ts")
    ) == to_multiset([(jan_1.date(), 1, 0, 0, False), (jan_2.date(), 0, 1, 1, True)])


def test_landing_audit_flags_missing_days_and_invalid_object_keys(spark):
    valid_keys = ["raw/a/b_c_2024-02-28.json"] * 2 + ["ods/a/b_2024-03-01.json"]
    invalid_keys = [
        "raw/a/b_2023-02-29.json",
        "raw/A/b_2024-03-05.json",
        valid_keys[0] + "\n",
        "",
        "x/a/b",
    ]
    keys_df = landing.profile_object_keys(
        create_df(spark, "object_key string", zip(valid_keys + invalid_keys))
    )
    assert to_multiset(keys_df.filter("is_stray"), "object_key") == to_multiset(
        zip(invalid_keys)
    )
    days = [day("2024-02-28"), day("2024-02-29"), day("2024-03-01")]
    expected = {("raw", "a", "b_c"): [2, 0, 0], ("ods", "a", "b"): [0, 0, 1]}
    assert to_multiset(landing.build_landing_calendar(keys_df)) == to_multiset(
        (*feed, date, n, n == 0)
        for feed, counts in expected.items()
        for date, n in zip(days, counts)
    )
    assert landing.build_landing_calendar(keys_df.filter("is_stray")).isEmpty()


def test_month_profile_includes_last_day_of_31_day_month(spark):
    min_ts = at("2024-01-01")
    max_ts = at("2024-01-31 23:59:59.999999")
    load_time = at("2024-06-01")
    rows = [
        (1, min_ts, load_time),
        (1, min_ts, load_time),
        (1, max_ts, min_ts),
        (2, None, load_time),
    ]
    stored_df = create_df(spark, f"{SCHEMA_DDL}, utc_upload_dttm timestamp_ntz", rows)
    assert to_multiset(inventory.profile_months(stored_df, "ts", "id")) == to_multiset(
        [
            (min_ts.date(), 3, 1, 1, min_ts, max_ts, 29, 2, load_time),
            (None, 1, 0, 1, None, None, None, 1, load_time),
        ]
    )
