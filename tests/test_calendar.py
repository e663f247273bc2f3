from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.support import at, to_multiset, day, create_df
from tierload.functions import dates
from tierload.functions.times import to_naive_utc, micros_between, parse_time
from tierload.operators.audit_columns import add_partition_month, stamp_load_time
from tierload.operators.time_range import month_ranges


def test_month_boundaries_and_previous_day(spark, any_zone):
    expected = [
        (at("2024-02-10"), day("2024-02-01"), day("2024-02-29"), day("2024-02-09")),
        (at("2023-02-28"), day("2023-02-01"), day("2023-02-28"), day("2023-02-27")),
        (
            at("2023-12-31 23:59:59.999999"),
            day("2023-12-01"),
            day("2023-12-31"),
            day("2023-12-30"),
        ),
        (at("2024-01-01"), day("2024-01-01"), day("2024-01-31"), day("2023-12-31")),
        (None, None, None, None),
    ]
    df = create_df(spark, "t timestamp_ntz", [row[:1] for row in expected])
    result_df = df.select(
        "t", dates.month_start("t"), dates.month_end("t"), dates.previous_day("t")
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_run_date_defaults_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    assert before <= dates.today() <= datetime.now(timezone.utc).date()
    assert dates.today(at("2024-03-01 23:00")) == day("2024-03-01")
    assert dates.yesterday(day("2024-03-01")) == day("2024-02-29")


def test_month_arithmetic_handles_year_boundaries():
    assert dates.shift_month(day("2024-01-31"), -13) == day("2022-12-01")
    assert dates.month_range(day("2023-12-31"), day("2024-01-01")) == [
        day("2023-12-01"),
        day("2024-01-01"),
    ]
    months = [
        day("2024-01-01"),
        None,
        day("2023-12-01"),
        day("2024-03-01"),
        day("9999-12-01"),
    ]
    assert month_ranges(months) == [
        (day("2023-12-01"), day("2024-01-31")),
        (day("2024-03-01"), day("2024-03-31")),
        (day("9999-12-01"), date.max),
    ]


def test_time_bounds_are_normalized_to_utc():
    assert to_naive_utc("2024-01-20T09:00:00+09:00") == at("2024-01-20")
    assert to_naive_utc("2024-01-20", end_of_day=True) == at(
        "2024-01-20 23:59:59.999999"
    )
    assert to_naive_utc(at("2024-01-20"), end_of_day=True) == at("2024-01-20")
    with pytest.raises(TypeError):
        to_naive_utc(20240120)
    with pytest.raises(ValueError):
        to_naive_utc("last week")


def test_parses_timestamp_strings_to_utc(spark, any_zone):
    expected = [
        ("2024-03-10 02:30:00", at("2024-03-10 02:30")),
        ("2024-03-10T02:30:00.5Z", at("2024-03-10 02:30:00.5")),
        ("2024-01-01T05:29:59.999999+05:30", at("2023-12-31 23:59:59.999999")),
        ("2024-01-01T00:00:00-00:45", at("2024-01-01 00:45")),
        ("2024-01-02T00:00:00+23:59", at("2024-01-01 00:01")),
        ("2024-01-02T00:00:00+01:60", None),
        ("2024-01-01T23:59:60Z", None),
        ("2024-02-30T10:00:00Z", None),
        ("2024-01-01T24:00:00", None),
        ("2024-01-01T10:00:00.1234567", None),
        ("2024-01-01T10:00", None),
        ("2024-01-01", None),
        ("2024-01-01T10:00:00\n", None),
        ("2024-01-01T10:00:00+0100", None),
    ]
    df = create_df(spark, "text string", [row[:1] for row in expected])
    assert to_multiset(df.select("text", parse_time(col("text")))) == to_multiset(
        expected
    )


def test_micros_between_ignores_daylight_saving(spark, any_zone):
    start = at("2024-03-09 12:00")
    df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(start, start + timedelta(1, 0, 1))]
    )
    assert df.select(micros_between(col("b"), col("a"))).first()[0] == -86_400_000_001


def test_partition_month_of_zoned_timestamp_uses_utc(spark, any_zone):
    rows = [(at("2024-01-31 23:59:59.999999Z"),), (at("2024-02-01 00:00Z"),)]
    df = add_partition_month(create_df(spark, "t timestamp", rows), "t")
    assert to_multiset(df, "partition_month") == to_multiset(
        [(day("2024-01-01"),), (day("2024-02-01"),)]
    )


def test_load_timestamp_is_fixed_at_call_time_and_overwrites_existing_value(
    spark, any_zone
):
    df = create_df(
        spark, "utc_upload_dttm timestamp_ntz, id int", [(at("2020-01-01"), 1)]
    )
    assert to_multiset(stamp_load_time(df, "2024-03-10 02:30")) == to_multiset(
        [(at("2024-03-10 02:30"), 1)]
    )
    before = dates.utc_now()
    result_df = stamp_load_time(df)
    after = dates.utc_now()
    assert before <= result_df.first().utc_upload_dttm <= after
