import pytest
from pyspark.errors import PySparkException

from tests.support import at, day, create_df, values
from tierload import append_rows, filter_time_range

TIMES = [
    "2024-01-09 23:59:59.999999",
    "2024-01-10 00:00:00",
    "2024-01-20 00:00:00",
    "2024-01-20 00:00:00.000001",
    "2024-01-20 23:59:59.999999",
    "2024-01-21 00:00:00",
]
PARSERS_BY_TYPE = {
    "timestamp_ntz": at,
    "timestamp": lambda text: at(text + "Z"),
    "string": str,
}


@pytest.mark.parametrize("data_type", PARSERS_BY_TYPE)
def test_bounds_are_inclusive_and_optional(spark, any_zone, data_type):
    timestamps = [*map(PARSERS_BY_TYPE[data_type], TIMES), None]
    df = create_df(
        spark, f"id int, utc_created_dttm {data_type}", enumerate(timestamps)
    )

    def get_ids_in_range(start, end):
        return values(filter_time_range(df, start, end), "id")

    assert get_ids_in_range(None, None) == [0, 1, 2, 3, 4, 5, 6]
    assert get_ids_in_range(at("2024-01-10"), None) == [1, 2, 3, 4, 5]
    assert get_ids_in_range(None, at("2024-01-20")) == [0, 1, 2]
    assert get_ids_in_range(day("2024-01-10"), "2024-01-20") == [1, 2, 3, 4]
    assert get_ids_in_range("2024-01-20T09:00:00+09:00", at("2024-01-20")) == [2]
    assert get_ids_in_range(at("2024-01-20"), at("2024-01-10")) == []


def test_date_values_are_compared_as_midnight(spark):
    df = create_df(
        spark, "id int, d date", [(1, day("2024-01-10")), (2, day("2024-01-11"))]
    )
    assert values(
        filter_time_range(df, "2024-01-10 00:00:01", time_column="d"), "id"
    ) == [2]
    assert values(
        filter_time_range(df, end="2024-01-10 12:00", time_column="d"), "id"
    ) == [1]


def test_string_column_accepts_spark_timestamp_formats(spark, any_zone):
    noon_strings = [
        "2024-01-10 12:00",
        "2024-01-10T12:00:00.000000999",
        "2024-01-10T12:00:00Z",
        "2024-01-10T13:00:00+0100",
        "2024-01-10 07:00:00.0 -05:00",
        "2024-01-10 21:00:00 Asia/Tokyo",
    ]
    df = create_df(
        spark, "utc_created_dttm string", zip([*noon_strings, "2024-01-10", None])
    )
    filtered_df = filter_time_range(df, "2024-01-10 12:00", "2024-01-10 12:00")
    assert values(filtered_df, "utc_created_dttm") == sorted(noon_strings)


def test_unparseable_timestamp_fails_unless_skip_unreadable_is_set(spark):
    df = create_df(
        spark, "id int, utc_created_dttm string", [(1, "2024-01-10"), (2, "junk")]
    )
    assert values(filter_time_range(df, "2024-01-01", skip_unreadable=True), "id") == [
        1
    ]
    with pytest.raises(PySparkException, match="not a date or time: junk"):
        filter_time_range(df, "2024-01-01").collect()


def test_unsupported_bound_and_column_types_are_rejected(spark):
    df = create_df(spark, "id int, utc_created_dttm timestamp_ntz", [])
    with pytest.raises(TypeError):
        filter_time_range(df, 1704067200)
    with pytest.raises(TypeError):
        filter_time_range(df, "2024-01-01", time_column="id")
