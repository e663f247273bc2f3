from decimal import Decimal

import pytest
from pyspark.sql.functions import count, parse_json
from pyspark.sql.types import StructType

from tests.support import at, to_multiset, create_df, values
from tierload import SchemaMismatch, union_by_name, union_distinct, union_many
from tierload.operators.distinct import count_duplicates, distinct_rows
from tierload.operators.latest import latest_per_key
from tierload.operators.schemas import conform_to_schema


def test_union_many_matches_by_position_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2)])
    other_dfs = [
        create_df(spark, "b int, a int", rows) for rows in ([(1, 2)], [], [(3, None)])
    ]
    result_df = union_many([first_df, *other_dfs])
    assert result_df.columns == ["a", "b"]
    assert to_multiset(result_df) == to_multiset([(1, 2), (1, 2), (3, None)])
    assert union_many([first_df]) is first_df


def test_union_many_rejects_empty_list_and_mismatched_column_counts(spark):
    with pytest.raises(ValueError):
        union_many([])
    with pytest.raises(SchemaMismatch):
        union_many(
            [create_df(spark, "a int", []), create_df(spark, "a int, b int", [])]
        )


def test_union_by_name_fills_missing_columns(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert to_multiset(union_by_name(dfs), "a", "b", "c") == to_multiset(
        [(1, 2, None), (4, None, 3)]
    )


def test_union_distinct_compares_strings_exactly(spark):
    rows = [(None,), ("",), ("a",), ("A",), ("a ",), ("\u00e9",), ("e\u0301",)]
    df = create_df(spark, "t string", rows)
    assert to_multiset(union_distinct([df, df])) == to_multiset(rows)


def test_deduplication_ignores_map_entry_order_at_any_depth(spark):
    ab = [("a", 1), ("b", 2)]
    ba = [("b", 2), ("a", 1)]
    other = [("a", 2), ("b", 1)]
    df = create_df(
        spark,
        "`the.id` int, m map<string,int>, s struct<l:array<map<string,int>>>",
        [
            (1, ab, {"l": [ab]}),
            (1, ba, {"l": [ba]}),
            (1, ab, {"l": [other]}),
            (1, [], {"l": None}),
            (1, None, {"l": None}),
            (1, None, None),
        ],
    )
    assert distinct_rows(df).schema.simpleString() == df.schema.simpleString()
    assert distinct_rows(df).count() == 5
    assert values(count_duplicates(df), "n_copies") == [1, 1, 1, 1, 2]


def test_variants_can_be_deduplicated(spark):
    df = create_df(
        spark, "t string", [('{"a":1,"b":2}',), ('{"b":2, "a":1}',), ('{"a":"1"}',)]
    )
    assert distinct_rows(df.select(parse_json("t").alias("v"))).count() == 2


def test_latest_per_key_returns_whole_row_and_breaks_ties(spark):
    df = create_df(
        spark,
        "note string, id int, version int",
        [
            ("old", 1, 1),
            (None, 1, 2),
            ("z", 1, None),
            ("\uff5e", 2, 1),
            ("\U0001f9fe", 2, 1),
            ("n", None, 0),
        ],
    )
    latest_df = latest_per_key(
        df.repartition(3), "id", "version", count("*").alias("n")
    )
    assert to_multiset(latest_df) == to_multiset(
        [(None, 1, 2, 3), ("\U0001f9fe", 2, 1, 2), ("n", None, 0, 1)]
    )


def test_latest_per_key_supports_map_columns(spark):
    df = create_df(
        spark,
        "id int, v int, m map<string,int>",
        [(1, 1, [("a", 1)]), (1, 2, [("b", 2)])],
    )
    assert latest_per_key(df, "id", "v").first().m == {"b": 2}


def test_conform_matches_columns_by_name_and_widens_types(spark, any_zone):
    schema = StructType.fromDDL(
        "a bigint, b decimal(12,2), t timestamp_ntz, l array<bigint>"
    )
    batch = create_df(
        spark,
        "l array<int>, T timestamp, b int, a int",
        [([1], at("2024-01-01 00:00Z"), 2, 3)],
    )
    assert (
        conform_to_schema(batch, schema).schema.simpleString() == schema.simpleString()
    )
    assert tuple(conform_to_schema(batch, schema).first()) == (
        3,
        Decimal(2),
        at("2024-01-01"),
        [1],
    )


@pytest.mark.parametrize(
    "offered",
    [
        "a int",
        "a int, b decimal(12,2), c int",
        "a bigint, b decimal(12,2)",
        "a int, b decimal(12,3)",
        "a int, b double",
        "a string, b decimal(12,2)",
    ],
)
def test_conform_rejects_mismatched_columns_and_lossy_casts(spark, offered):
    with pytest.raises(SchemaMismatch):
        conform_to_schema(
            create_df(spark, offered, []), StructType.fromDDL("a int, b decimal(12,2)")
        )
