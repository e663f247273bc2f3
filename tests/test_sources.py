from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import at, to_multiset, day, create_df, values
from tierload import (
    Bucket,
    Collection,
    scan_collection,
    scan_files,
    scan_jdbc,
    scan_json,
)
from tierload.session import session_settings
from tierload.sources import write_files

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "  padded\t",
    'a,"b"',
    '"',
    "back\\slash\\",
    "line\nbreak\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "#hash",
    "e\u0301\U0001f9fe",
    "x" * 50_000,
]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_values_round_trip_in_every_file_format(spark, tmp_path, any_zone, file_format):
    times = (
        at("2024-03-10 02:30:00.000001"),
        at("2024-11-03 08:30:00.999999Z"),
        day("2024-02-29"),
    )
    df = create_df(
        spark,
        "text string, amount decimal(12,2), t timestamp_ntz, z timestamp, d date",
        [(text, Decimal("-9999999999.99"), *times) for text in EDGE_CASE_TEXTS]
        + [(None,) * 5],
    )
    write_files(df, str(tmp_path / "out"), file_format)
    assert to_multiset(
        scan_files(spark, str(tmp_path / "out"), file_format, df.schema)
    ) == to_multiset(df)


def test_scan_json_without_schema_filters_on_string_timestamps(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.json").write_text(
        '{"id": 1, "utc_created_dttm": "2024-01-10T08:00:00+09:00"}\n'
        '{"id": 2, "utc_created_dttm": "2024-01-10 00:00:00", "owner": {"age": 3}}\n'
        '{"id": 3}\n'
    )
    assert values(scan_json(spark, str(tmp_path)), "id") == [1, 2, 3]
    assert to_multiset(
        scan_json(spark, str(tmp_path), "2024-01-10"), "id", "owner.age"
    ) == to_multiset([(2, 3)])


def test_scan_json_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": "one"}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        scan_json(spark, str(tmp_path), schema="id int").collect()


def test_scan_collection_preserves_nested_values_from_dump(spark, tmp_path):
    documents_df = create_df(
        spark,
        "id int, owner struct<tags:array<string>>, utc_created_dttm timestamp_ntz",
        [(1, {"tags": ["a", None]}, at("2024-01-01")), (2, None, at("2024-02-01"))],
    )
    write_files(documents_df, str(tmp_path / "dump"), "json")
    dump = Collection(str(tmp_path / "dump"), "json")
    result_df = scan_collection(
        spark, dump, end="2024-01-31", schema=documents_df.schema
    )
    assert [(row.id, row.owner.tags) for row in result_df.collect()] == [
        (1, ["a", None])
    ]


@pytest.mark.parametrize(
    ("connector", "option"), [("mongodb", "connection.uri"), ("mongo", "uri")]
)
def test_scan_collection_uses_connector_specific_uri_option(
    spark, monkeypatch, connector, option
):
    calls = []
    monkeypatch.setattr(
        type(spark.read), "load", lambda _, **options: calls.append(options)
    )
    scan_collection(
        spark, Collection("mongodb://host.invalid/crm.shops", connector, {"a": "b"})
    )
    assert calls == [
        {"format": connector, option: "mongodb://host.invalid/crm.shops", "a": "b"}
    ]


def test_bucket_settings_are_scoped_and_repr_hides_secret_key(spark):
    # Dummy credentials for this test.
    bucket = Bucket(
        "landing", "https://storage.invalid", access_key="made-up", secret_key="hush"
    )
    assert bucket.uri("/raw/a.json") == "s3a://landing/raw/a.json"
    assert "hush" not in repr(bucket)
    session = spark.newSession()
    bucket.connect(session)
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.bucket.landing.secret.key") == "hush"
    assert hadoop_conf.get("fs.s3a.bucket.landing.signing-algorithm") is None


KEY_DISTRIBUTIONS = {
    "even": list(range(400)),
    "bunched": [-(2**63), *range(10**12, 10**12 + 396), 2**62, 2**63 - 1, None],
    "around_zero": list(range(-200, 200)),
}


@pytest.mark.parametrize("layout", KEY_DISTRIBUTIONS)
def test_scan_jdbc_balances_partitions_and_reads_each_row_once(
    spark, sql_database, layout
):
    keys = KEY_DISTRIBUTIONS[layout]
    source_df = create_df(spark, "id bigint", [(key,) for key in keys])
    sql_database.writer(source_df, layout + "_keys").save()
    result_df = scan_jdbc(spark, sql_database, layout + "_keys", split_by="id")
    assert to_multiset(result_df) == to_multiset((key,) for key in keys)
    partition_sizes = values(result_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == sql_database.connections
    assert max(partition_sizes) <= 1.5 * len(keys) / sql_database.connections


@pytest.mark.parametrize("hot", [7, None])
def test_scan_jdbc_splits_hot_key_by_next_column(spark, sql_database, hot):
    rows = [
        (hot if n % 5 < 3 else None if n == 3 else n, n if n else None)
        for n in range(1000)
    ]
    table_name = f"hot_{hot}"
    database = replace(sql_database, connections=8)
    database.writer(
        create_df(spark, "id bigint, other bigint", rows), table_name
    ).save()
    result_df = scan_jdbc(spark, database, table_name, split_by=["id", "other"])
    assert to_multiset(result_df) == to_multiset(rows)
    assert result_df.rdd.getNumPartitions() <= database.connections
    assert max(values(result_df.groupBy(spark_partition_id()).count(), "count")) <= 190


def test_scan_jdbc_balances_partitions_within_time_range(spark, sql_database):
    rows = [
        (key, at("2024-02-01" if key >= 900 else "2024-01-01")) for key in range(1000)
    ]
    sql_database.writer(
        create_df(spark, "id bigint, t timestamp_ntz", rows), "timed"
    ).save()
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result_df = scan_jdbc(
            spark, sql_database, "timed", "2024-02-01", time_column="t", split_by="id"
        )
        assert values(result_df, "id") == list(range(900, 1000))
        assert (
            max(values(result_df.groupBy(spark_partition_id()).count(), "count")) <= 38
        )


def test_scan_jdbc_handles_single_key_and_empty_tables(spark, sql_database):
    for table_name, keys in {"one_key": [(7,)] * 50, "no_key": []}.items():
        sql_database.writer(create_df(spark, "id bigint", keys), table_name).save()
        assert to_multiset(
            scan_jdbc(spark, sql_database, table_name, split_by="id")
        ) == to_multiset(keys)
