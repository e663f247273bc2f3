import json

from pyspark.sql.types import StructType

from tests.support import at, to_multiset, day, create_df
from tierload import LandingZone, Layer, Table, append_rows
from tierload.loads import land_yesterday

ORDERS = Table(Layer.RAW, "shop", "orders")
SCHEMA_DDL = "id int, note string"
PARSE_DDL = StructType.fromDDL


def key(date):
    return f"raw/shop/orders_{date}.json"


def test_landing_overwrites_only_target_day(spark, tmp_path, warehouse):
    zone = LandingZone(spark, str(tmp_path / "with space"), warehouse.database)
    assert zone.read(ORDERS, PARSE_DDL(SCHEMA_DDL)).isEmpty()
    rows = [
        (day("2024-03-01"), 1, None),
        (day("2024-03-02"), 2, ""),
        (day("2024-03-03"), 3, "a\nb"),
    ]
    zone.land_by_day(
        create_df(spark, f"sent date, {SCHEMA_DDL}", rows),
        ORDERS,
        "sent",
        day_offset=-1,
    )
    zone.land_by_day(
        create_df(spark, f"sent date, {SCHEMA_DDL}", [(day("2024-03-01"), 4, "")]),
        ORDERS,
        "sent",
    )
    object_key = zone.land_json(
        create_df(spark, SCHEMA_DDL, [(5, None)] * 2), ORDERS, day("2024-03-01"), -1
    )
    zone.land_json(
        create_df(spark, SCHEMA_DDL, [(6, None)]), Table("raw", "shop", "orders_old")
    )

    assert object_key == key("2024-02-29")
    assert to_multiset(zone.read(ORDERS, PARSE_DDL(SCHEMA_DDL))) == to_multiset(
        [
            (object_key, 5, None),
            (object_key, 5, None),
            (key("2024-03-01"), 4, ""),
            (key("2024-03-02"), 3, "a\nb"),
        ]
    )
    assert zone.keys(ORDERS, day("2024-03-01"), day("2024-03-01")) == [
        key("2024-03-01")
    ]
    assert [path.name for path in (tmp_path / "with space").iterdir()] == ["raw"]
    assert not spark.catalog.listTables(warehouse.database)


def test_latest_valid_upload_per_day_is_landed_unchanged(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    noon = at("2024-03-01 12:00")
    pretty_json = '{\n  "error": "busy"\n}\n'
    # The truncated payload is synthetic.
    uploads = [
        (1, noon, "{}"),
        (3, noon, pretty_json),
        (2, noon, "{}"),
        (4, at("2024-03-01 13:00"), '{"a"'),
    ]
    rejected_df = zone.land_payloads(
        create_df(spark, "id int, fetched timestamp_ntz, text string", uploads),
        ORDERS,
        body_column="text",
        uploaded_at="fetched",
        tiebreak="id",
    )
    assert to_multiset(rejected_df) == to_multiset(uploads[3:])
    assert to_multiset(zone.read_payloads(ORDERS)) == to_multiset(
        [(key("2024-03-01"), pretty_json)]
    )


def test_in_memory_payload_overwrites_externally_uploaded_object(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    object_path = tmp_path / key("2024-03-01")
    object_path.parent.mkdir(parents=True)
    object_path.write_text('{"id": 0}')
    assert to_multiset(zone.read_payloads(ORDERS)) == to_multiset(
        [(key("2024-03-01"), '{"id": 0}')]
    )
    zone.land_payload(
        {"id": 1, "tags": ["a"]}, ORDERS, day("2024-03-02"), day_offset=-1
    )
    assert [json.loads(row.body) for row in zone.read_payloads(ORDERS).collect()] == [
        {"id": 1, "tags": ["a"]}
    ]
