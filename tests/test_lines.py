"""Tests for the line parsers. All input is synthetic, and most is deliberately malformed."""

from decimal import Decimal

from pyspark.sql.types import StructType

from tests.support import at, to_multiset, day, create_df
from tierload.payments.schemas import LANDED_PAYMENT_SCHEMA, SETTLEMENT_SCHEMA
from tierload.sources import parse_csv_lines, parse_json_lines, scan_lines


def create_lines_df(spark, lines):
    return create_df(spark, "line int, body string", enumerate(lines))


def collect_parse_errors(parsed, lines):
    return {
        lines[row.line]: (row.reason, row.field_name) for row in parsed.lines.collect()
    }


def make_json_line(extra_fields):
    return '{"payment_id": 1, ' + extra_fields + "}"


def test_json_parser_reports_first_matching_reject_reason(spark):
    non_object_lines = [
        "upstream timed out",
        "\t",
        "null",
        "7",
        '[{"payment_id": 1}]',
        '{"payment_id": 1',
        '{"payment_id": 1} and more',
        '{"payment_id": 1}{"payment_id": 2}',
        '{"payment_id": 1},{"payment_id": 2}',
        '{"payment_id": 1},0] and more',
        '{"payment_id": 1,}',
        "{'payment_id': 1}",
        '{"payment_id": 01}',
        '{"payment_id": 1, "amount": NaN}',
    ]
    missing_key_lines = [
        "{}",
        '{"payment_id": null, "amount": "x"}',
        '{"Payment_Id": 1}',
    ]
    bad_field_by_line = {
        '{"payment_id": "1"}': "payment_id",
        '{"payment_id": 1.0}': "payment_id",
        '{"payment_id": 9223372036854775808}': "payment_id",
        make_json_line('"merchant_id": true'): "merchant_id",
        make_json_line('"tags": 1, "paid_dttm": "2023-02-29T00:00:00"'): "paid_dttm",
        make_json_line('"paid_dttm": 1704067200'): "paid_dttm",
        make_json_line('"amount": "1.50"'): "amount",
        make_json_line('"amount": 1.005'): "amount",
        make_json_line('"amount": 1.50000000000000000001'): "amount",
        make_json_line('"amount": 10000000000'): "amount",
        make_json_line('"amount": 1e-3'): "amount",
        make_json_line('"currency": 978'): "currency",
        make_json_line('"note": {"text": "x"}'): "note",
        make_json_line('"fee": false'): "fee",
        make_json_line('"attrs": {"a": 1}'): "attrs",
        make_json_line('"attrs": {"a": null}'): "attrs",
        make_json_line('"attrs": []'): "attrs",
        make_json_line('"tags": ["a", null]'): "tags",
        make_json_line('"tags": "a"'): "tags",
    }
    well_formed = [
        ' {"payment_id": -9223372036854775808} ',
        make_json_line('"amount": null, "Amount": "x", "risk": [{}]'),
        make_json_line(
            '"amount": 9999999999.990000, "fee": 15e-1, "attrs": {}, "tags": []'
        ),
    ]
    lines = [
        "",
        "   ",
        *non_object_lines,
        *missing_key_lines,
        *bad_field_by_line,
        *well_formed,
    ]
    assert collect_parse_errors(
        parse_json_lines(create_lines_df(spark, lines), LANDED_PAYMENT_SCHEMA), lines
    ) == {
        **dict.fromkeys(non_object_lines, ("not_object", None)),
        **dict.fromkeys(missing_key_lines, ("no_key", None)),
        **{
            line: ("bad_field", field_name)
            for line, field_name in bad_field_by_line.items()
        },
        **dict.fromkeys(well_formed, (None, None)),
    }


def test_json_parser_preserves_exact_values(spark, any_zone):
    line = make_json_line(
        r'"paid_dttm": "2024-01-01T07:00:00.000001+08:00", "amount": -12.30, "currency": "", '
        r'"status": "null", "note": " \"a\"\n\ud83e\uddfe", "attrs": {"b": "", "a": "x"}, '
        r'"tags": ["t", "t"]'
    )
    record = (
        parse_json_lines(create_lines_df(spark, [line]), LANDED_PAYMENT_SCHEMA)
        .records()
        .first()
    )
    assert {
        name: value for name, value in record.asDict().items() if value is not None
    } == {
        "payment_id": 1,
        "paid_dttm": at("2023-12-31 23:00:00.000001"),
        "amount": Decimal("-12.30"),
        "currency": "",
        "status": "null",
        "note": ' "a"\n\U0001f9fe',
        "attrs": {"a": "x", "b": ""},
        "tags": ["t", "t"],
    }


def test_nested_json_is_validated_at_every_level(spark):
    schema = StructType.fromDDL("parts array<struct<on:date, ok:boolean, size:double>>")
    valid_line = '{"parts": [{"on": "2024-01-02", "ok": true, "size": 2}, null, {}]}'
    lines = [valid_line, '{"parts": [{"ok": "true"}]}', '{"parts": [1]}']
    parsed = parse_json_lines(create_lines_df(spark, lines), schema)
    assert to_multiset(parsed.rejects(), "body") == to_multiset(
        (line,) for line in lines[1:]
    )
    assert parsed.records().first().parts == [
        (day("2024-01-02"), True, 2.0),
        None,
        (None,) * 3,
    ]


def test_csv_lines_are_validated_independently(spark):
    skipped = ["", "  ", "payment_id,settled_dt,amount,currency,remark"]
    malformed = {
        "1,2024-03-01,1.00,EUR": ("bad_layout", None),
        "1,2024-03-01,1.00,EUR,,": ("bad_layout", None),
        '1,2024-03-01,1.00,EUR,"open': ("bad_layout", None),
        '1,2024-03-01,1.00,EUR,"a"b': ("bad_layout", None),
        ",2024-03-01,1.00,EUR,": ("no_key", None),
        "1,2024-03-01,,EUR,": ("no_key", None),
        "9223372036854775808,2024-03-01,1,EUR,": ("bad_field", "payment_id"),
        " 1,2024-03-01,1,EUR,": ("bad_field", "payment_id"),
        "1,2024-02-30,1.00,EUR,": ("bad_field", "settled_dt"),
        "1,2024-3-1,1.00,EUR,": ("bad_field", "settled_dt"),
        '1,2024-03-01,"27,30",EUR,': ("bad_field", "amount"),
        "1,2024-03-01,1.001,EUR,": ("bad_field", "amount"),
        "1,2024-03-01,1e2,EUR,": ("bad_field", "amount"),
        "1,2024-03-01,+1,EUR,": ("bad_field", "amount"),
        "1,2024-03-01,-.,EUR,": ("bad_field", "amount"),
        "1,2024-03-01,10000000000,EUR,": ("bad_field", "amount"),
    }
    long_text = 'x,""' * 20_000
    well_formed = {
        '1,2024-03-01,-.5,,""': (1, Decimal("-0.50"), None, None),
        '"2","2024-03-01","3.", EUR ,"a, ""b"""': (2, Decimal(3), " EUR ", 'a, "b"'),
        '3,2024-03-01,4.2500,NULL,5" pipe\\': (3, Decimal("4.25"), "NULL", '5" pipe\\'),
        f'4,2024-03-01,0,EUR,"{long_text}"': (4, Decimal(0), "EUR", 'x,"' * 20_000),
    }
    lines = [*skipped, *malformed, *well_formed]
    parsed = parse_csv_lines(create_lines_df(spark, lines), SETTLEMENT_SCHEMA)
    assert collect_parse_errors(parsed, lines) == {
        **malformed,
        **dict.fromkeys(well_formed, (None, None)),
    }
    assert to_multiset(parsed.records().drop("settled_dt")) == to_multiset(
        well_formed.values()
    )


def test_scan_lines_reads_nested_folders_and_adds_source_file(spark, tmp_path):
    (tmp_path / "raw" / "shop").mkdir(parents=True)
    (tmp_path / "raw" / "shop" / "a.json").write_bytes(b"one\rstill one\n\ntwo")
    lines = scan_lines(spark, str(tmp_path)).collect()
    assert sorted(line.body for line in lines) == ["", "one\rstill one", "two"]
    assert all(line.source_file.endswith("/raw/shop/a.json") for line in lines)


def test_filtering_records_does_not_reparse_json(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"payment_id": 1}')
    records_df = parse_json_lines(
        scan_lines(spark, str(tmp_path)), LANDED_PAYMENT_SCHEMA
    ).records()
    plan = (
        records_df.filter("amount > 0")._jdf.queryExecution().optimizedPlan().toJSON()
    )
    assert plan.count('"parseJson"') == 1


def test_duplicate_json_keys_use_last_value_in_default_session(spark):
    lines = [
        '{"payment_id": 1, "x": 1, "x": 2}',
        '{"payment_id": "x", "extra": {"k": 1, "k": 1}, "payment_id": 2}',
        '{"payment_id": 3, "amount": 0e-400, "note": "1e-400"}',
        '{"payment_id": 4, "amount": 1e-400}',
        '{"payment_id": 5, "payment_id": null}',
    ]
    lines_df = create_df(spark.newSession(), "body string", [(line,) for line in lines])
    parsed = parse_json_lines(lines_df, LANDED_PAYMENT_SCHEMA)
    assert to_multiset(parsed.records(), "payment_id", "note") == to_multiset(
        [(1, None), (2, None), (3, "1e-400")]
    )
    assert to_multiset(parsed.rejects(), "reason") == to_multiset(
        [("bad_field",), ("no_key",)]
    )
