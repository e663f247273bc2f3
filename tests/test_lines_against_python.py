"""Fuzz the line parsers against Python's json and csv modules, using mutated synthetic lines."""

import csv
import json
import random
import re
from datetime import date, datetime, timezone
from decimal import Context, Decimal

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    MapType,
    TimestampNTZType,
)

from tests.support import create_df
from tierload.payments.schemas import LANDED_PAYMENT_SCHEMA, SETTLEMENT_SCHEMA
from tierload.sources import parse_csv_lines, parse_json_lines

NUM_LINES = 20_000

JSON_LINES = [
    '{"payment_id":9223372036854775807,"amount":-9999999999.99,"fee":10e-2,"tags":["a",""]}',
    '{"payment_id": 7, "paid_dttm": "2024-02-29T23:59:59.999999+05:30", "attrs": {"k": "v"}}',
    '{"payment_id":0,"utc_created_dttm":"2023-12-31 00:00:00Z","note":"a\\"\\n","x":[{},1.5]}',
]
CSV_LINES = ['-12,2024-02-29,10.50,EUR,"a, ""b"""', '"7",2023-12-31,-.5,, x ']

# Preserves full precision. An exponent overflow yields infinity instead of raising.
EXACT_DECIMAL_CONTEXT = Context(prec=100, traps=[])

TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def damaged(seed_lines, alphabet):
    rng = random.Random(0)
    lines = set()
    while len(lines) < NUM_LINES:
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.add(line)
    return sorted(lines)


def require(condition):
    if not condition:
        raise ValueError


def parse_amount(number):
    require(-(10**10) < number < 10**10 and number == round(number, 2))
    return Decimal(number)


def convert_json_value(value, data_type):
    if isinstance(data_type, LongType):
        require(type(value) is int and -(2**63) <= value < 2**63)
    elif isinstance(data_type, DecimalType):
        require(type(value) in (int, Decimal))
        return parse_amount(value)
    elif isinstance(data_type, TimestampNTZType):
        require(type(value) is str and re.fullmatch(TIMESTAMP_PATTERN, value))
        ts = datetime.fromisoformat(value)
        return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    elif isinstance(data_type, MapType):
        require(
            type(value) is dict and all(type(item) is str for item in value.values())
        )
    elif isinstance(data_type, ArrayType):
        require(type(value) is list and all(type(item) is str for item in value))
    else:
        require(type(value) is str)
    return value


def reference_parse_json(line):
    """Return the parsed values, or the reject reason and field name if the line is malformed."""
    try:
        fields = json.loads(line, parse_float=EXACT_DECIMAL_CONTEXT.create_decimal)
        require(type(fields) is dict)
    except ValueError:
        return "not_object", None
    if fields.get("payment_id") is None:
        return "no_key", None
    record = []
    for field in LANDED_PAYMENT_SCHEMA:
        value = fields.get(field.name)
        try:
            record.append(
                None if value is None else convert_json_value(value, field.dataType)
            )
        except ValueError:
            return "bad_field", field.name
    return tuple(record)


def reference_parse_csv(line):
    try:
        payment_id, settled_dt, amount, currency, remark = next(
            csv.reader([line], strict=True)
        )
        require(
            re.fullmatch(r"-?\d+", payment_id)
            and re.fullmatch(r"\d{4}-\d\d-\d\d", settled_dt)
        )
        require(re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", amount))
        parsed = (
            int(payment_id),
            date.fromisoformat(settled_dt),
            parse_amount(Decimal(amount)),
        )
        return *parsed, currency or None, remark or None
    except (ValueError, csv.Error):
        return None


def collect_parsed_by_line(spark, parser, schema, lines):
    lines_df = create_df(spark, "line int, body string", enumerate(lines)).repartition(
        4
    )
    return {lines[row.line]: row for row in parser(lines_df, schema).lines.collect()}


def test_json_parser_matches_python_reference(spark):
    lines = damaged(JSON_LINES, '{}[]",:\\ \t-+.eE0139TZnul')
    parsed = collect_parsed_by_line(
        spark, parse_json_lines, LANDED_PAYMENT_SCHEMA, lines
    )
    assert {row.reason for row in parsed.values()} == {
        None,
        "not_object",
        "no_key",
        "bad_field",
    }
    for line in lines:
        row = parsed[line]
        actual = (row.reason, row.field_name) if row.reason else tuple(row.record)
        assert actual == reference_parse_json(line), line


def test_csv_parser_matches_python_reference(spark):
    lines = damaged(CSV_LINES, '"",,\\ -+.e0139')
    parsed = collect_parsed_by_line(spark, parse_csv_lines, SETTLEMENT_SCHEMA, lines)
    for line in lines:
        record = parsed[line].record
        assert (record and tuple(record)) == reference_parse_csv(line), line
