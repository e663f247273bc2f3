"""Tests for line byte offsets and redelivered files. Malformed lines are synthetic."""

import csv
import gzip
import itertools
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import at, to_multiset, day, create_df, values
from tierload import LandingZone, Quarantine, Table
from tierload.loads import mend_lines, replay_lines
from tierload.payments import ingest
from tierload.payments.schemas import LANDED_PAYMENT_SCHEMA, PAYMENT_COLUMNS
from tierload.session import session_settings
from tierload.sources import (
    LineSource,
    large_csv,
    locate_lines,
    parse_json_lines,
    scan_large_csv,
)
from tierload.storage import Staging

RECORD_SCHEMA = StructType().add("n", "long")
PARSE_RECORDS = partial(parse_json_lines, schema=RECORD_SCHEMA)
FIRST, SECOND, THIRD = (at(f"2024-07-0{n}") for n in (1, 2, 3))


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def write_landing_file(path, *lines):
    serialized_lines = (
        f'{{"n": {line}}}' if isinstance(line, int) else line for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines))


def test_line_byte_offsets_are_independent_of_file_splits(spark, landing, tiny_splits):
    rng = random.Random(0)
    choices = [b"", b"plain", "é👩\r".encode(), b"\xff\xfe", b"x" * 70]
    lines = [*rng.choices(choices, k=300), b"y" * 4000, b"last"]
    content = b"\n".join(lines)
    files = {"a": content, "b": content + b"\n", "c.gz": gzip.compress(content)}
    files |= {"marked": b"\xef\xbb\xbf" + content, "empty": b""}
    for name, data in files.items():
        (landing / name).write_bytes(data)
    offsets = list(itertools.accumulate((len(line) + 1 for line in lines), initial=0))
    with Staging(spark) as staging:
        lines_df = locate_lines(spark, str(landing), staging)
        result_df = lines_df.selectExpr(
            "substring_index(source_file, '/', -1)", "line_id", "hex(body)"
        )
        assert to_multiset(result_df) == to_multiset(
            (name, offset + 3 * (name == "marked"), line.hex().upper())
            for name in files.keys() - {"empty"}
            for offset, line in zip(offsets, lines)
        )


def test_reads_multiline_csv_across_multiple_splits(spark, landing, tiny_splits):
    rng = random.Random(1)
    fragments = ["\n", "\n\n", '"', '""', ",", "é", "id,a,b", "word " * 9]
    rows = [
        (n, *("".join(rng.choices(fragments, k=3)) for _ in "ab")) for n in range(200)
    ]
    rows.append((200, "a record of many splits\n" * 300, "end"))
    with open(landing / "dump.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "a", "b"), *rows])
    assert spark.read.text(str(landing)).rdd.getNumPartitions() > 10
    schema = StructType.fromDDL("id int, a string, b string")
    line_source = LineSource(
        spark, str(landing), schema, "csv", quoted_line_breaks=True
    )
    with Staging(spark) as staging:
        assert to_multiset(
            scan_large_csv(spark, str(landing), schema, staging)
        ) == to_multiset(rows)
        assert to_multiset(line_source.parse(staging).records()) == to_multiset(rows)


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 50)
    write_landing_file(landing / "dump.csv", "a", '5" disk', *["more"] * 20)
    with Staging(spark) as staging, pytest.raises(ValueError, match="byte 2 of"):
        scan_large_csv(spark, str(landing), "a string", staging)


def test_redelivered_object_replaces_its_quarantined_lines(spark, warehouse, landing):
    zone = LandingZone(spark, str(landing))
    table = warehouse.table("raw", "p", "utc_created_dttm")
    for invalid_id in "first", "first", "second":
        zone.land_payload(
            {"payment_id": invalid_id}, Table("raw", "shop", "p"), day("2024-07-01")
        )
        ingest.load_today(table, str(landing), FIRST)
        assert values(Quarantine.beside(table).lines(), "body") == [
            f'{{"payment_id": "{invalid_id}"}}'
        ]


def test_lines_rejected_by_two_refreshes_are_replayed_once_after_write_failure(
    spark, warehouse, landing, monkeypatch
):
    write_landing_file(landing / "a.json", '{"payment_id": 1}', "junk", "junk")
    for run_time in FIRST, SECOND:
        raw_table = ingest.refresh_raw_payments(warehouse, str(landing), run_time)
    quarantine = Quarantine.beside(raw_table)
    source_file = quarantine.lines().first().source_file
    repairs = [(source_file, offset, '{"payment_id": 1}') for offset in (18, 23)]
    mend_lines(
        quarantine,
        create_df(spark, "source_file string, line_id long, body string", repairs),
    )
    replay = partial(
        replay_lines, quarantine, LANDED_PAYMENT_SCHEMA, raw_table, PAYMENT_COLUMNS
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(quarantine.target, "_write", lambda *_, **__: 1 / 0)
        replay(THIRD)
    assert replay() == 2 and quarantine.lines().isEmpty()
    assert Path(source_file).name == "a.json" and values(
        raw_table.read(), "payment_id"
    ) == [1, 1, 1]
