"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierload.session import build_session


def local_session(folder: Path, hive: bool = False) -> SparkSession:
    """Create a local session with all files under `folder`. The metastore, if any, is in memory."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={folder}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
        "spark.hadoop.hive.exec.scratchdir": f"{folder}/hive",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("tierload tests", hive=hive, settings=settings)


def exports(scale: str) -> str:
    """Return the directory of exported tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(row) for row in rows)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def list_data_files(df: DataFrame, substring: str = "") -> set[str]:
    return {file for file in df.inputFiles() if substring in file}


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run `statement` in DuckDB on the exports in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns and rows match DuckDB's, allowing for rounding in floating-point sums."""
    columns, expected = run_sql(data_dir, statement)
    assert result.columns == columns
    actual = list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_nulls_first_sort_key),
        sorted(expected, key=_nulls_first_sort_key),
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _nulls_first_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def count_scanned_partitions(df: DataFrame) -> int:
    """Execute `df` and return the number of partitions read. Assumes a single file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()
