"""Parallel reads of large CSV files with line breaks in quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. Because embedded quotes
are escaped by doubling, a line with an odd number of quotes opens a multiline record, and the next
such line closes it. A running count of these lines across splits identifies the record boundaries.
Only lines that belong to multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    expr,
    from_csv,
    inline,
    lit,
    octet_length,
    replace,
    struct,
)
from pyspark.sql.types import StructType

from tierload.functions.times import TimeLike
from tierload.naming import CREATED_AT, LINE_ID, SOURCE_FILE
from tierload.operators.time_range import filter_time_range
from tierload.sources.files import get_read_options
from tierload.sources.positions import locate_lines
from tierload.storage import Staging

# Larger records are assumed to come from an unclosed quote, which would consume the remaining file.
MAX_RECORD_BYTES = 64 * 2**20


@dataclass(frozen=True)
class LargeCsv:
    """A source that defers `scan_large_csv` until a load provides the staging area."""

    spark: SparkSession
    paths: str | Sequence[str]
    schema: StructType | str
    start: TimeLike | None = None
    end: TimeLike | None = None
    time_column: str = CREATED_AT
    header: bool = True

    def scan(self, staging: Staging) -> DataFrame:
        return scan_large_csv(staging=staging, **vars(self))


def locate_csv_records(
    spark: SparkSession, paths: str | Sequence[str], staging: Staging
) -> DataFrame:
    """Like `locate_lines`, but return whole records and flag each file's first with `is_first`."""
    n_quotes = octet_length("body") - octet_length(replace("body", lit('"')))
    lines = locate_lines(
        spark, paths, staging, {"odd_lines": n_quotes % 2, "n_before": lit(1)}
    )
    is_single_line = (n_quotes % 2 == 0) & (col("odd_lines") % 2 == 0)
    grouped = lines.filter(~is_single_line).groupBy(
        SOURCE_FILE, expr("odd_lines div 2")
    )

    offset = F.min(LINE_ID).alias(LINE_ID)
    size = F.max(LINE_ID) - F.min(LINE_ID)
    for record in (
        grouped.agg(offset, (size > MAX_RECORD_BYTES).alias("odd"))
        .filter("odd")
        .take(1)
    ):
        location = f"byte {record[LINE_ID]} of {record[SOURCE_FILE]}"
        raise ValueError(
            f"the record at {location} opens a quote that is not closed in time"
        )
    sorted_lines = array_sort(collect_list(struct(LINE_ID, "body")))
    body = array_join(sorted_lines["body"], "\n").alias("body")
    multiline_df = grouped.agg(offset, F.min("n_before").alias("n_before"), body)
    columns = SOURCE_FILE, LINE_ID, "n_before = 0 AS is_first", "body"
    return (
        lines.filter(is_single_line)
        .selectExpr(*columns)
        .union(multiline_df.selectExpr(*columns))
    )


def scan_large_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    staging: Staging,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    time_column: str = CREATED_AT,
    header: bool = True,
) -> DataFrame:
    """Read CSV like `scan_files`, but split each file across multiple tasks.

    Quotes may only enclose fields or appear doubled within them. The returned DataFrame is valid
    for the lifetime of `staging`.
    """
    records_df = locate_csv_records(spark, paths, staging).filter("body <> ''")
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    parsed_row = from_csv("body", schema_ddl, get_read_options("csv"))
    df = records_df.filter(~(col("is_first") & header)).select(
        inline(array(parsed_row))
    )
    return filter_time_range(df, start, end, time_column=time_column)
