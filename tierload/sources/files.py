"""Read and write files in any format so that values round-trip losslessly.

Spark's defaults for text formats lose data: timestamps are truncated to milliseconds, CSV trims
whitespace and conflates nulls with empty strings, and malformed rows become nulls.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierload.functions.times import TimeLike
from tierload.naming import CREATED_AT
from tierload.operators.time_range import filter_time_range
from tierload.session import get_listing_settings, session_settings

_TIMESTAMP_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_FORMAT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}

JSON_OPTIONS = {**_TIMESTAMP_WRITE_OPTIONS, "ignoreNullFields": "false"}


def write_files(
    df: DataFrame, path: str, file_format: str, mode: str = "errorifexists"
) -> None:
    """Write `df` so that `scan_files` can read it back losslessly."""
    options = {
        "json": JSON_OPTIONS,
        "csv": {**_TIMESTAMP_WRITE_OPTIONS, **_CSV_FORMAT_OPTIONS},
    }.get(file_format, {})
    df.write.save(path, format=file_format, mode=mode, **options)


def scan_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    time_column: str = CREATED_AT,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files in any format Spark supports. Pass a schema to skip schema inference.

    A malformed row fails the job; to quarantine such rows instead, see `scan_lines`. `options`
    are passed to Spark's reader and override the defaults. CSV fields may contain line breaks, so
    each CSV file is read by a single task; for very large files, see `scan_large_csv`.
    """
    options = {**get_read_options(file_format), **(options or {})}
    reader = spark.read.format(file_format).options(**options)
    paths = paths if isinstance(paths, str) else list(paths)
    if schema is None:
        df = reader.load(paths)
    else:
        with session_settings(spark, get_listing_settings(spark)):
            df = reader.schema(schema).load(paths)
    return filter_time_range(df, start, end, time_column=time_column)


def scan_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    schema: StructType | str | None = None,
    time_column: str = CREATED_AT,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read JSON files from `paths`, inferring the schema if none is given."""
    options = {"recursiveFileLookup": "true", **(options or {})}
    return scan_files(
        spark,
        paths,
        "json",
        schema,
        start,
        end,
        time_column=time_column,
        options=options,
    )


def get_read_options(file_format: str) -> dict[str, str]:
    if file_format == "csv":
        # Spark reads an unquoted empty field as null regardless of `nullValue`. A sentinel that
        # never occurs in the data preserves every string, including quoted empty strings.
        return {
            **_STRICT_READ_OPTIONS,
            **_CSV_FORMAT_OPTIONS,
            "multiLine": "true",
            "nullValue": uuid.uuid4().hex,
        }
    return dict(_STRICT_READ_OPTIONS) if file_format == "json" else {}
