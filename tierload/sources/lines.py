"""Parse landed text files line by line, rejecting malformed lines without failing the job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from tierload.functions.columns import column
from tierload.functions.csv_fields import split_fields, typed_field, unquote
from tierload.functions.json_values import (
    parse_json_with_sentinel,
    is_filled,
    extract_single_object,
    typed_value,
)
from tierload.functions.times import TimeLike
from tierload.naming import CREATED_AT, quote, sql_string_literal
from tierload.operators.skew import repartition_for_parallelism
from tierload.operators.time_range import within
from tierload.sources.files import scan_files
from tierload.sources.large_csv import locate_csv_records
from tierload.sources.positions import LINE_READ_OPTIONS, locate_lines
from tierload.storage import Staging

# Rejection reasons.
NOT_OBJECT = "not_object"
BAD_LAYOUT = "bad_layout"
NO_KEY = "no_key"
BAD_FIELD = "bad_field"

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines and their validation results, excluding blank lines and CSV headers.

    `lines` has the input columns, followed by `record` for valid lines, or `reason` and
    `field_name` for malformed ones. Only malformed lines retain their `body`.
    """

    lines: DataFrame

    def records(self, *line_columns: str) -> DataFrame:
        """Return one row per valid line, with `line_columns` before the record fields."""
        return self.lines.filter("reason IS NULL").select(*line_columns, "record.*")

    def rejects(self) -> DataFrame:
        """Return one row per malformed line."""
        return self.lines.filter("reason IS NOT NULL").drop("record")

    def narrowed(self, columns: Sequence[str]) -> ParsedLines:
        """Project each record to `columns`, preserving the validation results."""
        record = struct(*(col("record")[name].alias(name) for name in columns))
        return ParsedLines(
            self.lines.withColumn("record", when(isnull("reason"), record))
        )

    def staged(self, staging: Staging) -> ParsedLines:
        """Materialize the parsed lines so that repeated reads do not parse them again."""
        return ParsedLines(staging.keep(self.lines))


@dataclass(frozen=True)
class LineSource:
    """A JSON or CSV source with per-line validation and optional column and time range filters."""

    spark: SparkSession
    paths: str | Sequence[str]
    schema: StructType
    file_format: str = "json"
    columns: Sequence[str] | None = None
    start: TimeLike | None = None
    end: TimeLike | None = None
    time_column: str = CREATED_AT
    quoted_line_breaks: bool = False

    def parse(self, staging: Staging) -> ParsedLines:
        """Return all malformed lines, plus the valid lines within the time range.

        With `quoted_line_breaks`, a CSV record may span multiple lines.
        """
        parse = {"json": parse_json_lines, "csv": parse_csv_lines}[self.file_format]
        locate = locate_csv_records if self.quoted_line_breaks else locate_lines
        lines = parse(locate(self.spark, self.paths, staging), self.schema).lines
        if self.start is not None or self.end is not None:
            time = col("record")[self.time_column]
            dtype = self.schema[self.time_column].dataType
            lines = lines.filter(
                isnotnull("reason") | within(time, dtype, self.start, self.end)
            )
        return ParsedLines(lines).narrowed(self.columns or self.schema.names)


def scan_lines(
    spark: SparkSession, paths: str | Sequence[str], line_separator: str = "\n"
) -> DataFrame:
    """Recursively read all lines under `paths` as `source_file` and `body`.

    Lines that may be quarantined should also have an ID; see `locate_lines`.
    """
    options = {**LINE_READ_OPTIONS, "lineSep": line_separator}
    text_df = scan_files(spark, paths, "text", "value string", options=options)
    return repartition_for_parallelism(select_line_columns(text_df))


def select_line_columns(text_df: DataFrame) -> DataFrame:
    """Select `source_file` and `body` from the output of Spark's text source."""
    return text_df.selectExpr("_metadata.file_path AS source_file", "value AS body")


def parse_json_objects(lines: DataFrame, body_column: str = "body") -> DataFrame:
    """Add `fields`, a map of keys to variants, or null if the text is not a single JSON object.

    For duplicate keys, the last value is used. Spark reads this setting only at execution time,
    so it is left enabled for the rest of the session.
    """
    lines.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    body = column(body_column)
    parsed_df = lines.withColumn("_enclosed", parse_json_with_sentinel(body))
    return _with_columns_evaluated_once(
        parsed_df, fields=extract_single_object(col("_enclosed"), body)
    ).drop("_enclosed")


def parse_json_lines(lines: DataFrame, schema: StructType) -> ParsedLines:
    """Parse each `body` as JSON and validate it against `schema`.

    A line is valid if it is a single JSON object in which every schema field is missing, null
    or of the declared type, and every non-nullable field is populated. Field names are
    case-sensitive, extra fields are ignored, and timestamps are converted to UTC.
    """
    objects_df = parse_json_objects(lines.filter("trim(body) <> ''"))
    return _validate_lines(
        objects_df, lines.columns, schema, _build_json_expressions(schema)
    )


def parse_csv_lines(
    lines: DataFrame, schema: StructType, separator: str = ","
) -> ParsedLines:
    """Parse each `body` as a CSV record and validate its fields against `schema` by position.

    Fields may be double-quoted, with embedded quotes doubled. Values are not trimmed, and empty
    values are null. Any line that matches the field names is dropped as a header.
    """
    body = col("body")
    data_df = lines.filter((trim(body) != "") & (body != separator.join(schema.names)))
    split_df = _with_columns_evaluated_once(
        data_df, fields=split_fields(body, separator)
    )
    return _validate_lines(
        split_df, lines.columns, schema, _build_csv_expressions(schema, separator)
    )


class _ParseExpressions(NamedTuple):
    """Format-specific expressions that extract the schema fields from a line's `fields`.

    Building them takes around a thousand JVM calls, so they are cached per schema.
    """

    raw: dict[str, Column]
    record: Column
    filled: Column
    unreadable: Column


@lru_cache(maxsize=32)
def _build_json_expressions(schema: StructType) -> _ParseExpressions:
    raw = [try_element_at("fields", lit(name)) for name in schema.names]
    return _build_parse_expressions(
        schema, raw, typed_value, is_filled, when(isnull("fields"), NOT_OBJECT)
    )


@lru_cache(maxsize=32)
def _build_csv_expressions(schema: StructType, separator: str) -> _ParseExpressions:
    raw = [unquote(get("fields", index)) for index in range(len(schema))]
    rejoined = array_join("fields", separator)
    is_malformed = (size("fields") != len(schema)) | (rejoined != col("body"))
    return _build_parse_expressions(
        schema, raw, typed_field, isnotnull, when(is_malformed, BAD_LAYOUT)
    )


def _build_parse_expressions(
    schema: StructType,
    raw: list[Column],
    convert: Callable[[Column, DataType], Column],
    is_present: Callable[[Column], Column],
    error: Column,
) -> _ParseExpressions:
    raw_cols = {f"_raw_{index}": value for index, value in enumerate(raw)}
    values = [col(name) for name in raw_cols]
    typed = [
        convert(value, f.dataType).alias(f.name) for value, f in zip(values, schema)
    ]
    return _ParseExpressions(
        raw_cols, struct(*typed), array(*map(is_present, values)), error
    )


def _validate_lines(
    lines: DataFrame,
    line_columns: list[str],
    schema: StructType,
    expressions: _ParseExpressions,
) -> ParsedLines:
    """Add the parsed record to each valid line, and the first rejection reason to the rest."""
    df = _with_columns_evaluated_once(
        lines.withColumns(expressions.raw),
        record=expressions.record,
        _filled=expressions.filled,
        _unreadable=expressions.unreadable,
    )
    missing_key_checks = [
        f"NOT _filled[{i}]" for i, f in enumerate(schema) if not f.nullable
    ]
    mismatch_cases = " ".join(
        f"WHEN _filled[{i}] AND {quote('record', name)} IS NULL THEN {sql_string_literal(name)}"
        for i, name in enumerate(schema.names)
    )
    reason = f"""CASE
        WHEN _unreadable IS NOT NULL THEN _unreadable
        WHEN {" OR ".join(missing_key_checks) or "false"} THEN '{NO_KEY}'
        WHEN _misfit IS NOT NULL THEN '{BAD_FIELD}' END"""
    checked_df = df.selectExpr(
        "*", f"CASE {mismatch_cases} END AS _misfit", f"{reason} AS reason"
    )
    rejected_body = "IF(reason IS NULL, NULL, body) AS body"
    return ParsedLines(
        checked_df.selectExpr(
            *[
                rejected_body if name == "body" else quote(name)
                for name in line_columns
            ],
            "IF(reason IS NULL, record, NULL) AS record",
            "reason",
            f"IF(reason = '{BAD_FIELD}', _misfit, NULL) AS field_name",
        )
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    does not inline generator output, so a single-row generator acts as an optimization barrier.
    """
    temp_cols = {f"_once_{name}": value for name, value in columns.items()}
    fields = ", ".join(f"_once_{name} AS {name}" for name in columns)
    result_df = df.withColumns(temp_cols).selectExpr(
        "*", f"inline(array(struct({fields})))"
    )
    return result_df.drop(*temp_cols)
