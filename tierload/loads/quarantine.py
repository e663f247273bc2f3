"""Quarantine (dead-letter) tables for rejected input, so that nothing is dropped silently."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tierload.errors import UndatedRows
from tierload.functions.columns import column
from tierload.functions.dates import utc_now
from tierload.functions.times import TimeLike, to_naive_utc
from tierload.naming import LINE_ID, SOURCE_FILE, quote
from tierload.session import meanwhile
from tierload.sources.files import JSON_OPTIONS
from tierload.targets.base import FileTarget

UNDATED = "undated"

LINE, ROW = "line", "row"
LOAD_ID = "load_id"

PARTITION_COLUMNS = ("kind", LOAD_ID)


def load_id(loaded_at: TimeLike | Column | None, batch_key: object = None) -> str:
    """Build a load ID from the load timestamp and an optional `batch_key`.

    The current time is used if `loaded_at` is None or a column. `batch_key` distinguishes batches
    that share a timestamp and must be stable across reruns.
    """
    is_scalar = loaded_at is not None and not isinstance(loaded_at, Column)
    timestamp = (to_naive_utc(loaded_at) if is_scalar else utc_now()).strftime(
        "%Y%m%dT%H%M%S%f"
    )
    return timestamp if batch_key is None else f"{timestamp}_{short_digest(batch_key)}"


def short_digest(value: object) -> str:
    return hashlib.sha256(str(value).encode()).hexdigest()[:16]


def content_hash(df: DataFrame) -> str:
    """Return a hash of the DataFrame's contents that is independent of row order."""
    row_hash = xxhash64(to_json(struct(*map(quote, df.columns)), JSON_OPTIONS))
    return short_digest(
        tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())
    )


def to_quarantine_entries(rejected_df: DataFrame, load_key: str) -> DataFrame:
    """Convert malformed lines to the quarantine schema."""
    lineage_columns = [
        (col(name) if name in rejected_df.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in ((SOURCE_FILE, "string"), (LINE_ID, "bigint"))
    ]
    entries = rejected_df.select(*lineage_columns, "body", "reason", "field_name")
    return entries.withColumns({"kind": lit(LINE), LOAD_ID: lit(load_key)})


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected lines and rows, partitioned by `kind` and `load_id`.

    Its data columns are `source_file`, `line_id`, `body`, `reason` and `field_name`. Lines are
    stored verbatim and rows as JSON, so one table supports any source across schema changes.
    Rerunning a load overwrites that load's entries.
    """

    target: FileTarget

    @classmethod
    def beside(cls, target: FileTarget) -> Quarantine:
        """Return the quarantine `<name>_quarantine` in the same storage as `target`."""
        return cls(target.companion("quarantine", PARTITION_COLUMNS))

    def put_lines(self, rejected_df: DataFrame, load_key: str) -> None:
        """Write lines with `body`, `reason` and `field_name`; file and line ID are optional."""
        entries = to_quarantine_entries(rejected_df, load_key)
        if entries.isEmpty():
            self.target.create(entries.schema)
            self.clear(LINE, [load_key])
        else:
            self._put(entries)

    def put_rows(
        self, df: DataFrame, reason: str | Column, load_key: str | Column
    ) -> None:
        null_string = lit(None).cast("string")
        self._put(
            df.select(
                null_string.alias("source_file"),
                lit(None).cast("bigint").alias(LINE_ID),
                to_json(struct(*map(quote, df.columns)), JSON_OPTIONS).alias("body"),
                lit(reason).alias("reason"),
                null_string.alias("field_name"),
                lit(ROW).alias("kind"),
                lit(load_key).alias("load_id"),
            )
        )

    def clear(self, kind: str, load_keys: Iterable[str]) -> None:
        """Drop these loads' partitions for `kind`, for example after a rerun with no rejects."""
        if self.target.exists():
            self.target.drop_partitions([(kind, load_key) for load_key in load_keys])

    def entries(self, kind: str) -> DataFrame:
        return self.target.read().filter(col("kind") == kind)

    def lines(self) -> DataFrame:
        """Return quarantined lines with their lineage columns, for reparsing after repair."""
        return self.entries(LINE).select("source_file", LINE_ID, "body", "load_id")

    def rows(self, schema: StructType) -> DataFrame:
        """Return quarantined rows parsed with `schema`, followed by `reason` and `load_id`."""
        row = from_json("body", schema.toNullable(), JSON_OPTIONS).alias("row")
        parsed_df = self.entries(ROW).select(row, "reason", "load_id")
        return parsed_df.select("row.*", "reason", "load_id")

    def _put(self, entries: DataFrame) -> None:
        self.target.replace_partitions(self.target.fit(entries))


def quarantine_undated(
    df: DataFrame,
    time_column: str,
    n_undated: int,
    quarantine: Quarantine | None,
    load_key: str | Column | None,
) -> None:
    """Quarantine the `n_undated` rows whose `time_column` is null.

    They overwrite the entries for `load_key`; if it is None, their content hash is used instead.
    Raises `UndatedRows` if there are such rows and no quarantine is given.
    """
    if n_undated == 0:
        if quarantine is not None and isinstance(load_key, str):
            quarantine.clear(ROW, [load_key])
        return
    if quarantine is None:
        raise UndatedRows(
            f"{n_undated} rows have no {time_column}, and no quarantine was given"
        )
    undated_df = df.filter(column(time_column).isNull())
    quarantine.put_rows(
        undated_df, UNDATED, content_hash(undated_df) if load_key is None else load_key
    )


def quarantining_undated(
    df: DataFrame,
    time_column: str,
    n_undated: int,
    quarantine: Quarantine | None,
    load_key: str | None,
) -> AbstractContextManager[None]:
    """Run `quarantine_undated` concurrently with a `with` block that loads the other rows.

    If the batch is rejected, the error is raised before the block is entered.
    """

    def update_quarantine() -> None:
        quarantine_undated(df, time_column, n_undated, quarantine, load_key)

    if n_undated and quarantine is not None:
        return meanwhile(df.sparkSession, update_quarantine)
    update_quarantine()
    return nullcontext()
