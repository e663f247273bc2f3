"""Tracking of which version of each landed file a table has ingested.

A version is a file's size and modification time. A redelivered file supersedes its earlier
version. Likewise, new part files in a directory key such as `payments_2024-07-01.json/` supersede
the part files removed from it. A file that only expires supersedes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
)

from tierload.functions.columns import create_local_df
from tierload.loads.quarantine import LOAD_ID
from tierload.naming import SOURCE_FILE
from tierload.operators.audit_columns import LoadTimestamp, stamp_load_time
from tierload.operators.latest import latest_per_key
from tierload.operators.skew import join_lookup
from tierload.session import get_listing_settings, session_settings
from tierload.targets.base import FileTarget

# A batch is closed once it reaches either limit. This bounds driver memory and the amount of
# data rewritten when one of its files is redelivered.
FILES_PER_BATCH = 10_000
BYTES_PER_FILE_BATCH = 256 * 2**30

FILE_VERSION_SCHEMA = f"{SOURCE_FILE} string, n_bytes bigint, modified_micros bigint"
FILE_SPAN_SCHEMA = f"{SOURCE_FILE} string, lo timestamp_ntz, hi timestamp_ntz"
FILE_BATCH_PREFIX = "files_"

_PART_FILE_PATTERN = r"(\.(?:json|jsonl|csv|txt))/[^/]+\z"


@dataclass(frozen=True)
class FileBatch:
    """Files loaded together with `name` as their `load_id`, as rows from `FileLedger.compare`."""

    name: str
    files: list[Row]

    def write(self, df: DataFrame, target: FileTarget) -> None:
        """Write `df` and delete all rows loaded from earlier versions of these files.

        The target's last partition column must be `load_id`. Only this batch's partitions and
        those containing earlier versions are overwritten, so the write is idempotent.
        """
        target.create(df.schema)
        if prior_load_ids := {file[LOAD_ID] for file in self.files} - {None}:
            file_names = [(file[SOURCE_FILE],) for file in self.files]
            superseded_df = create_local_df(
                target.spark, file_names, f"{SOURCE_FILE} string"
            )
            existing_df = target.read().filter(col(LOAD_ID).isin(prior_load_ids))
            retained_df = join_lookup(
                existing_df, superseded_df, SOURCE_FILE, "anti", len(file_names)
            )
            df = df.unionByName(retained_df)
        affected_partitions = [
            p
            for p in target.partitions()
            if p[-1] in prior_load_ids or p[-1] == self.name
        ]
        target.replace_partitions(df, also_clear=affected_partitions, regroup=False)


class FileLedger:
    """The append-only `<name>_file_ledger` table. A file's latest entry takes precedence.

    New entries use `loaded_at` as their load timestamp.
    """

    def __init__(self, target: FileTarget, loaded_at: LoadTimestamp = None) -> None:
        self._spark = target.spark
        self._loaded_at = loaded_at
        self.table = target.companion("file_ledger", [LOAD_ID])

    def compare(self, landing_path: str) -> DataFrame:
        """Return one row per file under `landing_path` or in the ledger, without opening any file.

        Files that still exist have a `path` and version, and `is_due` marks those to process.
        Previously ingested files have their `load_id` and any recorded time range, `lo` to `hi`.
        Stage the result before loading.
        """
        self.table.create(self._entries(FileBatch("", [])).schema)
        ingested_df = latest_per_key(self.table.read(), SOURCE_FILE, LOAD_ID).filter(
            "n_bytes IS NOT NULL"
        )
        version = struct("n_bytes", "modified_micros")
        ingested_df = ingested_df.select(
            SOURCE_FILE, version.alias("known"), "lo", "hi", LOAD_ID
        )
        is_new_version = isnotnull("path") & ~version.eqNullSafe(col("known"))
        key_window = Window.partitionBy(
            regexp_replace(SOURCE_FILE, _PART_FILE_PATTERN, "$1")
        )
        is_due = is_new_version | (
            isnull("path") & bool_or(is_new_version).over(key_window)
        )
        files_df = self._list(landing_path).join(ingested_df, SOURCE_FILE, "full")
        return files_df.withColumn("is_due", is_due).drop("known")

    def intakes(self, comparison_df: DataFrame) -> Iterator[FileBatch]:
        """Yield pending files in bounded batches. The name of an unrecorded batch is reused."""
        used_numbers = (
            int(name.removeprefix(FILE_BATCH_PREFIX))
            for (name,) in self.table.partitions()
        )
        chunks = iter_file_chunks(comparison_df.filter("is_due"))
        for number, files in enumerate(chunks, max(used_numbers, default=0) + 1):
            yield FileBatch(f"{FILE_BATCH_PREFIX}{number:012}", files)

    def record(self, batch: FileBatch, spans: DataFrame | None = None) -> None:
        """Record a loaded batch in one ledger file, with each source file's min and max time."""
        self.table.replace_partitions(
            self._entries(batch, spans).coalesce(1), regroup=False
        )

    def _entries(self, batch: FileBatch, spans: DataFrame | None = None) -> DataFrame:
        versions = [
            (file[SOURCE_FILE], file.n_bytes, file.modified_micros)
            for file in batch.files
        ]
        spans = (
            create_local_df(self._spark, [], FILE_SPAN_SCHEMA)
            if spans is None
            else spans
        )
        entries_df = create_local_df(self._spark, versions, FILE_VERSION_SCHEMA).join(
            spans, SOURCE_FILE, "left"
        )
        return stamp_load_time(entries_df, self._loaded_at).withColumn(
            LOAD_ID, lit(batch.name)
        )

    def _list(self, landing_path: str) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        with session_settings(self._spark, get_listing_settings(self._spark)):
            return reader.load(landing_path).selectExpr(
                "path",
                f"_metadata.file_path AS {SOURCE_FILE}",
                "length AS n_bytes",
                "unix_micros(modificationTime) AS modified_micros",
            )


def iter_file_chunks(files_df: DataFrame) -> Iterator[list[Row]]:
    """Yield the rows of a staged comparison in chunks bounded by file count and total size."""
    chunk, n_bytes = [], 0
    for file in files_df.toLocalIterator():
        chunk.append(file)
        n_bytes += file.n_bytes or 0
        if len(chunk) >= FILES_PER_BATCH or n_bytes >= BYTES_PER_FILE_BATCH:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def get_escaped_paths(files: list[Row]) -> list[str]:
    """Return the paths of files that still exist, escaped because Spark treats paths as globs."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files if file.path
    ]
