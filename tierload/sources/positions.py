"""Compute each line's byte offset in files that are read in parallel.

A task sees only its own split, so it computes running totals within that split. Totals from earlier
splits are added afterwards. This reads the files once and does not require shuffling the lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when, xxhash64

from tierload.functions.columns import create_local_df
from tierload.naming import LINE_ID, SOURCE_FILE
from tierload.operators.skew import join_lookup, repartition_for_parallelism
from tierload.sources.files import scan_files
from tierload.storage import Staging

LINE_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

BYTE_ORDER_MARK_SIZE = 3


def locate_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    staging: Staging,
    counted: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Recursively read all lines under `paths` as `source_file`, `line_id` and `body`.

    `line_id` is the line's byte offset in the decompressed file. Together with `source_file`, it is
    a stable key regardless of how the file is split into tasks. Each entry in `counted` is a
    numeric expression over `body` and adds a column with its sum over the file's preceding lines.
    """
    counted = {LINE_ID: octet_length("body") + 1, **(counted or {})}
    columns = [SOURCE_FILE, *counted, "body"]
    if not paths:
        totals_ddl = ", ".join(f"{name} bigint" for name in counted)
        return create_local_df(
            spark, [], f"{SOURCE_FILE} string, {totals_ddl}, body string"
        )
    df = scan_files(
        spark, paths, "text", "body string", options=LINE_READ_OPTIONS
    ).select(
        col("_metadata.file_path").alias(SOURCE_FILE),
        col("_metadata.file_block_start").alias("split"),
        "_metadata.file_size",
        col("body").cast("binary"),
        *(expr.cast("bigint").alias(f"own_{name}") for name, expr in counted.items()),
    )
    df = staging.keep(_add_split_running_totals(df, list(counted)))
    offsets_df = _compute_split_offsets(df, list(counted))
    if n_offsets := offsets_df.count():
        df = join_lookup(
            df, offsets_df, [SOURCE_FILE, "split"], at_most=n_offsets
        ).withColumns(
            {name: F.expr(f"{name} + coalesce(carried_{name}, 0)") for name in counted}
        )
    return repartition_for_parallelism(
        df.withColumn("body", col("body").cast("string")).select(columns)
    )


def _add_split_running_totals(df: DataFrame, names: list[str]) -> DataFrame:
    """Add exclusive running totals per split, relying on each task reading its lines in order."""

    # This closure does not reference tierload, so executors do not need the package installed.
    def add_running_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split_id, totals = None, {}
        for batch in batches:
            runs = pc.run_end_encode(batch["split_id"])
            start = 0
            for split_id, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                if split_id != current_split_id:
                    current_split_id = split_id
                    totals = dict.fromkeys(names, 0)
                chunk = batch.slice(start, end - start).drop_columns(["split_id"])
                start = end
                for name in names:
                    cumsum = pc.cumulative_sum(chunk[f"own_{name}"], start=totals[name])
                    chunk = chunk.append_column(
                        name, pc.subtract(cumsum, chunk[f"own_{name}"])
                    )
                    totals[name] = cumsum[-1].as_py()
                yield chunk

    schema = df.withColumns(
        {name: col(f"own_{name}") for name in names}
    ).schema.toNullable()
    keyed_df = df.withColumn("split_id", xxhash64(SOURCE_FILE, "split"))
    return keyed_df.mapInArrow(add_running_totals, schema)


def _compute_split_offsets(df: DataFrame, names: list[str]) -> DataFrame:
    """Return the totals preceding each split in its file, omitting splits at byte offset zero."""
    file_window = Window.partitionBy(SOURCE_FILE)
    preceding_splits = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        name: coalesce(F.sum(name).over(preceding_splits), lit(0)) for name in names
    }
    # Spark silently strips a byte order mark (BOM). Detect it by comparing the total line length
    # with the file size, allowing for a missing trailing newline.
    missing_bytes = col("file_size") - F.sum(LINE_ID).over(file_window)
    has_bom = missing_bytes.between(BYTE_ORDER_MARK_SIZE - 1, BYTE_ORDER_MARK_SIZE)
    offsets[LINE_ID] += when(has_bom, BYTE_ORDER_MARK_SIZE).otherwise(0)
    return (
        df.groupBy(SOURCE_FILE, "split", "file_size")
        .agg(*(F.sum(f"own_{name}").alias(name) for name in names))
        .select(
            SOURCE_FILE,
            "split",
            *(offsets[name].alias(f"carried_{name}") for name in names),
        )
        .filter(f"carried_{LINE_ID} > 0")
    )
