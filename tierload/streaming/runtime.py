"""Streaming file sources and a `foreachBatch` runner for batch loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierload.session import get_listing_settings, session_settings
from tierload.sources.lines import LINE_READ_OPTIONS, select_line_columns
from tierload.storage import Staging


def watch_files(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files in `source_dir`, at most `max_files` files per trigger."""
    return (
        spark.readStream.schema(schema)
        .options(**_build_rate_limit_options(max_files))
        .parquet(source_dir)
    )


def watch_lines(
    spark: SparkSession, source_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from text files anywhere under `source_dir`, in the `scan_lines` format."""
    reader = spark.readStream.format("text").options(
        **LINE_READ_OPTIONS, **_build_rate_limit_options(max_files)
    )
    with session_settings(spark, get_listing_settings(spark)):
        return select_line_columns(reader.load(source_dir))


def watch_paths(spark: SparkSession, source_dir: str, max_files: int) -> DataFrame:
    """Stream the `path` of each non-empty file under `source_dir` without opening it."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**_build_rate_limit_options(max_files))
    )
    with session_settings(spark, get_listing_settings(spark)):
        return reader.load(source_dir, recursiveFileLookup="true").select("path")


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and run settings for a streaming query.

    `every` is the trigger interval, such as "5 minutes". If unset, the query processes all
    available data and stops, which suits scheduled jobs. `state_partitions` sets the number of
    state store partitions for an aggregation when the query first starts.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its unique ID.

        An ID repeats only on replay. Each micro-batch is staged first because loads read it more
        than once, which would recompute the streaming plan, and because they should run in the
        caller's session with adaptive query execution.
        """
        spark = df.sparkSession

        def stage_and_process(batch_df: DataFrame, epoch_id: int) -> None:
            # Epoch IDs restart with a new checkpoint, so prefix them with the unique query ID.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with Staging(spark) as staging:
                process_batch(staging.keep(batch_df), f"{query_id[:8]}_{epoch_id:08d}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).foreachBatch(stage_and_process)
        settings = get_listing_settings(spark)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query captures the session settings when it starts.
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


def _build_rate_limit_options(max_files: int | None) -> dict[str, str]:
    # By default, Spark ignores files more than a week older than the newest file.
    options = {"maxFileAge": "36500d"}
    return {**options, "maxFilesPerTrigger": str(max_files)} if max_files else options
