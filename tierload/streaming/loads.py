"""Structured Streaming versions of the load strategies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierload.errors import LoadRefused
from tierload.functions.columns import all_of, any_of, column, create_local_df
from tierload.functions.times import literal
from tierload.loads.basic import append_rows, ensure_table, load_snapshot, prepare
from tierload.loads.by_key import upsert_by_key
from tierload.loads.dimensions import Dimension, scd_type1, scd_type2
from tierload.loads.file_ledger import FILES_PER_BATCH, get_escaped_paths
from tierload.loads.period import load_periods
from tierload.loads.quarantine import Quarantine
from tierload.naming import MICRO_BATCH, quote
from tierload.operators.audit_columns import LoadTimestamp
from tierload.operators.periods import find_period
from tierload.operators.schemas import conform_to_schema
from tierload.operators.skew import fits_broadcast, join_lookup
from tierload.sources.lines import ParsedLines, parse_json_lines
from tierload.sources.positions import locate_lines
from tierload.storage import Staging
from tierload.streaming.runtime import Progress, watch_files, watch_paths
from tierload.targets.base import FileTarget, Target
from tierload.targets.patched import PatchedTable


def stream_json_lines(
    lines: DataFrame,
    schema: StructType,
    target: FileTarget,
    progress: Progress,
    columns: Sequence[str] | None = None,
) -> StreamingQuery:
    """Parse a stream of JSON lines, append valid records and quarantine malformed ones.

    The target must be partitioned, usually by month, and each row is tagged with its
    `micro_batch`. `columns` selects the schema fields to store. Quarantined lines have no ID and
    cannot be repaired; use `stream_landed_files` if that is needed.
    """
    write_batch = _create_batch_writer(schema, target, columns)
    parsed_df = parse_json_lines(lines, schema).lines
    return progress.start(
        parsed_df, lambda df, batch_id: write_batch(ParsedLines(df), batch_id)
    )


def stream_landed_files(
    landing_dir: str,
    schema: StructType,
    target: FileTarget,
    progress: Progress,
    columns: Sequence[str] | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load the JSON Lines files under `landing_dir`, recording each malformed line's byte offset.

    Works like `stream_json_lines`, but the offsets let `mend_lines` and `replay_lines` process the
    quarantine between runs. The stream contains only file paths, at most `max_files` per trigger,
    and each micro-batch reads its own files.
    """
    if max_files < 1:
        raise ValueError("a micro-batch must take at least one file")
    spark = target.spark
    write_batch = _create_batch_writer(schema, target, columns)

    def process_batch(paths_df: DataFrame, batch_id: str) -> None:
        with Staging(spark) as staging:
            lines = locate_lines(spark, get_escaped_paths(paths_df.collect()), staging)
            write_batch(parse_json_lines(lines, schema).staged(staging), batch_id)

    return progress.start(watch_paths(spark, landing_dir, max_files), process_batch)


def _create_batch_writer(
    schema: StructType, target: FileTarget, columns: Sequence[str] | None
) -> Callable[[ParsedLines, str], None]:
    """Create the target and return a function that writes one micro-batch of parsed lines."""
    if not target.table.partition_columns:
        raise LoadRefused(
            f"{target.table} must be partitioned, so that a replay can repair it"
        )
    quarantine = Quarantine.beside(target)

    def build_output(batch: ParsedLines, batch_id: str) -> DataFrame:
        valid_df = batch.records().select(*map(quote, columns or schema.names))
        return valid_df.withColumn(MICRO_BATCH, lit(batch_id))

    def write_batch(batch: ParsedLines, batch_id: str) -> None:
        quarantine.put_lines(batch.rejects(), batch_id)
        _append_idempotently(
            prepare(build_output(batch, batch_id), target), target, batch_id
        )

    empty_batch = parse_json_lines(
        create_local_df(target.spark, [], "body string"), schema
    )
    ensure_table(build_output(empty_batch, ""), target)
    return write_batch


def _append_idempotently(df: DataFrame, target: FileTarget, batch_id: str) -> None:
    """Append a micro-batch whose rows are already tagged with `batch_id`.

    Only the latest micro-batch can be replayed, which is detected with a marker file. On replay,
    its partitions are rewritten without the rows from the previous attempt.
    """
    target.create(df.schema)
    if target.note(MICRO_BATCH) != batch_id:
        target.leave_note(MICRO_BATCH, batch_id)
        target.append(df)
        return
    partition_columns = target.table.partition_columns
    partition_filter = any_of(
        all_of(
            column(name).eqNullSafe(literal(partition[name]))
            for name in partition_columns
        )
        for partition in df.select(*map(quote, partition_columns)).distinct().collect()
    )
    retained_df = target.read().filter(
        partition_filter & ~col(MICRO_BATCH).eqNullSafe(batch_id)
    )
    target.replace_partitions(retained_df.union(df))


def stream_period_loads(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    batch_column: str,
    target: FileTarget,
    progress: Progress,
    loaded_at: LoadTimestamp = None,
) -> StreamingQuery:
    """Run period loads for Parquet batches arriving in `source_dir`, quarantining undated rows.

    Incoming rows are stored in `<name>_arrivals`, partitioned by batch. Batches with new rows, and
    all later batches, are reloaded in full from there, so the result matches an in-order load even
    if a batch's files span micro-batches or arrive out of order. Earlier batches are not read.
    """
    batch_col = column(batch_column)
    arrivals = target.companion("arrivals", [batch_column])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _append_idempotently(
            arrivals.fit(batch_df.withColumn(MICRO_BATCH, lit(batch_id))),
            arrivals,
            batch_id,
        )
        min_batch = batch_df.agg(F.min(batch_col)).first()[0]
        pending_df = (
            arrivals.read()
            .filter(batch_col >= literal(min_batch))
            .select(*map(quote, schema.names))
        )
        load_periods(
            pending_df,
            target,
            batch_column,
            loaded_at,
            quarantine=Quarantine.beside(target),
        )

    return progress.start(watch_files(spark, source_dir, schema), process_batch)


def stream_distinct_rows(
    df: DataFrame, arrival_column: str, target: Target, progress: Progress
) -> StreamingQuery:
    """Deduplicate and append rows, storing each row's first arrival as `first_<arrival_column>`.

    Rows are deduplicated against the target, so duplicates are detected however late they arrive
    and no state accumulates on the executors. Duplicates always fall in the same month, so only
    the months of the incoming rows are scanned.
    """
    dedup_columns = [name for name in df.columns if name != arrival_column]

    def process_batch(batch_df: DataFrame, _: str) -> None:
        first_arrival = F.min(column(arrival_column)).alias(f"first_{arrival_column}")
        new_df = batch_df.groupBy(*map(quote, dedup_columns)).agg(first_arrival)
        if target.exists():
            new_df = join_lookup(
                new_df,
                _find_duplicate_candidates(batch_df, target, dedup_columns),
                dedup_columns,
                "anti",
            )
        append_rows(new_df, target)

    return progress.start(df, process_batch)


def _find_duplicate_candidates(
    batch_df: DataFrame, target: Target, dedup_columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the target rows matching the batch, small enough to compare exactly."""
    period_column = target.table.period_column
    quoted_columns = list(map(quote, dedup_columns))
    period = find_period(batch_df, period_column, target.table.month_zone)
    target_df = target.read_months(
        [*period.months, None] if period.n_undated else period.months
    )
    period_filter = (
        period.replaces(target_df, period_column) | column(period_column).isNull()
    )
    target_df = target_df.filter(period_filter).select(*quoted_columns)
    if not fits_broadcast(period.n_rows):
        return target_df
    row_hash = xxhash64(*quoted_columns)
    conformed_df = conform_to_schema(batch_df.select(*quoted_columns), target_df.schema)
    hashes_df = conformed_df.select(row_hash.alias("_digest")).distinct()
    target_df = target_df.withColumn("_digest", row_hash)
    return join_lookup(
        target_df, hashes_df, "_digest", "semi", at_most=period.n_rows
    ).drop("_digest")


def stream_totals(
    totals: DataFrame, key: Sequence[str], target: Target, progress: Progress
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation grouped by `key`.

    Running totals are held in the streaming state and overwrite the stored values rather than
    incrementing them. If the target has a period column, only changed groups are upserted into
    their months. Otherwise it is assumed to be small enough for a full refresh.
    """
    if target.table.period_column is None:
        return progress.start(
            totals, lambda df, _: load_snapshot(df, target), "complete"
        )
    return progress.start(
        totals, lambda df, _: upsert_by_key(df, target, key), "update"
    )


def stream_scd_type1(
    changes: DataFrame,
    target: FileTarget | PatchedTable,
    dimension: Dimension,
    progress: Progress,
) -> StreamingQuery:
    """Apply a change stream to an SCD Type 1 dimension, quarantining undated changes."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        scd_type1(batch_df, target, dimension, Quarantine.beside(target), batch_id)

    return progress.start(changes, process_batch)


def stream_scd_type2(
    changes: DataFrame,
    history: FileTarget | PatchedTable,
    dimension: Dimension,
    progress: Progress,
) -> StreamingQuery:
    """Apply a change stream to an SCD Type 2 dimension, quarantining undated changes."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        scd_type2(batch_df, history, dimension, Quarantine.beside(history), batch_id)

    return progress.start(changes, process_batch)
