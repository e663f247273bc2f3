"""Replay quarantined lines after they are repaired or the schema is updated to accept them.

A line is identified by `source_file` and `line_id`. For a landed file, the ID is the byte offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, xxhash64
from pyspark.sql.types import StructType

from tierload.functions.dates import utc_now
from tierload.functions.times import TimeLike, to_naive_utc, time_literal
from tierload.loads.basic import append_rows
from tierload.loads.quarantine import LINE, LOAD_ID, Quarantine
from tierload.naming import LINE_ID, LOAD_STAMP, MICRO_BATCH, SOURCE_FILE, quote
from tierload.operators.skew import join_lookup
from tierload.sources.lines import parse_json_lines
from tierload.storage import Staging
from tierload.targets.base import FileTarget

LINE_KEY_COLUMNS = [SOURCE_FILE, LINE_ID]

# Name of the quarantine's metadata note that lists the load timestamps of unfinished replays.
UNFINISHED_REPLAYS = "unfinished_replays"


def mend_lines(quarantine: Quarantine, repairs: DataFrame) -> None:
    """Update the `body` of each quarantined line that has a match in `repairs`.

    `repairs` has one row per line, keyed by `line_id`, plus `source_file` unless IDs are unique
    across files. Repairs with no matching quarantined line are ignored.
    """
    join_keys = [name for name in LINE_KEY_COLUMNS if name in repairs.columns]
    updates_df = repairs.select(*join_keys, col("body").alias("_mended"))
    entries = quarantine.entries(LINE).join(updates_df, join_keys, "left")
    repaired_df = entries.withColumn("body", coalesce("_mended", "body")).drop(
        "_mended"
    )
    quarantine.target.replace_partitions(quarantine.target.fit(repaired_df))


def replay_lines(
    quarantine: Quarantine,
    schema: StructType,
    target: FileTarget,
    columns: Sequence[str],
    loaded_at: TimeLike | None = None,
) -> int:
    """Append the quarantined JSON lines that now parse, then remove only those from quarantine.

    Writes `columns`, plus the source file, line ID and load ID if the target has those columns. A
    line quarantined by several loads is written once. In a streaming table, a line is assigned to
    the micro-batch that quarantined it. Returns the number of lines removed.

    The target is read only after an interrupted replay, filtered to that replay's load timestamp,
    to skip rows already written. Use a unique `loaded_at` unless the target stores line IDs.
    """
    loaded_at = utc_now() if loaded_at is None else to_naive_utc(loaded_at)
    entries = quarantine.entries(LINE).withColumn("_digest", xxhash64("body"))
    entry_keys = [*LINE_KEY_COLUMNS, "_digest"]
    latest_load_id = F.max(LOAD_ID).alias(LOAD_ID)
    deduped_df = (
        entries.dropna(subset=LINE_ID).groupBy(*entry_keys, "body").agg(latest_load_id)
    )
    lines = deduped_df.union(entries.filter(isnull(LINE_ID)).select(deduped_df.columns))
    with Staging(target.spark) as staging:
        records = staging.keep(
            parse_json_lines(lines, schema).records(*entry_keys, LOAD_ID)
        )
        n_lines, n_from_files = records.agg(count("*"), count(SOURCE_FILE)).first()
        if n_lines:
            default_columns = [SOURCE_FILE] * bool(n_from_files) + [
                LINE_ID,
                *target.table.partition_by,
            ]
            target_columns = (
                target.schema().names if target.exists() else default_columns
            )
            lineage_columns = [
                name
                for name in (*LINE_KEY_COLUMNS, LOAD_ID, MICRO_BATCH)
                if name in target_columns
            ]
            replay_df = records.withColumn(MICRO_BATCH, col(LOAD_ID))
            replay_df = replay_df.select(*lineage_columns, *map(quote, columns))

            timestamps = (quarantine.target.note(UNFINISHED_REPLAYS) or "").splitlines()
            if timestamps and target.exists():
                replay_df = staging.keep(
                    _exclude_stored_rows(replay_df, target, timestamps)
                )
            quarantine.target.leave_note(
                UNFINISHED_REPLAYS, "\n".join([*timestamps, str(loaded_at)])
            )
            append_rows(replay_df, target, loaded_at)

            remaining_df = join_lookup(
                entries, records.select(entry_keys), entry_keys, "anti", n_lines
            )
            line_partitions = [
                p for p in quarantine.target.partitions() if p[0] == LINE
            ]
            quarantine.target.replace_partitions(
                remaining_df.drop("_digest"), also_clear=line_partitions
            )
    quarantine.target.leave_note(UNFINISHED_REPLAYS, "")
    return n_lines


def _exclude_stored_rows(
    df: DataFrame, target: FileTarget, timestamps: list[str]
) -> DataFrame:
    existing_df = target.read()
    ts_literals = [
        time_literal(ts, existing_df.schema[LOAD_STAMP].dataType) for ts in timestamps
    ]
    existing_df = existing_df.filter(col(LOAD_STAMP).isin(ts_literals))
    if LINE_ID not in df.columns:
        return df.exceptAll(existing_df.select(*map(quote, df.columns)))
    join_keys = [name for name in LINE_KEY_COLUMNS if name in df.columns]
    return join_lookup(df, existing_df.select(join_keys), join_keys, "anti")
