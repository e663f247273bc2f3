"""Synchronization of a raw table and its quarantine with the files in a landing zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierload.errors import LoadRefused
from tierload.functions.dates import utc_now
from tierload.functions.times import TimeLike
from tierload.loads.basic import prepare
from tierload.loads.file_ledger import FileLedger, get_escaped_paths
from tierload.loads.quarantine import LOAD_ID, Quarantine, to_quarantine_entries
from tierload.naming import LINE_ID, SOURCE_FILE
from tierload.sources.lines import ParsedLines
from tierload.sources.positions import locate_lines
from tierload.storage import Staging
from tierload.targets.base import FileTarget


def sync_landed_files(
    target: FileTarget,
    landing_path: str,
    parse: Callable[[DataFrame], ParsedLines],
    loaded_at: TimeLike | None = None,
) -> int:
    """Ingest only new or redelivered files, and return the number of files loaded.

    `parse` converts lines to records. Records go to the target, which is partitioned by `load_id`,
    and malformed lines to its quarantine, each with its `source_file` and byte offset (`line_id`).
    A redelivered file replaces all its earlier rows and rejects, including replayed lines.

    The ledger is written last, so an interrupted run is completed by the next one.
    """
    if target.table.partition_columns[-1:] != (LOAD_ID,):
        raise LoadRefused(
            f"the last partition column of {target.table} must be {LOAD_ID}"
        )
    spark, loaded_at = target.spark, utc_now() if loaded_at is None else loaded_at
    ledger = FileLedger(target, loaded_at)
    quarantine = Quarantine.beside(target)
    n_files = 0

    def build_outputs(
        parsed: ParsedLines, load_name: str
    ) -> list[tuple[DataFrame, FileTarget]]:
        valid_df = parsed.records(SOURCE_FILE, LINE_ID).withColumn(
            LOAD_ID, lit(load_name)
        )
        rejected_df = to_quarantine_entries(parsed.rejects(), load_name)
        return [
            (prepare(valid_df, target, loaded_at), target),
            (rejected_df, quarantine.target),
        ]

    with Staging(spark) as staging:
        for batch in ledger.intakes(staging.keep(ledger.compare(landing_path))):
            paths = get_escaped_paths(batch.files)
            with Staging(spark) as batch_staging:
                parsed = parse(locate_lines(spark, paths, batch_staging)).staged(
                    batch_staging
                )
                for df, table in build_outputs(parsed, batch.name):
                    batch.write(df, table)
            ledger.record(batch)
            n_files += len(paths)
        if not target.exists():
            for df, table in build_outputs(parse(locate_lines(spark, [], staging)), ""):
                table.create(df.schema)
    return n_files
