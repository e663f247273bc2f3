"""Extract landed lines by time range, using min/max statistics to skip files.

File names do not reliably indicate event times: object keys may be wrong and records may arrive
late. Each version of a file is therefore scanned once when first seen, and its minimum and maximum
time are recorded in the file ledger. Later extracts read it only if their time range overlaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import TimestampNTZType

from tierload.functions.columns import create_empty_df
from tierload.functions.times import TimeLike, convert_time
from tierload.loads.file_ledger import FileLedger, iter_file_chunks, get_escaped_paths
from tierload.loads.quarantine import Quarantine, to_quarantine_entries
from tierload.naming import CREATED_AT, SOURCE_FILE
from tierload.operators.time_range import within
from tierload.operators.unions import union_many
from tierload.sources.lines import ParsedLines, scan_lines
from tierload.sources.positions import locate_lines
from tierload.storage import Staging
from tierload.targets.base import FileTarget


@contextmanager
def screened_extract(
    target: FileTarget,
    landing: str,
    parse: Callable[[DataFrame], ParsedLines],
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    time_column: str = CREATED_AT,
) -> Iterator[DataFrame]:
    """Yield the well-formed records in the time range, for use inside a `with` block.

    `parse` converts lines to records. Malformed lines go to the target's quarantine when their file
    is first seen, and are overwritten if it lands again. Only records in the range are staged.
    """
    spark = target.spark
    ledger = FileLedger(target)
    ntz_type = TimestampNTZType()
    with Staging(spark) as staging:
        schema = parse(locate_lines(spark, [], staging)).records().schema
        event_time = convert_time(
            col("record")[time_column], schema[time_column].dataType, ntz_type
        )
        in_range_record = when(within(event_time, ntz_type, start, end), col("record"))
        files = staging.keep(ledger.compare(landing))
        staged_dfs = []

        for file_batch in ledger.intakes(files):
            with Staging(spark) as raw_staging:
                lines = parse(
                    locate_lines(
                        spark, get_escaped_paths(file_batch.files), raw_staging
                    )
                ).lines
                lines = staging.keep(
                    lines.withColumns({"seen": event_time, "record": in_range_record})
                )
            rejected_df = to_quarantine_entries(
                ParsedLines(lines).rejects(), file_batch.name
            )
            file_batch.write(rejected_df, Quarantine.beside(target).target)
            time_bounds = F.min("seen").alias("lo"), F.max("seen").alias("hi")
            ledger.record(file_batch, lines.groupBy(SOURCE_FILE).agg(*time_bounds))
            staged_dfs.append(lines)

        overlaps = within(col("hi"), ntz_type, start, None) & within(
            col("lo"), ntz_type, None, end
        )
        for chunk in iter_file_chunks(
            files.filter("path IS NOT NULL AND NOT is_due").filter(overlaps)
        ):
            lines = parse(scan_lines(spark, get_escaped_paths(chunk))).lines
            staged_dfs.append(
                staging.keep(lines.select(in_range_record.alias("record")).dropna())
            )
        record_dfs = [
            df.filter("record IS NOT NULL").select("record.*") for df in staged_dfs
        ]
        yield union_many([create_empty_df(spark, schema), *record_dfs])
