"""Structured Streaming loads.

Each micro-batch is applied by an idempotent load, which gives exactly-once results when Spark
replays the in-progress batch after a restart. No watermarks are used, so late-arriving rows are
never dropped.
"""

from tierload.streaming.loads import (
    stream_distinct_rows,
    stream_json_lines,
    stream_landed_files,
    stream_period_loads,
    stream_scd_type1,
    stream_scd_type2,
    stream_totals,
)
from tierload.streaming.runtime import Progress, watch_files, watch_lines

__all__ = [
    "Progress",
    "stream_distinct_rows",
    "stream_json_lines",
    "stream_landed_files",
    "stream_period_loads",
    "stream_scd_type1",
    "stream_scd_type2",
    "stream_totals",
    "watch_files",
    "watch_lines",
]
