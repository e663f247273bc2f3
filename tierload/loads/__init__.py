"""Load strategies. Each takes a batch and a target, and is safe to retry after any failure.

The exceptions are `append_rows` and `append_documents`, which are not idempotent and append the
batch on every call. Concurrent writes to a table are not supported.
"""

from tierload.loads.archive import archive_months, copy_to_archive
from tierload.loads.backlog import load_backlog
from tierload.loads.basic import (
    add_new_columns,
    append_rows,
    copy_rows,
    ensure_table,
    load_partitions,
    load_snapshot,
)
from tierload.loads.by_key import erase_by_key, upsert_by_key
from tierload.loads.compaction import compact_partitions
from tierload.loads.dependencies import RunLog
from tierload.loads.dimensions import (
    Dimension,
    key_buckets,
    scd_type1,
    scd_type2,
    scd_type2_from_extracts,
)
from tierload.loads.exports import land_yesterday
from tierload.loads.incremental import extract_increment, reload_late_months
from tierload.loads.inferred import append_documents, load_inferred
from tierload.loads.journal import Journal
from tierload.loads.landed_files import sync_landed_files
from tierload.loads.mirror import mirror_changed_months
from tierload.loads.period import load_period, load_period_widening, load_periods
from tierload.loads.quarantine import Quarantine
from tierload.loads.replay import mend_lines, replay_lines
from tierload.loads.runner import Strategy, TableLoad, run_loads
from tierload.loads.screening import screened_extract
from tierload.loads.surrogate_keys import Star

__all__ = [
    "Dimension",
    "Journal",
    "Quarantine",
    "RunLog",
    "Star",
    "Strategy",
    "TableLoad",
    "add_new_columns",
    "append_documents",
    "append_rows",
    "archive_months",
    "compact_partitions",
    "copy_rows",
    "copy_to_archive",
    "ensure_table",
    "erase_by_key",
    "extract_increment",
    "key_buckets",
    "land_yesterday",
    "load_backlog",
    "load_inferred",
    "load_partitions",
    "load_period",
    "load_period_widening",
    "load_periods",
    "load_snapshot",
    "mend_lines",
    "mirror_changed_months",
    "reload_late_months",
    "replay_lines",
    "run_loads",
    "scd_type1",
    "scd_type2",
    "scd_type2_from_extracts",
    "screened_extract",
    "sync_landed_files",
    "upsert_by_key",
]
