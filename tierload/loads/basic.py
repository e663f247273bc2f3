"""Basic loads: table creation, append, full refresh and partition overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierload.loads.carry_over import recover_carry_over
from tierload.naming import LOAD_STAMP
from tierload.operators.audit_columns import LoadTimestamp, stamp_load_time
from tierload.operators.schemas import find_new_fields
from tierload.targets.base import FileTarget, Target


def prepare(
    batch: DataFrame, target: Target, loaded_at: LoadTimestamp = None
) -> DataFrame:
    """Add the load timestamp and partition month, and align the batch with the target schema.

    Also recovers the target from any earlier failed load.
    """
    recover_carry_over(target)
    return target.fit(stamp_load_time(batch, loaded_at))


def ensure_table(batch: DataFrame, target: Target) -> None:
    """Create an empty target with the prepared batch's schema, if it does not exist."""
    if not target.exists():
        target.create(prepare(batch, target).schema)


def add_new_columns(batch: DataFrame, target: FileTarget) -> list[str]:
    """Add the batch's new columns to the target schema and return their names.

    No files are rewritten. An otherwise incompatible batch is rejected and the target is unchanged.
    """
    fields = find_new_fields(batch.schema, target.schema()) if target.exists() else []
    names = [field.name for field in fields]
    if fields:
        prepare(batch.drop(*names), target)
        target.add_columns(fields)
    return names


def append_rows(
    batch: DataFrame, target: Target, loaded_at: LoadTimestamp = None
) -> None:
    """Append the batch to the target, matching columns by name."""
    target.append(prepare(batch, target, loaded_at))


def copy_rows(source_df: DataFrame, target: Target) -> None:
    """Append rows from another table, preserving their load timestamps."""
    append_rows(source_df, target, col(LOAD_STAMP))


def load_snapshot(
    batch: DataFrame, target: Target, loaded_at: LoadTimestamp = None
) -> None:
    """Fully refresh the target by overwriting it with the batch, without deduplicating.

    The batch may be derived from the target. An empty batch leaves the target empty.
    """
    target.replace_all(prepare(batch, target, loaded_at))


def load_partitions(
    batch: DataFrame, target: FileTarget, loaded_at: LoadTimestamp = None
) -> None:
    """Overwrite only the partitions present in the batch (dynamic partition overwrite).

    Null is a valid partition value, and empty strings are treated as null.
    """
    target.replace_partitions(prepare(batch, target, loaded_at))
