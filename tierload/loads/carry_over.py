"""Temporary backup of the rows that a period load retains while overwriting their partitions.

Spark overwrites a partition by deleting its directory and then moving the new one in. If the
application crashes between the two steps, the batch can be reloaded, but existing rows outside its
time range have no other copy. On an object store, where a move is a copy, this can take minutes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from tierload.functions.columns import create_empty_df
from tierload.operators.distinct import distinct_rows
from tierload.operators.schemas import find_new_fields
from tierload.operators.unions import union_by_name
from tierload.targets.base import FileTarget, Target

logger = logging.getLogger(__name__)


def recover_carry_over(target: Target) -> None:
    """Restore the rows backed up by a failed period load. Every load calls this first.

    Restoring them later would reintroduce rows that intervening loads have deleted.
    """
    if isinstance(target, FileTarget) and target.table.period_column:
        CarryOverTable(target).restore()


class CarryOverTable:
    """The `<name>_carry_over` backup table. Empty unless a load is in progress or has failed."""

    def __init__(self, target: FileTarget) -> None:
        self._target = target
        name = f"{target.table.name}_carry_over"
        self._copy = target.with_table(replace(target.table, name=name))

    @contextmanager
    def holding(self, retained_df: DataFrame) -> Iterator[None]:
        """Back up the rows on entry, and clear the backup only if the block succeeds."""
        if self._copy.exists() and (
            fields := find_new_fields(retained_df.schema, self._copy.schema())
        ):
            self._copy.add_columns(fields)
        self._copy.replace_partitions(self._copy.fit(retained_df), regroup=False)
        yield
        self._release()

    def restore(self) -> None:
        """Restore a failed load's backup, regardless of the state of its month partitions."""
        months = self._copy.months() if self._copy.exists() else set()
        if not months:
            return
        logger.warning(
            "%s: restoring the rows that an earlier load kept", self._target.table
        )
        combined_df = union_by_name(
            [self._target.read_months(months), self._copy.read()]
        )
        self._target.replace_months(distinct_rows(combined_df), months)
        self._release()

    def _release(self) -> None:
        self._copy.replace_all(create_empty_df(self._copy.spark, self._copy.schema()))
