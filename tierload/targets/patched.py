"""Merge-on-read tables that store changed rows as patches and compact them later."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tierload.errors import LoadRefused
from tierload.functions.columns import all_of, column, one_of
from tierload.naming import quote
from tierload.operators.distinct import comparable_columns
from tierload.operators.latest import latest_per_key
from tierload.operators.skew import fits_broadcast, join_lookup
from tierload.targets.base import FileTarget, Month

PATCH = "patch_no"
IS_DELETED = "is_deleted_by_patch"
KEY_METADATA_NAME = "key"


class PatchedTable:
    """A `base` table with one row per key, plus patches stored in `<name>_patches`.

    A patch contains only the rows a load upserted or deleted, and is applied atomically. `read`
    merges the patches with the base table, which is not shuffled as long as the patches are small.
    Reading the base table directly returns its state as of the last compaction (`fold`).

    Compaction runs when there are more than `max_patches` patches, or when they are too large to
    broadcast and also exceed the fraction `max_share` of the base row count. This amortizes
    rewrites over many batches. A row's partition must be determined by its key.
    """

    def __init__(
        self, base: FileTarget, max_patches: int = 32, max_share: float = 0.1
    ) -> None:
        self.base = base
        self.spark = base.spark
        self.table = base.table
        self.max_patches = max_patches
        self.max_share = max_share
        self.patches = base.companion("patches", [PATCH])

    @classmethod
    def around(cls, target: FileTarget | PatchedTable) -> PatchedTable:
        """Return a `PatchedTable` as is, or wrap any other target to compact after every patch."""
        return (
            target if isinstance(target, PatchedTable) else cls(target, max_patches=0)
        )

    def companion(self, suffix: str, partition_by: Sequence[str] = ()) -> FileTarget:
        return self.base.companion(suffix, partition_by)

    def exists(self) -> bool:
        return self.base.exists()

    def read(self, base_months: Collection[Month] | None = None) -> DataFrame:
        """Return the current rows. `base_months` prunes partitions of the base table only."""
        base_df = self._stored(base_months)
        if not self._pending():
            return base_df
        patches_df = self.patches.read()
        return self._untouched(base_df, patches_df, patches_df.count()).union(
            self._standing(patches_df)
        )

    def look_up(
        self,
        key_filter: Callable[[DataFrame], DataFrame],
        months: Collection[Month] | None = None,
    ) -> DataFrame:
        """Return the rows that `key_filter` selects by key, filtering before the merge.

        If `months` is given, it must cover all matching rows.
        """
        base_df = self._stored(months)
        if not self._pending():
            return key_filter(base_df)
        unpatched_df = base_df.withColumns({IS_DELETED: lit(False), PATCH: lit(0)})
        return self._standing(key_filter(unpatched_df.unionByName(self.patches.read())))

    def patch(
        self, old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Replace the stored rows in `old_df` with `new_df`. Unchanged rows are not written."""
        pending_patches = self._pending()
        changes_df = _compute_changes(old_df, new_df, key_columns)
        changes_df = changes_df.withColumn(
            PATCH, lit(max(pending_patches, default=0) + 1)
        )
        if not pending_patches:
            self.patches.create(changes_df.schema)
            self.patches.leave_note(KEY_METADATA_NAME, json.dumps(list(key_columns)))
        elif self._key() != list(key_columns):
            raise LoadRefused(f"{self.table} has patches by the key {self._key()}")
        self.patches.replace_partitions(changes_df, regroup=False)
        if len(pending_patches) >= self.max_patches or self._is_outgrown():
            self.fold()

    def fold(self) -> None:
        """Compact patches into the affected base partitions, then drop the patches.

        The result of `read` is unchanged. Reapplying a patch is idempotent, so an interrupted
        compaction is safe to retry.
        """
        if not self._pending():
            return
        partition_columns = self.table.partition_columns
        patches_df = self.patches.read()
        partition_exprs = [column(name).cast("string") for name in partition_columns]
        partition_counts = {
            tuple(row[:-1]): row[-1]
            for row in patches_df.groupBy(*partition_exprs).count().collect()
        }
        if not partition_columns:
            self.base.replace_all(self.read())
        elif n_patch_rows := sum(partition_counts.values()):
            is_affected = all_of(
                map(one_of, partition_exprs, map(set, zip(*partition_counts)))
            )
            unchanged_df = self._untouched(
                self.base.read().filter(is_affected), patches_df, n_patch_rows
            )
            # A broadcast join preserves partitioning, so the unchanged rows need no shuffle.
            is_broadcast = fits_broadcast(n_patch_rows)
            df = self._standing(patches_df)
            df = unchanged_df.unionByName(
                self.base.regrouped(df) if is_broadcast else df
            )
            self.base.replace_partitions(
                df, also_clear=partition_counts, regroup=not is_broadcast
            )
        self.discard_patches()

    def discard_patches(self) -> None:
        """Drop patches oldest first, so that a partial failure cannot restore stale rows."""
        for patch_number in self._pending():
            self.patches.drop_partitions([(str(patch_number),)])

    def _stored(self, months: Collection[Month] | None) -> DataFrame:
        return self.base.read() if months is None else self.base.read_months(months)

    def _is_outgrown(self) -> bool:
        n_patch_rows = self.patches.read().count()
        return (
            not fits_broadcast(n_patch_rows)
            and n_patch_rows > self.max_share * self.base.read().count()
        )

    def _untouched(
        self, base_df: DataFrame, patches_df: DataFrame, n_patch_rows: int
    ) -> DataFrame:
        key_columns = self._key()
        return join_lookup(
            base_df,
            patches_df.select(*map(quote, key_columns)),
            key_columns,
            "anti",
            n_patch_rows,
        )

    def _standing(self, patches_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(patches_df, self._key(), PATCH)
        return latest_df.filter(~col(IS_DELETED)).drop(IS_DELETED, PATCH)

    def _pending(self) -> list[int]:
        partitions = self.patches.partitions() if self.patches.exists() else ()
        return sorted(int(patch_number) for (patch_number,) in partitions)

    def _key(self) -> list[str]:
        return json.loads(self.patches.note(KEY_METADATA_NAME))


def _compute_changes(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return inserted and updated rows, plus tombstones for keys missing from `new_df`."""

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            struct(*map(quote, key_columns)).alias("key"),
            struct(*map(quote, new_df.columns)).alias(alias),
            struct(*comparable_columns(df, new_df.columns)).alias(f"{alias}_values"),
        )

    joined_df = pack_structs(old_df, "old").join(
        pack_structs(new_df, "new"), "key", "full"
    )
    changes_df = joined_df.filter("NOT old_values <=> new_values")
    changes_df = changes_df.selectExpr(
        "coalesce(new, old) AS edit", f"new IS NULL AS {IS_DELETED}"
    )
    return changes_df.select("edit.*", IS_DELETED)
