"""Versioned folder targets with atomic commits on any file system or object store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierload.errors import LoadRefused
from tierload.functions.columns import create_empty_df
from tierload.naming import Table
from tierload.targets.base import (
    Month,
    Partition,
    parse_partition_month,
    parse_partition,
)
from tierload.targets.folder import Folder

RUN_COLUMN = "published_run"


@dataclass(frozen=True)
class Version:
    """Snapshot of a table's schema and data folders. Version 0 means the table does not exist."""

    number: int
    schema: StructType
    folders: tuple[str, ...] = ()


class PublishedFolder(Folder):
    """A `Folder` whose files are never moved or overwritten once visible to readers.

    Each load writes its data once, to a new folder under `_runs`, and commits with a small manifest
    in `_versions` that lists all active folders. This gives snapshot isolation: all partitions
    change atomically, in-flight reads can finish, and a failed load needs no recovery. It also
    avoids partition overwrites, which the S3A committers do not support.

    Read the data through this class. Other readers ignore both folders and see no rows. For SQL
    access, use `PublishedTable`.
    """

    def __init__(self, spark: SparkSession, table: Table, root: str) -> None:
        super().__init__(spark, table, root)
        self._runs, self._versions = f"{self.path}/_runs", f"{self.path}/_versions"
        self._own_runs: set[str] = set()

    def with_table(self, table: Table) -> PublishedFolder:
        return PublishedFolder(self.spark, table, self.root)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        if number is None:
            latest_file = self._storage.last_name(f"{self._versions}/[0-9]*.json")
            number = int(latest_file.removesuffix(".json")) if latest_file else 0
        if number == 0:
            return Version(0, StructType())
        manifest = json.loads(self._storage.read_text(self._version_file(number)))
        return Version(
            number, StructType.fromJson(manifest["schema"]), tuple(manifest["folders"])
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def schema(self) -> StructType:
        return self._existing().schema

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version, or an earlier one whose files have not been deleted."""
        return self._read(self._existing(version), lambda _: True)

    def read_months(self, months: Collection[Month]) -> DataFrame:
        version = self._existing()
        self._check_period(version.schema)
        return self._read(
            version, lambda partition: parse_partition_month(partition) in months
        )

    def partitions(self) -> dict[Partition, str]:
        folders = self.version().folders if self.table.partition_columns else ()
        return {
            _parse_folder_partition(folder): f"{self._runs}/{folder}"
            for folder in folders
        }

    def append(self, df: DataFrame, *, regroup: bool = True) -> None:
        self._write(self._arrange(df, regroup), overwrite_partitions=False)

    def replace_all(self, df: DataFrame) -> None:
        existing_partitions = map(_parse_folder_partition, self.version().folders)
        self._write(
            self._arrange(df), overwrite_partitions=True, also_clear=existing_partitions
        )

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        also_clear: Iterable[Partition] = (),
        regroup: bool = True,
    ) -> None:
        if not self.table.partition_columns:
            raise LoadRefused(f"{self.table} has no partitions to replace")
        self._write(
            self._arrange(df, regroup), overwrite_partitions=True, also_clear=also_clear
        )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        latest = self.version()
        if (
            remaining_folders := _exclude_partitions(latest.folders, set(partitions))
        ) != latest.folders:
            self._publish(replace(latest, folders=remaining_folders))

    def restore(self, number: int) -> None:
        """Republish an earlier version's data and schema as a new version, without rewriting rows.

        Companion tables, such as the quarantine table, are versioned separately and not restored.
        """
        latest = self._to_change()
        target = self._existing(number)
        if not all(
            self._storage.any_data_file(f"{self._runs}/{folder}")
            for folder in target.folders
        ):
            raise LoadRefused(
                f"files of version {number} of {self.table} have been cleared"
            )
        self._publish(replace(target, number=latest.number))

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by any of the last `keep_versions` versions.

        These are left by failed or superseded runs. Do not call this during a load, because its
        uncommitted folder would also be listed.
        """
        used_folders = self._used_folders(keep_versions)
        used_runs, unused = {folder.split("/")[0] for folder in used_folders}, set()
        for path in self._storage.glob(f"{self._runs}/{RUN_COLUMN}=*"):
            run_folder = path.rsplit("/", 1)[1]
            unused |= (
                set(self._folders_of(run_folder)) - used_folders
                if run_folder in used_runs
                else {run_folder}
            )
        return sorted(f"{self._runs}/{folder}" for folder in unused)

    def clear_unused(self, keep_versions: int = 1) -> list[str]:
        """Delete unused folders written by this instance and return those from other writers.

        Current data is unaffected, but reads of expired versions will fail. Folders written by
        other processes are never deleted here; remove them with the storage system's own tools.
        """
        skipped_paths = []
        for path in self.unused_folders(keep_versions):
            if path.removeprefix(f"{self._runs}/").split("/")[0] in self._own_runs:
                file_system, location = self._storage.locate(path)
                file_system.delete(location, True)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _used_folders(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest_number = self.version().number
        retained_numbers = range(
            max(latest_number - keep_versions, 0) + 1, latest_number + 1
        )
        return {
            folder
            for number in retained_numbers
            for folder in self.version(number).folders
        }

    def _write(
        self,
        df: DataFrame,
        *,
        overwrite_partitions: bool,
        also_clear: Iterable[Partition] = (),
    ) -> None:
        latest = self._to_change()
        run_folder = f"{RUN_COLUMN}={uuid.uuid4().hex}"
        self._own_runs.add(run_folder)
        df.write.partitionBy(*self.table.partition_columns).parquet(
            f"{self._runs}/{run_folder}"
        )
        new_folders = self._folders_of(run_folder)
        replaced = {
            *also_clear,
            *map(_parse_folder_partition, new_folders if overwrite_partitions else ()),
        }
        schema = latest.schema if latest.number else self._annotated(df.schema)
        self._publish(
            Version(
                latest.number,
                schema,
                _exclude_partitions(latest.folders, replaced) + new_folders,
            )
        )

    def _note_schema(self, schema: StructType) -> None:
        self._publish(replace(self._to_change(), schema=self._annotated(schema)))

    def _publish(self, version: Version) -> None:
        """Commit `version` under the next number. Raises if a concurrent writer committed first."""
        manifest = json.dumps(
            {"schema": version.schema.jsonValue(), "folders": version.folders}
        )
        self._storage.publish_text(self._version_file(version.number + 1), manifest)

    def _to_change(self) -> Version:
        version = self.version()
        if version.number == 0 and super().exists():
            raise LoadRefused(
                f"{self.path} is a plain folder; copy its rows to a published one"
            )
        return version

    def _existing(self, number: int | None = None) -> Version:
        version = self.version(number)
        if version.number == 0:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    def _read(
        self, version: Version, predicate: Callable[[Partition], bool]
    ) -> DataFrame:
        paths = [
            f"{self._runs}/{folder}"
            for folder in version.folders
            if predicate(_parse_folder_partition(folder))
        ]
        if not paths:
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.schema(
            StructType(list(version.schema)).add(RUN_COLUMN, "string")
        )
        return reader.option("basePath", self._runs).parquet(*paths).drop(RUN_COLUMN)

    def _folders_of(self, run_folder: str) -> tuple[str, ...]:
        depth = len(self.table.partition_columns)
        paths = self._storage.glob(f"{self._runs}/{run_folder}" + "/*=*" * depth)
        return tuple("/".join(path.split("/")[-depth - 1 :]) for path in paths)

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:012}.json"


def _parse_folder_partition(folder: str) -> Partition:
    return parse_partition(folder)[1:]


def _exclude_partitions(
    folders: tuple[str, ...], partitions: Collection[Partition]
) -> tuple[str, ...]:
    return tuple(
        folder
        for folder in folders
        if _parse_folder_partition(folder) not in partitions
    )
