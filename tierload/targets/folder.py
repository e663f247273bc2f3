"""Path-based Parquet tables that do not use a catalog."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from tierload.errors import SchemaMismatch
from tierload.functions.columns import create_empty_df
from tierload.naming import Table
from tierload.operators.schemas import conform_to_schema, is_additive_change
from tierload.storage import Staging, Storage
from tierload.targets.base import (
    FileTarget,
    Month,
    Partition,
    parse_partition_month,
    parse_partition,
)


class Folder(FileTarget):
    """A Parquet table at `<root>/<layer>/<database>/<name>` on any Hadoop file system.

    The schema is saved in `_schema.json`, which Spark and other readers ignore. This file keeps an
    empty table readable and preserves partition column types. Directories written by other tools
    have no schema file, so their schema is inferred from the data files.

    The directory is updated in place so that any Parquet reader can read it. Use a
    `PublishedFolder` when loads must become visible atomically, or on an object store.
    """

    def __init__(self, spark: SparkSession, table: Table, root: str) -> None:
        super().__init__(spark, table)
        self.root = root.rstrip("/")
        self.path = f"{self.root}/{table.relative_path}"
        self._schema_file = f"{self.path}/_schema.json"
        self._storage = Storage(spark)

    @property
    def place(self) -> str:
        return self.path

    def with_table(self, table: Table) -> Folder:
        return Folder(self.spark, table, self.root)

    def exists(self) -> bool:
        storage = self._storage
        return storage.exists(self._schema_file) or bool(
            storage.glob(f"{self.path}/[^_.]*")
        )

    def create(self, schema: StructType) -> None:
        if not self.exists():
            self._note_schema(schema)

    def schema(self) -> StructType:
        if self._storage.exists(self._schema_file):
            return StructType.fromJson(
                json.loads(self._storage.read_text(self._schema_file))
            )
        return self.spark.read.parquet(self.path).schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def read_months(self, months: Collection[Month]) -> DataFrame:
        """Read the given months by path, since a filter would still list every partition."""
        schema = self.schema()
        partitions = self.partitions().items()
        self._check_period(schema)
        paths = [
            path
            for partition, path in partitions
            if parse_partition_month(partition) in months
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def add_columns(self, fields: Sequence[StructField]) -> None:
        existing = self.schema().fields
        n_data_columns = len(existing) - len(self.table.partition_columns)
        self._note_schema(
            StructType(
                [*existing[:n_data_columns], *fields, *existing[n_data_columns:]]
            )
        )

    def add_nested_fields(self, new_schema: StructType) -> None:
        """Apply an additive schema change at any nesting depth without rewriting data files."""
        table_schema = self.schema()
        if not is_additive_change(table_schema, new_schema):
            raise SchemaMismatch(
                f"the new columns of {self.table} would drop or retype a field"
            )
        partition_fields = [table_schema[name] for name in self.table.partition_columns]
        new_schema = StructType(
            [f for f in new_schema if f not in partition_fields] + partition_fields
        )
        if new_schema != table_schema:
            self._note_schema(new_schema)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with `df`.

        New partitions are written once and replace the old ones only when all are complete. If the
        table is unpartitioned or its schema or layout changed, the whole directory is overwritten.
        Spark clears the directory before computing any rows, so `df` is staged first.
        """
        exists = self.exists()
        if exists and self.table.partition_columns and self._has_layout(df.schema):
            self.replace_partitions(df, also_clear=self.partitions())
            return
        with Staging(self.spark) as staging:
            if exists:
                df = staging.keep_sole_copy(df)
            self._save(self._arrange(df), "overwrite", "static")
        self._note_schema(df.schema)

    def location(self) -> str:
        return self.path

    def partitions(self) -> dict[Partition, str]:
        depth = len(self.table.partition_columns)
        if depth == 0:
            return {}
        pattern = self.path + "/*=*" * depth
        storage = self._storage
        # Only partition directories that were overwritten directly have their own _SUCCESS marker.
        overwritten_dirs = (
            path.rsplit("/", 1)[0] for path in storage.glob(f"{pattern}/_SUCCESS")
        )
        empty_dirs = {
            path for path in overwritten_dirs if not storage.any_data_file(path)
        }
        paths = [path for path in storage.glob(pattern) if path not in empty_dirs]
        return {
            parse_partition("/".join(path.split("/")[-depth:])): path for path in paths
        }

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Overwrite each partition with an empty DataFrame, leaving its directory in place."""
        partitions = set(partitions)
        if not partitions:
            return
        empty_writer = (
            self.spark.range(0).withColumn("part", col("id")).write.partitionBy("part")
        )
        for partition, path in self.partitions().items():
            if partition in partitions:
                empty_writer.option("partitionOverwriteMode", "static").parquet(
                    path, mode="overwrite"
                )

    def widen_column(self, name: str, data_type: DataType) -> None:
        """Widen a numeric column's type without rewriting data files; Spark upcasts on read."""
        table_schema = self.schema()
        if name not in table_schema.names:
            raise SchemaMismatch(f"{self.table} has no column {name}")
        new_schema = StructType(
            [
                StructField(name, data_type) if f.name == name else f
                for f in table_schema
            ]
        )
        conform_to_schema(create_empty_df(self.spark, table_schema), new_schema)
        if not isinstance(data_type, NumericType):
            raise SchemaMismatch(
                f"{name} cannot be read as {data_type.simpleString()} in place"
            )
        self._note_schema(new_schema)

    def _has_layout(self, schema: StructType) -> bool:
        """Return whether `schema` matches the saved one and files follow the partition layout."""
        storage, pattern = self._storage, self.path
        if not storage.exists(self._schema_file) or self.schema() != self._annotated(
            schema
        ):
            return False
        for name in self.table.partition_columns:
            pattern += "/[^_.]*"
            entries = (path.rsplit("/", 1)[1] for path in storage.glob(pattern))
            if not all(entry.startswith(f"{name}=") for entry in entries):
                return False
        return not storage.glob(f"{pattern}/*=*")

    def _write(self, df: DataFrame, *, overwrite_partitions: bool) -> None:
        self._save(df, "overwrite" if overwrite_partitions else "append", "dynamic")

    def _save(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*self.table.partition_columns).parquet(self.path)

    def _note_schema(self, schema: StructType) -> None:
        self._storage.write_text(self._schema_file, self._annotated(schema).json())
