"""Parquet tables in the session catalog, with or without a Hive metastore."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tierload.errors import LoadRefused
from tierload.naming import (
    UTC,
    Layer,
    Table,
    catalog_location,
    quote,
    sql_string_literal,
)
from tierload.session import session_settings
from tierload.storage import Staging, Storage
from tierload.targets.base import FileTarget, Partition, parse_partition

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Suffixes of the directories that full refreshes alternate between. Default table directory names
# never contain a dot, so these cannot collide with another table.
SPARE_SUFFIXES = (".a", ".b")


class CatalogTable(FileTarget):
    """A catalog table named `<database>.<layer>_<name>`."""

    @property
    def identifier(self) -> str:
        return quote(self.table.database, self.table.layered_name)

    @property
    def place(self) -> str:
        return catalog_location(self.table.database, self.table.layered_name)

    def with_table(self, table: Table) -> CatalogTable:
        return CatalogTable(self.spark, table)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def create(self, schema: StructType) -> None:
        if self.exists():
            return
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({self._annotated(schema).toDDL()}) "
            "USING parquet"
        )
        if self.table.partition_columns:
            columns = ", ".join(map(quote, self.table.partition_columns))
            statement += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({columns})"
        self.spark.sql(statement)

    def read(self) -> DataFrame:
        # A stale file listing would miss rows added by another job, and a rewrite would lose them.
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def schema(self) -> StructType:
        return self.spark.table(self.identifier).schema

    def add_columns(self, fields: Sequence[StructField]) -> None:
        columns_ddl = StructType(list(fields)).toNullable().toDDL()
        self.spark.sql(f"ALTER TABLE {self.identifier} ADD COLUMNS ({columns_ddl})")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with `df`.

        An unpartitioned table is written to a standby directory and then repointed to it. The data
        is written only once, and the old data stays readable through any failure. The old directory
        becomes the standby for the next refresh. External, bucketed and non-Parquet tables keep
        their location and are overwritten from a staged copy.
        """
        if self.table.partition_columns:
            self.replace_partitions(
                df, also_clear=self.partitions() if self.exists() else ()
            )
            return
        self.create(df.schema)
        metadata = self._describe()
        is_plain_parquet = (
            metadata.get("provider", "").lower() == "parquet"
            and "num_buckets" not in metadata
        )
        if is_plain_parquet and metadata["type"] == "MANAGED":
            standby_dir = self._spare_folder(metadata["location"])
            df.write.parquet(standby_dir, mode="overwrite")
            self._move_to(standby_dir)
            return
        # Stage first, because Spark truncates the table before computing any rows.
        with Staging(self.spark) as staging:
            staging.keep_sole_copy(df).write.insertInto(self.identifier, overwrite=True)

    def location(self) -> str:
        return self._describe()["location"]

    def partitions(self) -> dict[Partition, str]:
        if not self.table.partition_columns:
            return {}
        location = self.location()
        names = [
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        ]
        return {parse_partition(name): f"{location}/{name}" for name in names}

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        clauses = [self._partition_clause(partition) for partition in partitions]
        if not clauses:
            return
        if self._describe()["type"] != "MANAGED":
            # External tables keep a dropped partition's files, which would reappear on append.
            n_data_columns = len(self.schema()) - len(self.table.partition_columns)
            empty_query = f"SELECT {', '.join(['NULL'] * n_data_columns)} WHERE false"
            for clause in clauses:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.identifier} {clause} {empty_query}"
                )
        self.spark.sql(
            f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(clauses)}"
        )

    def _write(self, df: DataFrame, *, overwrite_partitions: bool) -> None:
        properties = self._describe().get("storage_properties", {})
        options = {key.lower(): value.lower() for key, value in properties.items()}
        mode = options.get("partitionoverwritemode")
        if overwrite_partitions and mode == "static":
            raise LoadRefused(
                f"{self.table} is set to static overwrite, which would empty it"
            )
        # Tables created by other tools use the session's mode; `insertInto` ignores writer options.
        settings = (
            {OVERWRITE_MODE: "dynamic"} if overwrite_partitions and not mode else {}
        )
        with session_settings(df.sparkSession, settings):
            df.write.insertInto(self.identifier, overwrite=overwrite_partitions)

    def _spare_folder(self, location: str) -> str:
        """Return the standby directory, reusing the previous one so at most two copies exist."""
        base = (
            location[: location.rindex(".")]
            if location.endswith(SPARE_SUFFIXES)
            else location
        )
        candidates = [
            base + suffix
            for suffix in (*SPARE_SUFFIXES, "")
            if base + suffix != location
        ]
        return next(
            filter(Storage(self.spark).any_data_file, candidates), candidates[0]
        )

    def _move_to(self, path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET LOCATION {sql_string_literal(path)}"
        )
        self.spark.catalog.refreshTable(self.identifier)

    def _any_file(
        self, storage: Storage, partition: Partition, partition_dir: str
    ) -> str | None:
        """Find a data file in `partition_dir`, falling back to the partition's custom location."""
        return storage.any_data_file(partition_dir) or storage.any_data_file(
            self._describe(self._partition_clause(partition))["location"]
        )

    def _describe(self, partition_clause: str = "") -> dict:
        """Return the catalog metadata, validating its partition columns against `self.table`."""
        statement = (
            f"DESCRIBE TABLE EXTENDED {self.identifier} {partition_clause} AS JSON"
        )
        metadata = json.loads(self.spark.sql(statement).collect()[0][0])
        actual = [name.lower() for name in metadata.get("partition_columns", [])]
        if actual != [name.lower() for name in self.table.partition_columns]:
            raise LoadRefused(
                f"{self.table} is partitioned by {actual}, not {list(self.table.partition_columns)}"
            )
        return metadata

    def _partition_clause(self, partition: Partition) -> str:
        values = zip(self.table.partition_columns, partition)
        pairs = (
            f"{quote(name)} = {sql_string_literal(value)}" for name, value in values
        )
        return f"PARTITION ({', '.join(pairs)})"


class Warehouse:
    """A catalog database for the raw, ods and mart tables, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        location_clause = (
            f" LOCATION {sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{location_clause}")

    def table(
        self,
        layer: Layer | str,
        name: str,
        period_column: str | None = None,
        partition_by: Sequence[str] = (),
        month_zone: str = UTC,
    ) -> CatalogTable:
        """Return the named table, which may not exist yet or may be created by another tool."""
        table = Table(
            layer, self.database, name, period_column, partition_by, month_zone
        )
        return CatalogTable(self.spark, table)
