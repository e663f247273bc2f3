"""Catalog tables whose loads become visible to SQL readers atomically."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql.types import StructField, StructType

from tierload.errors import LoadRefused
from tierload.naming import Table, catalog_location, quote, sql_string_literal
from tierload.targets.base import Partition, parse_partition
from tierload.targets.published import RUN_COLUMN, PublishedFolder, Version

# View property that identifies the folder backing the view.
PUBLISHED_FOLDER_PROPERTY = "tierload.folder"

PARTITIONS_PER_STATEMENT = 500


class PublishedTable(PublishedFolder):
    """A `PublishedFolder` that any Spark session can query as `<database>.<layer>_<name>`.

    That name is a view that selects one version's partitions from an external backing table, which
    has a partition for each folder a run wrote. A load registers its partitions, not yet visible to
    readers, and then redefines the view in a single catalog operation. Rows are therefore written
    once, all months switch atomically, and partition pruning still applies. Registered folders are
    immutable, so other sessions do not need `REFRESH TABLE`.

    If a load fails just before the switch, the view stays consistent but one version behind until
    the next load or `update_view` call. The view is read-only in SQL.
    """

    @property
    def identifier(self) -> str:
        return quote(self.table.database, self.table.layered_name)

    @property
    def place(self) -> str:
        return catalog_location(self.table.database, self.table.layered_name)

    def with_table(self, table: Table) -> PublishedTable:
        return PublishedTable(self.spark, table, self.root)

    def update_view(self) -> None:
        """Point the view at the latest version, creating any missing catalog objects."""
        self._check_name()
        latest = self._existing()
        self._register(latest)
        self._switch_view(latest)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List unused folders, first updating the view so that it references none of them."""
        if self.exists():
            self.update_view()
        return super().unused_folders(keep_versions)

    def clear_unused(self, keep_versions: int = 1) -> list[str]:
        """Extend folder cleanup to drop catalog partitions that no retained version references."""
        skipped_paths = super().clear_unused(keep_versions)
        latest = self.version()
        if latest.number:
            backing_table = self._files_table(latest.schema)
            used_partitions = set(
                map(parse_partition, self._used_folders(keep_versions))
            )
            self._alter(
                backing_table,
                "DROP IF EXISTS",
                self._registered(backing_table) - used_partitions,
                ", ",
            )
        return skipped_paths

    def _to_change(self) -> Version:
        self._check_name()
        return super()._to_change()

    def _publish(self, version: Version) -> None:
        """Register partitions, commit the version, then switch the view.

        Registering first leaves the table unchanged if the catalog rejects the partitions.
        """
        self._check_name()
        self._register(version)
        super()._publish(version)
        self._switch_view(version)

    def _check_name(self) -> None:
        if not self.spark.catalog.tableExists(self.identifier):
            return
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        if properties.get(PUBLISHED_FOLDER_PROPERTY) != self._folder_digest():
            raise LoadRefused(
                f"{self.table} is taken by a table or view that is not {self.path}"
            )

    def _register(self, version: Version) -> None:
        backing_table = self._files_table(version.schema)
        columns_ddl = _add_run_column(version.schema).toDDL()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.table.database)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(quote, self._levels))}) "
            f"LOCATION {sql_string_literal(self._storage.qualify(self._runs))}"
        )
        missing_partitions = set(
            map(parse_partition, version.folders)
        ) - self._registered(backing_table)
        self._alter(backing_table, "ADD IF NOT EXISTS", missing_partitions, " ")

    def _switch_view(self, version: Version) -> None:
        schema = _add_run_column(version.schema)
        predicate = _build_partition_predicate(
            [schema[name] for name in self._levels],
            map(parse_partition, version.folders),
        )
        columns = ", ".join(map(quote, version.schema.names))
        query = f"SELECT {columns} FROM {self._files_table(version.schema)} WHERE {predicate}"
        # `CREATE OR REPLACE` drops the view first, so a concurrent reader could find it missing.
        if self.spark.catalog.tableExists(self.identifier):
            self.spark.sql(f"ALTER VIEW {self.identifier} AS {query}")
        else:
            folder_property = f"{sql_string_literal(PUBLISHED_FOLDER_PROPERTY)} = {sql_string_literal(self._folder_digest())}"
            self.spark.sql(
                f"CREATE VIEW {self.identifier} TBLPROPERTIES ({folder_property}) AS {query}"
            )

    @property
    def _levels(self) -> tuple[str, ...]:
        return RUN_COLUMN, *self.table.partition_columns

    def _folder_digest(self) -> str:
        """Hash the folder path, since Spark would redact one containing a word such as `secret`."""
        return _digest(self._storage.qualify(self.path))

    def _files_table(self, schema: StructType) -> str:
        """Return the backing table identifier for `schema`.

        Each schema has its own table, so new columns appear only when the view is switched.
        """
        table_name = f"{self.table.layered_name}_runs_{_digest(schema.json())}"
        return quote(self.table.database, table_name)

    def _registered(self, backing_table: str) -> set[Partition]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
        return {parse_partition(name) for (name,) in partition_rows}

    def _alter(
        self,
        backing_table: str,
        action: str,
        partitions: Collection[Partition],
        separator: str,
    ) -> None:
        clauses = [self._clause(partition) for partition in partitions]
        for start in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
            batch = separator.join(clauses[start : start + PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {backing_table} {action} {batch}")

    def _clause(self, partition: Partition) -> str:
        pairs = (
            f"{quote(name)} = {sql_string_literal(value)}"
            for name, value in zip(self._levels, partition)
        )
        return f"PARTITION ({', '.join(pairs)})"


def _add_run_column(schema: StructType) -> StructType:
    return StructType(list(schema)).add(RUN_COLUMN, "string")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _build_partition_predicate(
    fields: list[StructField], partitions: Iterable[Partition]
) -> str:
    """Build a SQL predicate matching exactly `partitions`, grouping siblings into one IN list."""
    leaves_by_prefix = defaultdict(list)
    for *prefix, leaf in partitions:
        leaves_by_prefix[tuple(prefix)].append(leaf)
    groups = (
        [*([value] for value in prefix), leaves]
        for prefix, leaves in leaves_by_prefix.items()
    )
    return (
        " OR ".join(
            " AND ".join(map(_build_in_predicate, fields, group)) for group in groups
        )
        or "false"
    )


def _build_in_predicate(field: StructField, values: list[str | None]) -> str:
    column_name = quote(field.name)
    data_type = field.dataType.simpleString()
    literals = [
        f"CAST({sql_string_literal(value)} AS {data_type})"
        for value in values
        if value is not None
    ]
    conditions = [f"{column_name} IN ({', '.join(literals)})"] if literals else []
    if None in values:
        conditions.append(f"{column_name} IS NULL")
    return f"({' OR '.join(conditions)})"
