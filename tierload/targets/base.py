"""The target interface used by load strategies, and the base class for file-based targets."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring
from pyspark.sql.types import DateType, StructField, StructType

from tierload.errors import InvalidPeriodColumn, LoadRefused
from tierload.functions.columns import one_of
from tierload.functions.times import TimeLike
from tierload.naming import (
    CREATED_AT,
    MONTH_OF_PREFIX,
    PARTITION_MONTH,
    UTC,
    Table,
    quote,
)
from tierload.operators.audit_columns import add_partition_month
from tierload.operators.schemas import conform_to_schema
from tierload.operators.time_range import filter_time_range, prune_months
from tierload.storage import Storage

# The first day of a month, or None for undated rows.
Month = date | None
# Partition column values as strings, with None for null.
Partition = tuple[str | None, ...]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writes covering up to this many months skip the rebalance to avoid a shuffle. Larger writes are
# rebalanced first, so the file count scales with data volume rather than tasks times months.
SMALL_MONTH_COUNT = 4


class Target(ABC):
    """A target table. Write methods expect the output of `fit` and create the table if needed."""

    def __init__(self, spark: SparkSession, table: Table) -> None:
        self.spark = spark
        self.table = table

    @property
    @abstractmethod
    def place(self) -> str:
        """The location that identifies a source reading this table."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def read_months(self, months: Collection[Month]) -> DataFrame:
        """Read the given months without scanning the others."""

    @abstractmethod
    def append(self, df: DataFrame) -> None: ...

    @abstractmethod
    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        Existing rows are kept until all new rows have been computed and written to storage.
        """

    @abstractmethod
    def replace_months(
        self, df: DataFrame, months: Collection[Month], *, regroup: bool = True
    ) -> None:
        """Overwrite `months` with `df`, which may be derived from the table itself.

        Disable `regroup` if `df` was read from monthly files and has not been shuffled since.
        """

    def schema(self) -> StructType:
        return self.read().schema

    def fit(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, raising an error if the columns do not match."""
        return conform_to_schema(df, self.schema()) if self.exists() else df

    def extract(
        self,
        start: TimeLike | None = None,
        end: TimeLike | None = None,
        time_column: str = CREATED_AT,
    ) -> DataFrame:
        """Return the rows in a time range. Both bounds are optional and inclusive."""
        return filter_time_range(self.read(), start, end, time_column=time_column)


class FileTarget(Target):
    """A Parquet table with one directory per partition.

    A partition is replaced only after all its new files are written. The old files remain until
    then, so a failed task can be retried even if it reads from the table itself.
    """

    @abstractmethod
    def location(self) -> str:
        """Return the table's root directory."""

    @abstractmethod
    def partitions(self) -> dict[Partition, str]:
        """Return a mapping from each partition to its directory."""

    @abstractmethod
    def drop_partitions(self, partitions: Iterable[Partition]) -> None: ...

    @abstractmethod
    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting data. The new columns are null for existing rows."""

    @abstractmethod
    def with_table(self, table: Table) -> FileTarget:
        """Return a target for `table` that uses the same storage backend."""

    @abstractmethod
    def _write(self, df: DataFrame, *, overwrite_partitions: bool) -> None: ...

    def companion(self, suffix: str, partition_by: Sequence[str] = ()) -> FileTarget:
        """Return an auxiliary table stored alongside this one, e.g. `ods_payments_quarantine`."""
        name = f"{self.table.name}_{suffix}"
        return self.with_table(
            replace(
                self.table,
                name=name,
                period_column=None,
                partition_by=tuple(partition_by),
            )
        )

    def note(self, name: str) -> str | None:
        """Read a previous load's marker file from the partitioned table's directory, if present."""
        storage = Storage(self.spark)
        path = f"{self.location()}/_{name}"
        return storage.read_text(path) if storage.exists(path) else None

    def leave_note(self, name: str, text: str) -> None:
        Storage(self.spark).write_text(f"{self.location()}/_{name}", text)

    def fit(self, df: DataFrame) -> DataFrame:
        if self.table.period_column:
            df = add_partition_month(
                df, self.table.period_column, self.table.month_zone
            )
        partition_columns = list(self.table.partition_columns)
        if missing := [name for name in partition_columns if name not in df.columns]:
            raise LoadRefused(
                f"the batch lacks the partition columns {missing} of {self.table}"
            )
        if self.exists():
            table_schema = self.schema()
            self._check_period(table_schema)
            if self.table.period_column and PARTITION_MONTH in table_schema.names:
                month_type = table_schema[PARTITION_MONTH].dataType
                if month_type != DateType():
                    df = df.withColumn(
                        PARTITION_MONTH, self._month_as_text().cast(month_type)
                    )
            return conform_to_schema(df, table_schema)
        column_order = [name for name in df.columns if name not in partition_columns]
        column_order += partition_columns
        return (
            df if column_order == df.columns else df.select(*map(quote, column_order))
        )

    def read_months(self, months: Collection[Month]) -> DataFrame:
        self._check_period(self.schema())
        return self.read().filter(one_of(col(PARTITION_MONTH).cast("date"), months))

    def extract(
        self,
        start: TimeLike | None = None,
        end: TimeLike | None = None,
        time_column: str = CREATED_AT,
    ) -> DataFrame:
        """Return the rows in a time range, pruning partitions if it is on the period column."""
        df = super().extract(start, end, time_column)
        if time_column != self.table.period_column:
            return df
        self._check_period(self.schema())
        return prune_months(df, time_column, start, end, self.table.month_zone)

    def append(self, df: DataFrame, *, regroup: bool = True) -> None:
        self.create(df.schema)
        self._write(self._arrange(df, regroup), overwrite_partitions=False)

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        also_clear: Iterable[Partition] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Partitions in `also_clear` that receive no rows are dropped after the write succeeds. They
        are detected by checking whether their old files still exist, so `df` is computed only once.
        """
        if not self.table.partition_columns:
            raise LoadRefused(f"{self.table} has no partitions to replace")
        self.create(df.schema)
        also_clear, storage = set(also_clear), Storage(self.spark)
        old_files = {
            partition: self._any_file(storage, partition, partition_dir)
            for partition, partition_dir in (
                self.partitions() if also_clear else {}
            ).items()
            if partition in also_clear
        }
        self._write(self._arrange(df, regroup), overwrite_partitions=True)
        self.drop_partitions(
            [
                partition
                for partition, file in old_files.items()
                if file and storage.exists(file)
            ]
        )

    def replace_months(
        self, df: DataFrame, months: Collection[Month], *, regroup: bool = True
    ) -> None:
        self.replace_partitions(
            df,
            also_clear=self.partitions_of(months) if self.exists() else (),
            regroup=regroup
            and (len(months) > SMALL_MONTH_COUNT or bool(self.table.partition_by)),
        )

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition columns to avoid writing many small files.

        Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        """
        return df.hint("rebalance", *map(quote, self.table.partition_columns))

    def months(self) -> set[Month]:
        """Return the months that have a partition."""
        return {parse_partition_month(partition) for partition in self.partitions()}

    def partitions_of(self, months: Collection[Month]) -> list[Partition]:
        return [
            partition
            for partition in self.partitions()
            if parse_partition_month(partition) in months
        ]

    def _annotated(self, schema: StructType) -> StructType:
        """Return a nullable schema whose `partition_month` comment names the period column."""
        fields = [
            (
                StructField(
                    field.name, field.dataType, metadata={"comment": self._month_note}
                )
                if self.table.period_column and field.name == PARTITION_MONTH
                else field
            )
            for field in schema
        ]
        return StructType(fields).toNullable()

    def _check_period(self, table_schema: StructType) -> None:
        """Reject a mismatched period column or time zone, which would overwrite the wrong rows."""
        if self.table.period_column and PARTITION_MONTH in table_schema.names:
            comment = table_schema[PARTITION_MONTH].metadata.get("comment", "")
            if comment.startswith(MONTH_OF_PREFIX) and comment != self._month_note:
                raise InvalidPeriodColumn(
                    f"{self.table} is partitioned by the {comment}"
                )

    @property
    def _month_note(self) -> str:
        zone_suffix = (
            "" if self.table.month_zone == UTC else f" in {self.table.month_zone}"
        )
        return f"{MONTH_OF_PREFIX}{self.table.period_column}{zone_suffix}"

    def _month_as_text(self) -> Column:
        """Format the month like the existing partition values to avoid duplicate partitions."""
        suffixes = {
            month[len("yyyy-mm") :] for month, *_ in self.partitions() if month
        } or {"-01"}
        if len(suffixes) > 1 or not re.fullmatch(
            r"(-01([ T]00:00:00(\.0+)?)?)?", *suffixes
        ):
            raise LoadRefused(
                f"the months of {self.table} are not spelled in one known way"
            )
        return concat(
            substring(col(PARTITION_MONTH).cast("string"), 1, 7), lit(*suffixes)
        )

    def _any_file(
        self, storage: Storage, partition: Partition, partition_dir: str
    ) -> str | None:
        return storage.any_data_file(partition_dir)

    def _arrange(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Optionally rebalance, then sort partitions by time for data skipping in range scans."""
        if not self.table.partition_columns:
            return df
        sort_keys = [
            *self.table.partition_columns,
            *filter(None, [self.table.period_column]),
        ]
        return (self.regrouped(df) if regroup else df).sortWithinPartitions(
            *map(quote, sort_keys)
        )


def parse_partition(relative_path: str) -> Partition:
    """Parse partition values from a path such as `partition_month=2024-01-01/channel=web`."""
    values = (part.split("=", 1)[1] for part in relative_path.split("/"))
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )


def parse_partition_month(partition: Partition) -> Month:
    return (
        None if partition[0] is None else date.fromisoformat(f"{partition[0][:7]}-01")
    )
