"""JDBC connections to external SQL databases and partitioned table reads."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, time

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructField

from tierload.functions.columns import to_name_list
from tierload.functions.times import TIME_TYPES, TimeLike, to_naive_utc
from tierload.naming import CREATED_AT
from tierload.operators.time_range import filter_time_range
from tierload.sources.jdbc_parts import balanced_parts, offset_clause, quantile_parts

TRANSFER_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}


class SqlSession:
    """A single JDBC connection for running SQL without loading rows into Spark.

    Uncommitted changes are rolled back when the session ends.
    """

    def __init__(self, connection, options, jvm) -> None:
        self._connection = connection
        self._options = options
        self._jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._jvm = jvm

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._connection.createStatement().executeLargeUpdate(sql)

    def count_rows(self, table: str) -> int:
        result = self._connection.createStatement().executeQuery(
            f"SELECT COUNT(*) FROM {table}"
        )
        result.next()
        return result.getLong(1)

    def first_value(self, sql: str) -> str | None:
        """Return the query's first value as a dialect-specific literal, or None if it is empty."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(sql)
            dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
                self._options["url"]
            )
            return (
                str(dialect.compileValue(result.getObject(1)))
                if result.next()
                else None
            )

    def is_empty(self, table: str) -> bool:
        with closing(self._connection.createStatement()) as statement:
            statement.setMaxRows(1)
            return not statement.executeQuery(f"SELECT 1 FROM {table}").next()

    def commit(self) -> None:
        if not self._connection.getAutoCommit():
            self._connection.commit()

    def rollback(self) -> None:
        if not self._connection.getAutoCommit():
            self._connection.rollback()

    def table_exists(self, table: str) -> bool:
        options = self._jvm.PythonUtils.toScalaMap({**self._options, "dbtable": table})
        exists = self._jdbc.JdbcUtils.tableExists(
            self._connection, self._jdbc.JdbcOptionsInWrite(options)
        )
        if not exists:
            # In some databases, a failed existence check aborts the transaction.
            self.rollback()
        return exists


@dataclass(frozen=True)
class SqlDatabase:
    """JDBC connection settings. `options`, such as `user` and `password`, are passed to Spark.

    `connections` limits the concurrent connections per read or write. Disable `transactions` for
    databases that do not support them, such as ClickHouse.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    transactions: bool = True

    @property
    def properties(self) -> dict[str, str]:
        return {**TRANSFER_OPTIONS, **self.options}

    def place(self, table: str) -> str:
        """Return a table ID that ignores quoting. The URL is hashed as it may hold a password."""
        name = re.sub(r"[^\w.]", "", table).lower()
        return f"sql:{hashlib.sha256(self.url.encode()).hexdigest()[:8]}:{name}"

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.load(
            format="jdbc", url=self.url, query=sql, **self.properties
        )

    def writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            numPartitions=self.connections,
            **self.properties,
        )

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[SqlSession]:
        """Connect through Spark's connection factory to reuse its driver JARs and credentials."""
        jvm = spark._jvm
        options = {**self.properties, "url": self.url}
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap({**options, "dbtable": "unused"})
        )
        connection = (
            self._dialect(spark).createConnectionFactory(jdbc_options).apply(-1)
        )
        with closing(connection):
            if self.transactions:
                connection.setAutoCommit(False)
            session = SqlSession(connection, options, jvm)
            try:
                yield session
            finally:
                session.rollback()

    def quote(self, spark: SparkSession, *parts: str) -> str:
        """Quote an identifier using the database's dialect."""
        dialect = self._dialect(spark)
        return ".".join(dialect.quoteIdentifier(part) for part in parts)

    def within(
        self,
        spark: SparkSession,
        time_field: StructField,
        start: TimeLike | None,
        end: TimeLike | None,
    ) -> str:
        """Build a dialect-specific time range predicate with optional, inclusive bounds."""
        name = self.quote(spark, time_field.name)
        dialect = self._dialect(spark)
        is_date = isinstance(time_field.dataType, DateType)

        def compare(operator: str, bound: datetime) -> str:
            if is_date:
                value = spark._jvm.java.time.LocalDate.parse(bound.date().isoformat())
            else:
                value = self._as_sent(spark, bound)
            return f"{name} {operator} {dialect.compileValue(value)}"

        conditions = []
        if start is not None:
            lower = to_naive_utc(start)
            conditions.append(
                compare(">" if is_date and lower.time() != time.min else ">=", lower)
            )
        if end is not None:
            conditions.append(compare("<=", to_naive_utc(end, end_of_day=True)))
        return " AND ".join(conditions) or "1 = 1"

    def shifts_times(self, spark: SparkSession) -> bool:
        """Return whether JDBC timestamps are converted through a non-UTC JVM time zone.

        Spark converts the values it reads and writes, but not the literals in pushed-down
        predicates, so predicate pushdown would select the wrong rows.
        """
        samples = datetime(2000, 1, 1), datetime(2000, 7, 1)
        return any(
            to_naive_utc(self._as_sent(spark, ts).toString()) != ts for ts in samples
        )

    def _as_sent(self, spark: SparkSession, timestamp: datetime):
        """Convert `timestamp` to the JDBC value that Spark would write."""
        local_datetime = spark._jvm.java.time.LocalDateTime.parse(timestamp.isoformat())
        return self._dialect(spark).convertTimestampNTZToJavaTimestamp(local_datetime)

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


def scan_jdbc(
    spark: SparkSession,
    database: SqlDatabase,
    table: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    time_column: str = CREATED_AT,
    split_by: str | Sequence[str] = (),
    where: str = "1 = 1",
) -> DataFrame:
    """Read a JDBC table, pushing the time range and `where` down to the database.

    If `split_by` is given, the table is read in parallel, range-partitioned on the first column
    into roughly equal row counts. A skewed value with enough rows for several partitions is split
    further by the next column. The columns may have any type that the database can sort.
    """
    properties = database.properties
    if database.shifts_times(spark):
        properties["pushDownPredicate"] = "false"
    schema = spark.read.jdbc(database.url, table, properties=properties).schema
    if start is not None or end is not None:
        if isinstance(schema[time_column].dataType, TIME_TYPES):
            where = f"({where}) AND {database.within(spark, schema[time_column], start, end)}"
    predicates = _parts(
        spark, database, table, [schema[c] for c in to_name_list(split_by)], where
    )
    df = spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )
    return filter_time_range(df, start, end, time_column=time_column)


def _parts(
    spark: SparkSession,
    database: SqlDatabase,
    table: str,
    keys: list[StructField],
    where: str,
) -> list[str]:
    """Build partition predicates from range counts for integer keys (no sort), else quantiles."""
    args = (
        table,
        [database.quote(spark, key.name) for key in keys],
        where,
        database.connections,
    )
    if all(key.dataType.simpleString().endswith(("int", ",0)")) for key in keys):
        return balanced_parts(lambda sql: database.query(spark, sql).collect(), *args)
    with database.connect(spark) as session:
        return quantile_parts(session.first_value, *args, offset_clause(database.url))
