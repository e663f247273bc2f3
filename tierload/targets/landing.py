"""Landing zone that stores JSON under one object key per dataset and date."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tierload.functions.columns import column, create_empty_df, create_local_df
from tierload.functions.dates import today
from tierload.functions.times import parse_date
from tierload.naming import Table, quote, sql_string_literal
from tierload.operators.latest import latest_per_key
from tierload.sources.files import JSON_OPTIONS, scan_files
from tierload.sources.lines import parse_json_objects
from tierload.storage import Staging, Storage

OBJECT_KEY = "object_key"

_KEY_PATTERN = r"\A(raw|ods|mart)/([a-z0-9_]+)/([a-z0-9_]+)_(\d{4}-\d{2}-\d{2})\.json\z"


def build_landing_key(table: Table, day: date) -> str:
    """Build the object key for a table and date, e.g. `raw/billing/payments_2024-07-01.json`."""
    return f"{table.relative_path}_{day.isoformat()}.json"


def parse_landing_key(key: Column) -> Column:
    """Parse an object key into layer, database, table and date. Malformed keys yield null."""
    layer, database, table_name, date_str = (
        regexp_extract(key, _KEY_PATTERN, group) for group in range(1, 5)
    )
    parts = struct(
        layer.alias("layer_name"),
        database.alias("database_name"),
        table_name.alias("table_name"),
        parse_date(date_str).alias("landed_dt"),
    )
    return when(parts["landed_dt"].isNotNull(), parts)


class LandingZone:
    """Reads and writes dated keys under `root`. Each key is a directory of JSON Lines part files.

    Reloading a date overwrites only that date's key. No load timestamp is added. Multi-date
    writes register a staging table in `catalog_database` for the duration of the write.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_database: str = "default"
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._catalog_database = catalog_database

    def land_json(
        self,
        df: DataFrame,
        table: Table,
        run_date: date | None = None,
        day_offset: int = 0,
    ) -> str:
        """Write `df` to the key for `run_date` plus `day_offset` days and return that key."""
        key = build_landing_key(table, today(run_date) + timedelta(days=day_offset))
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{self.root}/{key}")
        return key

    def land_payload(
        self,
        payload: Mapping,
        table: Table,
        run_date: date | None = None,
        day_offset: int = 0,
    ) -> str:
        """Write a single in-memory payload, such as an API response, and return its key."""
        key = build_landing_key(table, today(run_date) + timedelta(days=day_offset))
        payload_df = create_local_df(
            self.spark, [(json.dumps(payload),)], "body string"
        )
        payload_df.write.mode("overwrite").text(f"{self.root}/{key}")
        return key

    def land_by_day(
        self, df: DataFrame, table: Table, date_column: str, day_offset: int = 0
    ) -> list[date]:
        """Write rows by date in one pass and return the dates. `date_column` is not written."""
        record = struct(*[quote(name) for name in df.columns if name != date_column])
        lines_df = df.select(
            to_json(record, JSON_OPTIONS).alias("body"),
            date_add(column(date_column), day_offset).alias("day"),
        )
        landing_dates = _collect_landing_dates(lines_df)
        self._write_days(lines_df.hint("rebalance", "day"), table, landing_dates)
        return landing_dates

    def land_payloads(
        self,
        uploads_df: DataFrame,
        table: Table,
        *,
        body_column: str,
        uploaded_at: str,
        tiebreak: str,
        day_offset: int = 0,
    ) -> DataFrame:
        """Write the latest valid upload for each date verbatim, as that date's only payload.

        Returns the uploads that were rejected for not being a single JSON object.
        """
        parsed_df = parse_json_objects(uploads_df, body_column).withColumn(
            "_ok", col("fields").isNotNull()
        )
        valid_df = parsed_df.filter("_ok").select(
            date_add(column(uploaded_at), day_offset).alias("day"),
            column(body_column).alias("body"),
            struct(quote(uploaded_at), quote(tiebreak)).alias("position"),
        )
        latest_df = latest_per_key(valid_df, "day", "position").select("body", "day")
        # File creation dominates the cost, not data volume, so spread the write across all cores.
        repartitioned_df = latest_df.repartition(
            self.spark.sparkContext.defaultParallelism, "day"
        )
        self._write_days(repartitioned_df, table, _collect_landing_dates(valid_df))
        return parsed_df.filter(~col("_ok")).select(*map(quote, uploads_df.columns))

    def keys(
        self, table: Table, start_date: date = date.min, end_date: date = date.max
    ) -> list[str]:
        """Return a dataset's sorted object keys from `start_date` to `end_date`, inclusive."""
        date_glob = "-".join("[0-9]" * digits for digits in (4, 2, 2))
        paths = Storage(self.spark).glob(
            f"{self.root}/{table.relative_path}_{date_glob}.json"
        )
        keys = ("/".join(path.split("/")[-3:]) for path in paths)
        return sorted(
            key
            for key in keys
            if build_landing_key(table, start_date)
            <= key
            <= build_landing_key(table, end_date)
        )

    def read(
        self,
        table: Table,
        schema: StructType,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> DataFrame:
        """Read landed rows with their `object_key`. Keys outside the date range are not scanned."""
        return self._scan(table, start_date, end_date, "json", schema, {})

    def read_payloads(
        self, table: Table, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read each landed payload as a row with `object_key` and `body` columns."""
        schema = StructType.fromDDL("value string")
        files_df = self._scan(
            table, start_date, end_date, "text", schema, {"wholetext": "true"}
        )
        return files_df.select(
            OBJECT_KEY, regexp_replace("value", r"\n\z", "").alias("body")
        )

    def _scan(
        self,
        table: Table,
        start_date: date,
        end_date: date,
        file_format: str,
        schema: StructType,
        options: Mapping[str, str],
    ) -> DataFrame:
        paths = [f"{self.root}/{key}" for key in self.keys(table, start_date, end_date)]
        if not paths:
            return create_empty_df(self.spark, schema).select(
                lit("").alias(OBJECT_KEY), "*"
            )
        df = scan_files(self.spark, paths, file_format, schema, options=options)
        key_pattern = rf"/({table.relative_path}_[-0-9]{{10}}\.json)(/[^/]+)?\z"
        return df.select(
            regexp_extract("_metadata.file_path", key_pattern, 1).alias(OBJECT_KEY), "*"
        )

    def _write_days(
        self, lines_df: DataFrame, table: Table, landing_dates: list[date]
    ) -> None:
        """Write each `body` to the key for its `day`, covering all dates in a single job.

        Spark always names partition directories `column=value` unless the catalog gives them
        custom locations. The keys are therefore registered as partitions of an external staging
        table, and a dynamic partition overwrite replaces only those, once all are written.
        """
        keys = {day: build_landing_key(table, day) for day in landing_dates}
        if not keys:
            return
        root = Storage(self.spark).qualify(self.root)
        staging_table = quote(self._catalog_database, f"landing_{uuid.uuid4().hex}")
        partition_specs = " ".join(
            f"PARTITION (day = '{day}') LOCATION {sql_string_literal(f'{root}/{key}')}"
            for day, key in keys.items()
        )
        with Staging(self.spark, parent=root) as staging:
            self.spark.sql(
                f"CREATE TABLE {staging_table} (body string, day date) USING text "
                "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day) "
                f"LOCATION {sql_string_literal(staging.folder)}"
            )
            try:
                self.spark.sql(f"ALTER TABLE {staging_table} ADD {partition_specs}")
                lines_df.write.insertInto(staging_table, overwrite=True)
            finally:
                self.spark.sql(f"DROP TABLE {staging_table}")


@dataclass(frozen=True)
class DatedKey:
    """Landing target for a configured load: the key for its run date plus `day_offset` days."""

    zone: LandingZone
    table: Table
    day_offset: int = 0

    @property
    def place(self) -> str:
        return f"{self.zone.root}/{self.table.relative_path}_[0-9]*.json"


def _collect_landing_dates(df: DataFrame) -> list[date]:
    landing_dates = [row.day for row in df.select("day").distinct().collect()]
    if None in landing_dates:
        raise ValueError("every landed row needs a day")
    return sorted(landing_dates)
