"""Readers for the exported input tables, and the temporary warehouse that plans write to."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tierload.functions.times import TimeLike
from tierload.loads import copy_rows
from tierload.naming import Layer, Table
from tierload.operators.skew import repartition_for_parallelism
from tierload.payments.schemas import MERCHANT_DOCUMENT_SCHEMA, PAID_AT
from tierload.sources import Collection, SqlDatabase, scan_collection
from tierload.storage import Storage, is_local_mode, get_shared_dir
from tierload.targets import (
    CatalogTable,
    Folder,
    LandingZone,
    PublishedFolder,
    Warehouse,
)

# The exported data ends in June 2024; plans simulate the next nightly load.
RUN_TIME = datetime(2024, 7, 1, 3)
PREVIOUS_RUN_TIME = datetime(2024, 6, 1, 3)

JDBC_URL = "spark.tierload.jdbc.url"
DERBY_LOG = "derby.stream.error.file"


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table from Parquet."""
    return spark.read.parquet(export_path(data_dir, name))


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `landing_lines` export and repartition it for parallel parsing."""
    return repartition_for_parallelism(export(spark, data_dir, "landing_lines"))


def read_merchant_documents(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Read the merchant collection dump, optionally filtered by creation time."""
    collection = Collection(
        export_path(data_dir, "merchant_docs"), source_format="parquet"
    )
    return scan_collection(
        spark, collection, start, end, schema=MERCHANT_DOCUMENT_SCHEMA
    )


def delivery_load_timestamp() -> Column:
    """Return each delivery's load timestamp: the nightly run time on its delivery date."""
    return col("delivered_dt").cast("timestamp_ntz") + expr(
        f"INTERVAL {RUN_TIME.hour} HOURS"
    )


class Sandbox:
    """An isolated database and directory on the cluster's shared storage for a single plan run.

    Neither is deleted after the run, because the DataFrame that the plan returns reads from them.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.name = f"sandbox_{uuid.uuid4().hex}"
        self.root = Storage(spark).qualify(f"{get_shared_dir(spark)}/{self.name}")

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.name, f"{self.root}/warehouse")

    @cached_property
    def landing_zone(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/landing", self.warehouse.database)

    @cached_property
    def sql_database(self) -> SqlDatabase:
        """The database at `spark.tierload.jdbc.url`, falling back to embedded Derby in local mode."""
        url = self.spark.conf.get(JDBC_URL, None)
        if url:
            return SqlDatabase(url)
        root_uri = urlparse(self.root)
        if not is_local_mode(self.spark) or root_uri.scheme != "file":
            raise RuntimeError(
                f"set {JDBC_URL} to a database that all executors can reach"
            )
        jvm_system = self.spark._jvm.System
        jvm_system.setProperty(
            DERBY_LOG, jvm_system.getProperty(DERBY_LOG, f"{root_uri.path}-derby.log")
        )
        return SqlDatabase(f"jdbc:derby:{root_uri.path}/derby;create=true")

    def export(self, name: str) -> DataFrame:
        return export(self.spark, self.data_dir, name)

    def table(
        self,
        layer: Layer,
        name: str,
        period_column: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> CatalogTable:
        return self.warehouse.table(layer, name, period_column, partition_by)

    def folder(
        self, layer: Layer, name: str, period_column: str | None = None
    ) -> Folder:
        table = Table(layer, "billing", name, period_column)
        return Folder(self.spark, table, f"{self.root}/files")

    def published(
        self, layer: Layer, name: str, period_column: str | None = None
    ) -> PublishedFolder:
        table = Table(layer, "billing", name, period_column)
        return PublishedFolder(self.spark, table, f"{self.root}/files")

    def stored_payments(
        self, period_column: str = PAID_AT, partition_by: Sequence[str] = ()
    ) -> CatalogTable:
        """Copy the payments export into an `ods_payments` table that the plan can modify."""
        table = self.table(Layer.ODS, "payments", period_column, partition_by)
        copy_rows(self.export("ods_payments"), table)
        return table

    def attached_payments(self) -> CatalogTable:
        """Register the payments export as the external table `ods_payments`, for read-only use."""
        table = self.table(Layer.ODS, "payments")
        path = Storage(self.spark).qualify(export_path(self.data_dir, "ods_payments"))
        self.spark.catalog.createTable(table.identifier, path, "parquet")
        return table
