"""Plans that write data to the landing zone or to files and read it back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from tierload import loads
from tierload.functions.columns import collection_size
from tierload.functions.times import literal
from tierload.loads.quarantine import load_id
from tierload.naming import CREATED_AT, Layer, Table
from tierload.operators.unions import union_labelled
from tierload.payments.rates import FX_RATES, land_rate_payloads
from tierload.payments.schemas import MERCHANT_DOCUMENT_SCHEMA, PAYMENT_SCHEMA
from tierload.plans.sandbox import RUN_TIME, Sandbox, read_merchant_documents
from tierload.sources import scan_files, write_files
from tierload.sources.lines import NOT_OBJECT
from tierload.targets.landing import OBJECT_KEY

FILE_FORMATS = ("csv", "orc", "parquet")


def table_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries by date, then rerun the last date, which overwrites only its own data."""
    sandbox = Sandbox(spark, data_dir)
    landing_table = Table(Layer.RAW, "billing", "payments")
    landing_zone = sandbox.landing_zone
    deliveries = sandbox.export("payment_deliveries")
    for last_day in landing_zone.land_by_day(deliveries, landing_table, "delivered_dt")[
        -1:
    ]:
        last_delivery = deliveries.filter(
            col("delivered_dt") == literal(last_day)
        ).drop("delivered_dt")
        landing_zone.land_json(last_delivery, landing_table, last_day)
    return landing_zone.read(landing_table, PAYMENT_SCHEMA)


def yesterday_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 21 January 2024 nightly export, landing payments created on the 20th under that date."""
    sandbox = Sandbox(spark, data_dir)
    landing_table = Table(Layer.ODS, "billing", "payments")
    source_table = sandbox.attached_payments()
    loads.land_yesterday(
        source_table, sandbox.landing_zone, date(2024, 1, 21), landed_as=landing_table
    )
    return sandbox.landing_zone.read(landing_table, source_table.schema())


def collection_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full merchant collection as JSON and read back its nested fields."""
    landing_zone = Sandbox(spark, data_dir).landing_zone
    landing_table = Table(Layer.RAW, "crm", "merchants")
    landing_zone.land_json(
        read_merchant_documents(spark, data_dir), landing_table, RUN_TIME.date()
    )
    return landing_zone.read(landing_table, MERCHANT_DOCUMENT_SCHEMA).select(
        OBJECT_KEY,
        "doc_oid",
        col("contact").isNotNull().alias("has_contact"),
        "address.geo.lon",
        collection_size("tags").alias("n_tags"),
        array_max("terminals.installed_dttm").alias("last_installed_dttm"),
        "about",
        CREATED_AT,
    )


def payloads_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the FX rate service responses as one object per day, keeping the latest upload."""
    sandbox = Sandbox(spark, data_dir)
    invalid_payloads = land_rate_payloads(
        sandbox.export("rate_payloads"), sandbox.landing_zone
    )
    quarantine = loads.Quarantine.beside(sandbox.table(FX_RATES.layer, FX_RATES.name))
    quarantine.put_rows(invalid_payloads, NOT_OBJECT, load_id(RUN_TIME))
    return sandbox.landing_zone.read_payloads(FX_RATES)


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a batch as CSV, ORC and Parquet, and extract the same rows from each."""
    sandbox = Sandbox(spark, data_dir)
    batch = sandbox.export("payment_batch")
    extracts = {}
    for file_format in FILE_FORMATS:
        path = f"{sandbox.root}/{file_format}"
        write_files(batch, path, file_format)
        extracts[file_format] = scan_files(
            spark, path, file_format, PAYMENT_SCHEMA, start="2024-01-20"
        )
    return union_labelled(extracts, "file_format")
