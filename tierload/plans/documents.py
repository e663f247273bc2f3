"""Plans that load the merchant and profile document collections."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at, when
from pyspark.sql.types import StringType

from tierload import loads
from tierload.audits.inventory import profile_nested_columns
from tierload.functions.columns import collection_size
from tierload.functions.json_values import typed_value
from tierload.naming import CREATED_AT, LINE_ID, LOAD_STAMP, PARTITION_MONTH, Layer
from tierload.operators.skew import repartition_for_parallelism
from tierload.payments import merchants
from tierload.plans.sandbox import (
    PREVIOUS_RUN_TIME,
    RUN_TIME,
    Sandbox,
    read_merchant_documents,
)
from tierload.sources import leaf_values
from tierload.sources.lines import parse_json_objects


def collection_to_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the full nested collection, then overwrite it with the documents up to 20 May."""
    raw_table = Sandbox(spark, data_dir).table(Layer.RAW, "merchants")
    loads.load_snapshot(
        read_merchant_documents(spark, data_dir), raw_table, PREVIOUS_RUN_TIME
    )
    extract = read_merchant_documents(spark, data_dir, end=datetime(2024, 5, 20))
    loads.load_snapshot(extract, raw_table, RUN_TIME)
    return raw_table.read().select(
        "doc_oid",
        "merchant_id",
        "merchant_name",
        "contact.email",
        "address.city",
        "address.geo.lat",
        collection_size("tags").alias("n_tags"),
        collection_size("terminals").alias("n_terminals"),
        CREATED_AT,
        LOAD_STAMP,
    )


def collection_to_ods_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping extracts by period, storing each document once without flattening it."""
    ods_table = Sandbox(spark, data_dir).table(Layer.ODS, "merchants", CREATED_AT)
    first_extract = read_merchant_documents(spark, data_dir, end=datetime(2024, 1, 20))
    second_extract = read_merchant_documents(
        spark, data_dir, start=datetime(2023, 10, 15)
    )
    loads.load_period(first_extract, ods_table, datetime(2024, 1, 20, 3))
    loads.load_period(second_extract, ods_table, RUN_TIME)
    return ods_table.read().select(
        "doc_oid",
        "merchant_id",
        "address.city",
        collection_size("terminals").alias("n_terminals"),
        CREATED_AT,
        LOAD_STAMP,
        PARTITION_MONTH,
    )


def collection_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's terminals array into the flat table `ods_terminals`."""
    ods_table = Sandbox(spark, data_dir).table(Layer.ODS, "terminals")
    loads.load_snapshot(
        merchants.terminals(read_merchant_documents(spark, data_dir)),
        ods_table,
        RUN_TIME,
    )
    return ods_table.read()


def merchant_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parent-child hierarchy into each merchant's root, depth and group size."""
    ods_table = Sandbox(spark, data_dir).table(Layer.ODS, "merchant_hierarchy")
    merchants.refresh_hierarchy(
        read_merchant_documents(spark, data_dir), ods_table, RUN_TIME
    )
    return ods_table.read().drop(LOAD_STAMP)


def profiles_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schemaless profiles with schema inference and report every inferred nested column."""
    sandbox = Sandbox(spark, data_dir)
    raw_table = sandbox.table(Layer.RAW, "profiles")
    profiles = sandbox.export("profile_docs").withColumnRenamed("profile_id", LINE_ID)
    loads.load_inferred(repartition_for_parallelism(profiles), raw_table, RUN_TIME)
    return profile_nested_columns(raw_table.read().drop(LOAD_STAMP))


def collection_evolving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the profiles in three batches by creation time and return all stored leaf values."""
    sandbox = Sandbox(spark, data_dir)
    raw_folder = sandbox.published(Layer.RAW, "profiles")
    profiles = parse_json_objects(
        repartition_for_parallelism(sandbox.export("profile_docs"))
    )
    created_at = typed_value(try_element_at("fields", lit(CREATED_AT)), StringType())
    batch_id_col = (
        when(created_at < "2023-04", 0).when(created_at < "2024", 1).otherwise(2)
    )
    for batch_id in range(3):
        extract = profiles.filter(batch_id_col == batch_id).drop("fields")
        extract = extract.withColumn(LINE_ID, col("profile_id"))
        loads.append_documents(
            extract,
            raw_folder,
            RUN_TIME + timedelta(days=batch_id),
            keep=["profile_id"],
        )
    return leaf_values(raw_folder.read(), "profile_id")
