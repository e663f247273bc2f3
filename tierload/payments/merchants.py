"""Flattened tables derived from the merchant document collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, posexplode

from tierload.functions.times import TimeLike
from tierload.loads import load_snapshot
from tierload.naming import CREATED_AT
from tierload.operators.chains import resolve_chains
from tierload.operators.latest import latest_per_key
from tierload.operators.skew import join_lookup
from tierload.storage import Staging
from tierload.targets import Target


def get_current_merchants(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from each merchant's latest document, as some are registered twice."""
    order_by = [CREATED_AT, "doc_oid"]
    merchants = documents.dropna(subset="merchant_id").select(
        "merchant_id", *order_by, *columns
    )
    return latest_per_key(merchants, "merchant_id", order_by).drop(*order_by)


def terminals(documents: DataFrame) -> DataFrame:
    """Explode each document's `terminals` into rows numbered from 1, keeping null elements."""
    exploded = documents.select(
        "doc_oid",
        "merchant_id",
        "address.city",
        posexplode("terminals").alias("at", "terminal"),
    )
    terminal_no = (col("at") + 1).alias("terminal_no")
    return exploded.select("doc_oid", terminal_no, "merchant_id", "city", "terminal.*")


def refresh_hierarchy(documents: DataFrame, target: Target, run_time: TimeLike) -> None:
    """Fully refresh each merchant's root owner, hierarchy depth and group size.

    A merchant whose parent is null or unknown is a root. All three values are null for a merchant
    whose ownership chain contains a cycle.
    """
    with Staging(target.spark) as staging:
        edges = get_current_merchants(documents, "parent_id")
        hierarchy = resolve_chains(edges, "merchant_id", "parent_id", staging).select(
            "merchant_id", col("root").alias("root_id"), col("depth").cast("int")
        )
        group_sizes = (
            hierarchy.dropna().groupBy("root_id").agg(count("*").alias("group_size"))
        )
        load_snapshot(join_lookup(hierarchy, group_sizes, "root_id"), target, run_time)
