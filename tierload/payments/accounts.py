"""Build the account dimension from a change feed and join it to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tierload.functions.times import TimeLike
from tierload.loads import Dimension, load_snapshot
from tierload.operators.as_of import as_of_join
from tierload.operators.chains import resolve_chains
from tierload.operators.latest import latest_per_key
from tierload.payments.schemas import PAID_AT
from tierload.storage import Staging
from tierload.targets import Target

CHANGED_AT = "changed_dttm"


def account_dimension(*attributes: str) -> Dimension:
    """Define a dimension over the account change feed, with the attributes to store or track."""
    return Dimension("account_id", CHANGED_AT, "change_id", attributes)


def with_account_version(
    payments: DataFrame, changes: DataFrame, *attributes: str
) -> DataFrame:
    """Enrich each payment with its account's `attributes` as of the payment time."""
    return as_of_join(
        payments,
        changes,
        key="account_id",
        fact_time=PAID_AT,
        change_time=CHANGED_AT,
        tiebreak="change_id",
        values=attributes,
    )


def refresh_survivors(changes: DataFrame, target: Target, run_time: TimeLike) -> None:
    """Fully refresh the mapping from each account to its `survivor_id`, following merge chains.

    An unmerged account maps to itself. A chain that references an unknown account resolves to
    that unknown ID, and one that enters a cycle resolves to the smallest account ID in the cycle.
    """
    merge_links_df = latest_per_key(
        changes.select("account_id", CHANGED_AT, "change_id", "merged_into_id"),
        "account_id",
        [CHANGED_AT, "change_id"],
    )
    with Staging(target.spark) as staging:
        chains_df = resolve_chains(
            merge_links_df, "account_id", "merged_into_id", staging
        )
        survivor_id = coalesce("missing_parent", "root", "loop_id").alias("survivor_id")
        load_snapshot(chains_df.select("account_id", survivor_id), target, run_time)


def rows_by_survivor(payments: DataFrame, survivors: DataFrame) -> DataFrame:
    """Count accounts and payment rows per surviving account."""
    account_counts_df = payments.groupBy("account_id").agg(count("*").alias("n_rows"))
    return (
        survivors.join(account_counts_df, "account_id", "left")
        .fillna(0, "n_rows")
        .groupBy("survivor_id")
        .agg(count("*").alias("n_accounts"), F.sum("n_rows").alias("n_rows"))
    )
