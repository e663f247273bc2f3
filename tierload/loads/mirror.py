"""Table replication that copies only the months that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from tierload.errors import LoadRefused
from tierload.loads.carry_over import recover_carry_over
from tierload.naming import PARTITION_MONTH, UTC, quote
from tierload.operators.audit_columns import period_month
from tierload.sources.files import JSON_OPTIONS
from tierload.targets.base import Month, Target


def compute_month_fingerprints(
    df: DataFrame, period_column: str, time_zone: str = UTC
) -> DataFrame:
    """Return `n_rows` and an order-independent `fingerprint` of the rows for each month.

    The fingerprint is the sum of the rows' 64-bit hashes, so each task shuffles one partial sum
    per month. Rows are hashed as JSON, because hashing the columns directly skips nulls and
    would miss a value that moved from one column to the next.
    """
    data_columns = sorted(name for name in df.columns if name != PARTITION_MONTH)
    row_hash = xxhash64(to_json(struct(*map(quote, data_columns)), JSON_OPTIONS))
    return df.groupBy(
        period_month(df, period_column, time_zone).alias(PARTITION_MONTH)
    ).agg(
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("fingerprint"),
    )


def mirror_changed_months(source: Target, mirror: Target) -> set[Month]:
    """Sync `mirror` to match `source`, including load timestamps; return the months rewritten.

    No state from earlier runs is needed, so this also repairs a manually modified mirror.
    Both tables are scanned once in full, and only the months that differ are written.
    """
    period_column = mirror.table.period_column
    time_zone = mirror.table.month_zone
    if source.table.month_zone != time_zone:
        raise LoadRefused(
            f"{source.table} and its mirror must count months in the same zone"
        )

    def align_schema(df: DataFrame) -> DataFrame:
        return mirror.fit(df.drop(PARTITION_MONTH))

    def collect_fingerprints(df: DataFrame) -> set[tuple]:
        return set(
            map(
                tuple,
                compute_month_fingerprints(df, period_column, time_zone).collect(),
            )
        )

    recover_carry_over(mirror)
    source_df = align_schema(source.read())
    mirror.create(source_df.schema)
    months = {
        month
        for month, *_ in collect_fingerprints(source_df)
        ^ collect_fingerprints(mirror.read())
    }
    if months:
        mirror.replace_months(
            align_schema(source.read_months(months)), months, regroup=False
        )
    return months
