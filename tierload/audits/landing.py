"""Landing zone checks for missing days, invalid object keys, schema drift and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, sequence

from tierload.functions.json_values import json_kind
from tierload.functions.times import literal
from tierload.operators.distinct import comparable_columns
from tierload.sources.lines import parse_json_objects
from tierload.targets.landing import OBJECT_KEY, parse_landing_key

FEED_COLUMNS = ["layer_name", "database_name", "table_name"]


def profile_object_keys(lines_df: DataFrame) -> DataFrame:
    """Return each `object_key` with its line count and the feed and date parsed from it.

    Keys that do not match `<layer>/<database>/<table>_<day>.json` have a null feed and date and
    are flagged with `is_stray`.
    """
    counts_df = lines_df.groupBy(OBJECT_KEY).agg(count("*").alias("n_lines"))
    parsed_df = counts_df.withColumn("named", parse_landing_key(col(OBJECT_KEY)))
    return parsed_df.select(
        OBJECT_KEY, "named.*", "n_lines", isnull("named").alias("is_stray")
    )


def build_landing_calendar(key_profile_df: DataFrame) -> DataFrame:
    """Return daily line counts per feed from the output of `profile_object_keys`.

    Covers every date from the earliest landing to the latest, flagging missing days.
    """
    landed = key_profile_df.filter("NOT is_stray").select(
        *FEED_COLUMNS, "landed_dt", "n_lines"
    )
    min_date, max_date = landed.agg(F.min("landed_dt"), F.max("landed_dt")).first()
    dates = sequence(literal(min_date).cast("date"), literal(max_date).cast("date"))
    calendar_df = (
        landed.select(*FEED_COLUMNS).distinct().withColumn("landed_dt", explode(dates))
    )
    return (
        landed.unionByName(calendar_df.withColumn("n_lines", lit(0)))
        .groupBy(*FEED_COLUMNS, "landed_dt")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("is_missing", col("n_lines") == 0)
    )


def profile_field_types(
    lines_df: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Count lines by object key, top-level field and raw JSON type.

    Includes every line that is a single JSON object, loadable or not. `is_listed` flags the
    `declared_fields`, so new fields and type changes can be detected before a load.
    """
    return (
        parse_json_objects(lines_df)
        .select(OBJECT_KEY, explode("fields").alias("field_name", "value"))
        .groupBy(OBJECT_KEY, "field_name", json_kind(col("value")).alias("json_kind"))
        .agg(count("*").alias("n_lines"))
        .withColumn("is_listed", col("field_name").isin(list(declared_fields)))
    )


def group_duplicate_records(
    df: DataFrame, columns: Sequence[str], line_id_column: str
) -> DataFrame:
    """Group records by `columns` and return each group's first line ID and record count.

    Maps are compared and returned as arrays of entries sorted by key.
    """
    return df.groupBy(*comparable_columns(df, columns)).agg(
        F.min(line_id_column).alias(f"first_{line_id_column}"),
        count("*").alias("n_copies"),
    )
