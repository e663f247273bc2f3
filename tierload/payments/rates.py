"""Land exchange-rate service responses and parse quotes from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, try_element_at
from pyspark.sql.types import DateType, DoubleType

from tierload.functions.json_values import VARIANT_MAP_TYPE, typed_value
from tierload.naming import Layer, Table
from tierload.sources.lines import parse_json_objects
from tierload.targets import LandingZone

FX_RATES = Table(Layer.RAW, "finance", "fx_rates")


def land_rate_payloads(payloads: DataFrame, zone: LandingZone) -> DataFrame:
    """Land each day's latest response under the previous date, whose closing rates it reports.

    Returns the responses that were rejected because they are not a single JSON object.
    """
    return zone.land_payloads(
        payloads,
        FX_RATES,
        body_column="body",
        uploaded_at="fetched_dttm",
        tiebreak="payload_id",
        day_offset=-1,
    )


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Return one row per numeric `rates` entry (euros per unit) in responses with a valid date."""

    def get_field(name: str) -> Column:
        return try_element_at("fields", lit(name))

    entries = parse_json_objects(payloads).select(
        "payload_id",
        "fetched_dttm",
        typed_value(get_field("rate_dt"), DateType()).alias("rate_dt"),
        explode(get_field("rates").try_cast(VARIANT_MAP_TYPE)).alias("code", "rate"),
    )
    quotes = entries.withColumn("rate", typed_value(col("rate"), DoubleType()))
    return quotes.dropna(subset=["rate_dt", "rate"])
