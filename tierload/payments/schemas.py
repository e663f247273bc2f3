"""Schemas for the source data delivered by the payment systems."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

PAID_AT = "paid_dttm"

_MONEY = DecimalType(12, 2)
_TEXT = StringType()
_TIME = TimestampNTZType()

PAYMENT_SCHEMA = (
    StructType()
    .add("payment_id", LongType(), nullable=False)
    .add("merchant_id", LongType())
    .add("account_id", LongType())
    .add(PAID_AT, _TIME)
    .add("amount", _MONEY)
    .add("currency", _TEXT)
    .add("status", _TEXT)
    .add("channel", _TEXT)
    .add("note", _TEXT)
    .add("utc_created_dttm", _TIME)
)
PAYMENT_COLUMNS = PAYMENT_SCHEMA.names

# Record schema for the billing systems' daily JSON files.
LANDED_PAYMENT_SCHEMA = (
    StructType(list(PAYMENT_SCHEMA))
    .add("fee", _MONEY)
    .add("attrs", MapType(_TEXT, _TEXT, valueContainsNull=False))
    .add("tags", ArrayType(_TEXT, containsNull=False))
)

# Record schema for the bank's weekly CSV files.
SETTLEMENT_SCHEMA = (
    StructType()
    .add("payment_id", LongType(), nullable=False)
    .add("settled_dt", DateType(), nullable=False)
    .add("amount", _MONEY, nullable=False)
    .add("currency", _TEXT)
    .add("remark", _TEXT)
)

_CONTACT_SCHEMA = StructType().add("full_name", _TEXT).add("email", _TEXT)
_GEO_SCHEMA = StructType().add("lat", DoubleType()).add("lon", DoubleType())
_TERMINAL_SCHEMA = (
    StructType()
    .add("serial_no", _TEXT)
    .add("model", _TEXT)
    .add("installed_dttm", _TIME)
)

# Document schema for the merchant collection.
MERCHANT_DOCUMENT_SCHEMA = (
    StructType()
    .add("doc_oid", _TEXT)
    .add("merchant_id", LongType())
    .add("parent_id", LongType())
    .add("merchant_name", _TEXT)
    .add("contact", _CONTACT_SCHEMA)
    .add("address", StructType().add("city", _TEXT).add("geo", _GEO_SCHEMA))
    .add("tags", ArrayType(_TEXT))
    .add("terminals", ArrayType(_TERMINAL_SCHEMA))
    .add("about", _TEXT)
    .add("utc_created_dttm", _TIME)
)
