"""Warehouse layers, table definitions and reserved column names."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

CREATED_AT = "utc_created_dttm"
LOAD_STAMP = "utc_upload_dttm"
PARTITION_MONTH = "partition_month"
SOURCE_FILE, LINE_ID = "source_file", "line_id"

# Identifies the streaming micro-batch that wrote a row.
MICRO_BATCH = "micro_batch"

UTC = "UTC"

# Prefix of the month partition column's comment, followed by the period column's name.
MONTH_OF_PREFIX = "month of "


class Layer(str, Enum):
    """The warehouse layers: raw data, cleaned records and aggregates."""

    RAW = "raw"
    ODS = "ods"
    MART = "mart"


@dataclass(frozen=True)
class Table:
    """A storage-independent table definition.

    A table with a `period_column` is partitioned by that column's month and supports period loads.
    `partition_by` lists additional partition columns, nested under the month if there is one.
    Months begin at midnight in `month_zone`, an offset such as `+08:00` or a time zone name.
    """

    layer: Layer
    database: str
    name: str
    period_column: str | None = None
    partition_by: tuple[str, ...] = ()
    month_zone: str = UTC

    def __post_init__(self) -> None:
        object.__setattr__(self, "layer", Layer(self.layer))
        object.__setattr__(self, "partition_by", tuple(self.partition_by))
        for part in (self.database, self.name):
            if not re.fullmatch(r"\w+", part, re.ASCII):
                raise ValueError(
                    f"{part!r} must consist of letters, digits and underscores"
                )

    @property
    def layered_name(self) -> str:
        """The layer-prefixed table name within a database, such as `ods_payments`."""
        return f"{self.layer.value}_{self.name}"

    @property
    def relative_path(self) -> str:
        """The place below a storage root, such as `ods/billing/payments`."""
        return f"{self.layer.value}/{self.database}/{self.name}"

    @property
    def partition_columns(self) -> tuple[str, ...]:
        month = (PARTITION_MONTH,) if self.period_column else ()
        return month + self.partition_by

    def __str__(self) -> str:
        return f"{self.database}.{self.layered_name}"


def catalog_location(database: str, name: str) -> str:
    """Return the location string that identifies a catalog table as a load input or output."""
    return f"table:{database}.{name}".lower()


def quote(*parts: str) -> str:
    """Build a quoted Spark identifier, treating dots and backticks within each part literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_string_literal(value: str | None) -> str:
    """Return a Spark SQL string literal, escaped to prevent `${variable}` substitution."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
