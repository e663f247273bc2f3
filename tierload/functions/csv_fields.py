"""Strict parsing of a single CSV line.

Spark's CSV reader parses "27,30" as 2730, rounds excess digits and repairs malformed quotes.
That is unsafe for monetary amounts, so fields are split and validated here instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tierload.functions.times import convert_time, parse_date, parse_time


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into raw fields, preserving quotes.

    Splitting stops at a malformed quote, so rejoining the fields will not reproduce such a line.
    """
    escaped_sep = re.escape(separator)
    field_pattern = rf'\G{escaped_sep}("(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+)'
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field without trimming whitespace. Return null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def typed_field(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, or return null if it is malformed or does not fit without rounding."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return convert_time(parse_time(text), TimestampNTZType(), data_type)
    if isinstance(data_type, IntegralType):
        pattern = r"-?\d+"
    elif isinstance(data_type, DecimalType):
        pattern = rf"-?(?=\.?\d)\d*(\.\d{{0,{data_type.scale}}}0*)?"
    elif isinstance(data_type, FractionalType):
        pattern = r"-?(?=\.?\d)\d*(\.\d*)?([eE][+-]?\d+)?"
    elif isinstance(data_type, BooleanType):
        pattern = "(?i:true|false)"
    else:
        raise TypeError(f"CSV has no form for {data_type.simpleString()}")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
