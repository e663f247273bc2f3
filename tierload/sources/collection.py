"""Read document collections through a connector or from a file dump."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierload.functions.times import TimeLike
from tierload.naming import CREATED_AT
from tierload.operators.time_range import filter_time_range
from tierload.sources.files import scan_files

# Connection URI option for MongoDB connector 10+ ("mongodb") and earlier versions ("mongo").
URI_OPTION_BY_FORMAT = {"mongodb": "connection.uri", "mongo": "uri"}


@dataclass(frozen=True)
class Collection:
    """Collection connection settings. If `source_format` is a file format, `uri` is a dump path."""

    uri: str = field(repr=False)
    source_format: str = "mongodb"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def scan_collection(
    spark: SparkSession,
    collection: Collection,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    *,
    schema: StructType | str | None = None,
    time_column: str = CREATED_AT,
) -> DataFrame:
    """Read documents, preserving nested values. The source infers the schema if none is given."""
    uri_option = URI_OPTION_BY_FORMAT.get(collection.source_format)
    if uri_option is None:
        documents_df = scan_files(
            spark,
            collection.uri,
            collection.source_format,
            schema,
            options=collection.options,
        )
    else:
        reader = spark.read if schema is None else spark.read.schema(schema)
        options = {uri_option: collection.uri, **collection.options}
        documents_df = reader.load(format=collection.source_format, **options)
    return filter_time_range(documents_df, start, end, time_column=time_column)
