"""Spark execution helpers: Arrow batch processing, size-checked broadcasts and materialization."""

from __future__ import annotations

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierload.llm.pieces import from_raw_bytes, to_raw_bytes
from tierload.session import session_settings
from tierload.storage import Storage, get_shared_dir

# Tasks process each partition in chunks of about this size to bound memory usage.
CHUNK_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 512

# Spark's default batch sizes assume narrow rows, so long arrays can use hundreds of MB per task.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
}

# Broadcast limit for rows with a few fixed-width columns: at most about 50 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000

BatchFunction = Callable[[pa.Array], Sequence]

_CONTEXTS_WITH_LIBRARY: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, whether or not the executors have it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_staging_path(spark, package_dir.name)}.zip"
    file_system, location = Storage(spark).locate(path)
    stream = file_system.create(location, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return Storage(spark).qualify(
        f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read it back.

    The files are not cleaned up, because the returned DataFrame reads from them.
    """
    path = new_staging_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lowers Parquet reader and Arrow batch sizes for wide rows."""
    return session_settings(spark, SMALL_BATCH_CONF)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `MAX_BROADCAST_ROWS` rows.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def map_batches(
    rows: DataFrame,
    schema: str | StructType,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields each output batch as a sequence of columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                (
                    column.cast(dtype)
                    if isinstance(column, pa.Array)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=arrow_schema.names)
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(apply_and_cast, schema)


def add_columns(
    rows: DataFrame,
    source: str,
    fields: str,
    batch_fn: BatchFunction,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns of `rows` plus the `fields` that `batch_fn` derives from `source`.

    `batch_fn` receives a chunk of the source column (string or array) with nulls replaced by empty
    values. No shuffle is needed, and only the `source` and `keep` columns are read.
    """
    added_schema = StructType.fromDDL(fields)
    added_names = {name.lower() for name in added_schema.names}
    names = [name.lower() for name in rows.columns]
    requested_indices = (
        range(len(names))
        if keep is None
        else [names.index(name.lower()) for name in keep]
    )
    keep_indices = [i for i in requested_indices if names[i] not in added_names]
    input_indices = list(dict.fromkeys([*keep_indices, names.index(source.lower())]))
    source_index = input_indices.index(names.index(source.lower()))
    input_df = rows.toDF(*(f"_{i}" for i in range(len(names))))
    input_df = input_df.select(*(f"_{i}" for i in input_indices))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            values = batch.column(source_index)
            for start, end in chunk_bounds(_sizes(values)):
                passthrough_columns = batch.slice(start, end - start).columns[
                    : len(keep_indices)
                ]
                yield [*passthrough_columns, *batch_fn(_fill_nulls(values[start:end]))]

    result_df = map_batches(
        input_df,
        StructType([*input_df.schema[: len(keep_indices)], *added_schema]),
        process_batches,
    )
    return result_df.toDF(*(rows.columns[i] for i in keep_indices), *added_schema.names)


def chunk_bounds(
    sizes: np.ndarray, target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges of about `target_bytes` each. Oversized rows are not split."""
    chunk_ids = np.cumsum(sizes.astype(np.int64) + ROW_OVERHEAD_BYTES) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return itertools.pairwise([*starts.tolist(), len(sizes)])


def _is_list(values: pa.Array) -> bool:
    return pa.types.is_list(values.type) or pa.types.is_large_list(values.type)


def _sizes(values: pa.Array) -> np.ndarray:
    if _is_list(values):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values.cast(pa.large_string())).fill_null(0).to_numpy()


def _fill_nulls(values: pa.Array) -> pa.Array:
    return values.fill_null([]) if _is_list(values) else clean_texts(values)


def clean_texts(values: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD.

    Offsets are rebased to zero. A cast slice keeps nonzero offsets, which makes Arrow's
    `ascii_lower` silently return the wrong bytes.
    """
    return decode_utf8_lossy(
        from_raw_bytes(*to_raw_bytes(values.cast(pa.large_string()).fill_null("")))
    )


def decode_utf8_lossy(content: pa.Array) -> pa.Array:
    try:
        return content.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = [value.decode(errors="replace") for value in content.to_pylist()]
        return pa.array(texts, pa.large_string())
