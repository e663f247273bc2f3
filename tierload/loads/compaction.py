"""Compaction of the small files produced by appends and streaming writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierload.functions.columns import all_of, any_of, column
from tierload.functions.times import literal
from tierload.loads.carry_over import recover_carry_over
from tierload.naming import quote
from tierload.targets.base import FileTarget

SMALL_FILE_BYTES = 8 * 2**20

# Maximum number of partitions rewritten per job, to keep the filter predicate small.
PARTITIONS_PER_REWRITE = 64


def get_file_layout(target: FileTarget) -> DataFrame:
    """Return `n_files` and `n_bytes` for each partition, without decoding any data columns."""
    partition_columns = list(map(quote, target.table.partition_columns))
    return (
        target.read()
        .select(*partition_columns, "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy(*partition_columns)
        .agg(count("*").alias("n_files"), F.sum("file_size").alias("n_bytes"))
    )


def compact_partitions(
    target: FileTarget, small_file_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Compact partitions with multiple files of small average size; return the partition count.

    Rows, duplicates and load timestamps are preserved. Output files are sized according to
    `spark.sql.adaptive.advisoryPartitionSizeInBytes` and sorted by the period column.
    """
    recover_carry_over(target)
    column_names = target.table.partition_columns
    is_fragmented = (col("n_files") > 1) & (
        col("n_bytes") < col("n_files") * small_file_bytes
    )
    fragmented_partitions = get_file_layout(target).filter(is_fragmented).collect()
    for start in range(0, len(fragmented_partitions), PARTITIONS_PER_REWRITE):
        partition_filter = any_of(
            all_of(
                column(name).eqNullSafe(literal(partition[name]))
                for name in column_names
            )
            for partition in fragmented_partitions[
                start : start + PARTITIONS_PER_REWRITE
            ]
        )
        target.replace_partitions(target.read().filter(partition_filter))
    return len(fragmented_partitions)
