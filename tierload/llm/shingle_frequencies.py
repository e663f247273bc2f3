"""Compute the document frequency of each shingle in each document.

Shingles are shuffled to shards of bounded size in packed blocks rather than one row each, and only
those that occur more than once are shuffled back. A shingle found in many documents would skew its
shard, so these hot shingles are identified first and partitioned by document id instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod

from tierload.llm.hyperminhash import compute_shingle_sets
from tierload.llm.pieces import from_raw_bytes, to_list_array, prefix_sums
from tierload.llm.runtime import add_columns, chunk_bounds, clean_texts, map_batches
from tierload.llm.tallies import KeyCounts, collect_most_frequent
from tierload.storage import Staging

SHINGLES_PER_SHARD = 2_000_000

# A shingle is hot if its within-chunk repeats add up to this threshold. Any other shingle reaches its
# shard at most this many times, plus once per chunk. Hot shingles are broadcast, at 16 bytes each.
HOT_REPEATS = 1_000
MAX_HOT_SHINGLES = 1_000_000

# Lehmer generator parameters, used to hash ids identically in Spark and NumPy.
MODULUS, MULTIPLIER = 2**31 - 1, 742_938_285

# A block holds shingles with run-length encoded document ids: `owners` (ids) and `runs` (lengths).
SHUFFLE_BLOCK_SCHEMA = "shard int, owners binary, runs binary, shingles binary"


def profile_texts(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the `size` and `fingerprint` of the shingle set for each (`id`, `text`) row.

    The first row of each chunk also has `repeats`, the counts of shingles repeated in that chunk.
    """

    def profile_chunk(chunk: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(chunk, shingle_size)
        shingles, counts = np.unique(
            np.concatenate(shingle_sets).view(np.int64), return_counts=True
        )
        repeats = pa.StructArray.from_arrays(
            [shingles[counts > 1], counts[counts > 1]], ["shingle", "n"]
        )
        return [
            list(map(len, shingle_sets)),
            [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in shingle_sets
            ],
            pa.ListArray.from_arrays([0] + [len(repeats)] * len(shingle_sets), repeats),
        ]

    fields = (
        "size long, fingerprint binary, repeats array<struct<shingle: long, n: long>>"
    )
    return add_columns(texts_df, "text", fields, profile_chunk, keep=["id"])


def find_shared_shingles(
    texts_df: DataFrame,
    profiles_df: DataFrame,
    wanted: DataFrame,
    shingle_size: int,
    staging: Staging,
) -> DataFrame:
    """Return `id`, `size`, the `shingles` shared with other documents, and their `frequencies`.

    Ids must be unique integers, and `profiles_df` is the materialized output of `profile_texts`.
    Frequencies cover all documents, but only documents in `wanted` are returned. `wanted` supplies
    each document's `size` and `at_least`, the minimum number of shared shingles it must have.
    """
    repeats_df = (
        profiles_df.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    hot_counts = collect_most_frequent(
        staging.keep(repeats_df.filter(col("n") >= HOT_REPEATS)), MAX_HOT_SHINGLES
    )
    sc = texts_df.sparkSession.sparkContext
    broadcast_hot_counts = sc.broadcast(hot_counts)
    total_shingles = profiles_df.agg(F.sum("size")).first()[0] or 0
    num_shards = max(
        math.ceil(total_shingles / SHINGLES_PER_SHARD), sc.defaultParallelism
    )

    def partition_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start, end in chunk_bounds(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            ):
                shingle_sets = compute_shingle_sets(
                    clean_texts(batch["text"][start:end]), shingle_size
                )
                yield _partition_shingles(
                    batch["id"][start:end].to_numpy(),
                    shingle_sets,
                    broadcast_hot_counts.value,
                    num_shards,
                )

    def count_frequencies(parcels: pa.Table) -> pa.Table:
        return _count_shingles(parcels, broadcast_hot_counts.value, num_shards)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_shards, "shard").groupBy("shard")

    blocks_df = map_batches(texts_df, SHUFFLE_BLOCK_SCHEMA, partition_batches)
    frequencies_df = group_by_shard(blocks_df).applyInArrow(
        count_frequencies, f"{SHUFFLE_BLOCK_SCHEMA}, frequencies binary"
    )
    doc_shard = _document_shard(pmod("id", lit(MODULUS)), num_shards).cast("int")
    cogrouped = group_by_shard(frequencies_df).cogroup(
        group_by_shard(wanted.withColumn("shard", doc_shard))
    )
    fields = "id long, size long, shingles array<long>, frequencies array<int>"
    return cogrouped.applyInArrow(_group_by_document, fields)


def _document_shard(ids, num_shards: int):
    """Hash each document id to the shard where its shingles are regrouped."""
    return ids % MODULUS * MULTIPLIER % MODULUS % num_shards


def _partition_shingles(
    ids: np.ndarray,
    shingle_sets: list[np.ndarray],
    hot_counts: KeyCounts,
    num_shards: int,
) -> list:
    shingles = np.concatenate(shingle_sets).view(np.int64)
    doc_ids = np.repeat(ids, list(map(len, shingle_sets)))
    shard_ids = shingles % num_shards
    is_hot = hot_counts.get(shingles) > 0
    shard_ids[is_hot] = _document_shard(doc_ids[is_hot], num_shards)
    return _build_shuffle_blocks(shard_ids, doc_ids, shingles)


def _count_shingles(
    parcels: pa.Table, hot_counts: KeyCounts, num_shards: int
) -> pa.Table:
    shingles = _unpack_array(parcels["shingles"], np.int64)
    order = np.argsort(shingles)
    bounds = _run_bounds(shingles[order])
    local_counts = np.diff(bounds)
    global_counts = hot_counts.get(shingles[order[bounds[:-1]]])
    counts = np.where(global_counts > 0, global_counts, local_counts).clip(
        max=np.iinfo(np.int32).max
    )
    frequencies = np.empty(len(shingles), np.int32)
    frequencies[order] = np.repeat(counts, local_counts)
    is_shared = frequencies > 1
    doc_ids = _decode_doc_ids(parcels)[is_shared]
    blocks = _build_shuffle_blocks(
        _document_shard(doc_ids, num_shards),
        doc_ids,
        shingles[is_shared],
        frequencies[is_shared],
    )
    return pa.table(blocks, names=[*parcels.column_names, "frequencies"])


def _group_by_document(parcels: pa.Table, wanted: pa.Table) -> pa.Table:
    doc_ids, wanted = _decode_doc_ids(parcels), wanted.sort_by("id")
    order = np.argsort(doc_ids, kind="stable")
    starts, ends = (
        doc_ids[order].searchsorted(wanted["id"], side) for side in ("left", "right")
    )
    meets_minimum = ends - starts >= wanted["at_least"].to_numpy()
    starts, lengths = starts[meets_minimum], (ends - starts)[meets_minimum]
    bounds = prefix_sums(lengths)
    indices = order[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]
    result = wanted.filter(meets_minimum).select(["id", "size"])
    for name, dtype in ("shingles", np.int64), ("frequencies", np.int32):
        values = _unpack_array(parcels[name], dtype)[indices]
        result = result.append_column(name, to_list_array(values, bounds))
    return result


def _build_shuffle_blocks(
    shard_ids: np.ndarray, doc_ids: np.ndarray, *payloads: np.ndarray
) -> list[pa.Array]:
    """Pack the inputs into one shuffle block per distinct shard id."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    doc_ids = doc_ids[order]
    block_bounds = _run_bounds(shard_ids)
    run_bounds = _run_bounds(shard_ids, doc_ids)
    block_run_bounds = run_bounds.searchsorted(block_bounds)
    return [
        pa.array(shard_ids[block_bounds[:-1]], pa.int32()),
        _pack_array(doc_ids[run_bounds[:-1]], block_run_bounds),
        _pack_array(np.diff(run_bounds).astype(np.int32), block_run_bounds),
        *(_pack_array(values[order], block_bounds) for values in payloads),
    ]


def _decode_doc_ids(parcels: pa.Table) -> np.ndarray:
    return np.repeat(
        _unpack_array(parcels["owners"], np.int64),
        _unpack_array(parcels["runs"], np.int32),
    )


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def _pack_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return from_raw_bytes(values.view(np.uint8), bounds * values.itemsize).cast(
        pa.binary()
    )


def _unpack_array(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), kind)
