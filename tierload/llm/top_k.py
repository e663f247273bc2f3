"""Exact top-k search by inner product, with block-max pruning (Mallia et al., SIGIR 2024).

Each vector component is a term. A block is a range of neighbouring vectors; it stores the min and
max of every term, and its vectors as a forward index. For a query, the sum of the per-term maxima
is an upper bound on every score in a block. Blocks are scored in descending order of upper bound,
until the next bound falls below the k-th best score.

The blocks are built once and persisted. Queries are broadcast in batches of bounded size, so a
search never shuffles the indexed vectors. Each task tracks every query's k-th score across shards,
skips shards that cannot reach it, and emits k rows per query regardless of how many shards it read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    raise_error,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tierload.functions.columns import column, create_empty_df
from tierload.llm.runtime import map_batches, new_staging_path
from tierload.storage import Staging

BLOCK_ROWS = 32
QUERIES_PER_CHUNK = 128
UNSCORED = np.iinfo(np.int64).min

# Scores that overflow 64 bits are clamped to these sentinels, and raise only if in the top k.
TOO_LOW = UNSCORED + 1
TOO_HIGH = np.iinfo(np.int64).max

# Maximum number of components (32 MB) in a shard or query batch, unless it is a single vector.
MAX_CELLS = 1 << 22

# Cap on tasks per core in an index scan, so total task output does not grow with the index.
TASKS_PER_CORE = 2

# An array of ids and a matrix with one vector per row.
Vectors = tuple[np.ndarray, np.ndarray]


def quantise(vector: Column, scale: int) -> Column:
    """Map each component `x` to `floor(scale * x)`. Return null if any is null or non-finite."""

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x.cast("double")) < math.inf, lit(False))

    def scale_and_floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        error_msg = "a scaled component overflows 64 bits"
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error(error_msg)
        )

    return when(forall(vector, is_finite), transform(vector, scale_and_floor))


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    batch_rows: int = 8_192,
) -> DataFrame:
    """Return up to `k` best vectors per query as `query_id`, `rank`, the id column and `score`.

    Both DataFrames need an integer id and an integer array; see `quantise`. Ties are broken by the
    smaller id. With `exclude_self`, the vector with the query's own id is skipped. Shorter vectors
    are zero-padded. Rows with a null id, vector or component are dropped. Duplicate ids are
    deduplicated by keeping the lexicographically smallest vector. Other columns are ignored. Scores
    are exact; the search fails if a score in the result overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    options = {"id_column": id_column, "vector": vector, "shard_rows": shard_rows}
    with Staging(vectors.sparkSession) as staging:
        index = staging.keep(build_index(vectors, **options))
        return search_index(
            queries,
            index,
            k,
            exclude_self=exclude_self,
            batch_rows=batch_rows,
            **options,
        )


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return `block`, `id` and `vector` for the valid rows, to be persisted for `search_index`.

    Vectors are range-partitioned by their argmax and argmin terms, and then by id to avoid skew.
    Each shard of `shard_rows` is then ordered into blocks of neighbouring vectors.
    """

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in _split_batches(batches, shard_rows):
            ids, matrix = _unpack_vectors(shard)
            order = _kd_tree_order(matrix)
            blocks = np.repeat(ids[order[::BLOCK_ROWS]], BLOCK_ROWS)[: len(ids)]
            yield [blocks, *shard.take(order).columns]

    terms = [
        expr(f"array_position(vector, array_{agg}(vector))") for agg in ("max", "min")
    ]
    partitioned = _select_valid_vectors(vectors, id_column, vector).repartitionByRange(
        *terms, "id"
    )
    schema = "block long, id long, vector array<long>"
    return map_batches(
        partitioned.sortWithinPartitions(*terms, "id"), schema, assign_blocks
    )


def search_index(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    batch_rows: int = 8_192,
) -> DataFrame:
    """Like `search_top_k`, but search persisted `build_index` output, one scan per query batch.

    Indexes with disjoint ids can be unioned. Row order affects only pruning, not the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, batch_rows = index.sparkSession, max(min(batch_rows, MAX_CELLS // k), 1)

    def assign_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for query_slice in _split_batches(batches, batch_rows):
            yield [
                pa.repeat(query_slice["id"][0], len(query_slice)),
                *query_slice.columns,
            ]

    queries = _select_valid_vectors(queries, id_column, vector)
    queries = map_batches(
        queries, "piece long, id long, vector array<long>", assign_slices
    )
    index = index.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    output_dir = new_staging_path(spark, "nearest")
    with Staging(spark) as staging:
        queries = staging.keep(queries)
        shapes = (
            queries.groupBy("piece").agg(count("*"), F.max(F.size("vector"))).collect()
        )
        batches = _pack_batches(sorted(shapes), batch_rows)
        for slice_ids in batches:
            batch = (
                queries.filter(col("piece").isin(slice_ids)).toArrow().combine_chunks()
            )
            queries_bc = spark.sparkContext.broadcast(
                _unpack_vectors(*batch.to_batches())
            )
            try:
                top_k = _search_batch(index, queries_bc, k, exclude_self, shard_rows)
                top_k.write.parquet(output_dir, mode="append")
            finally:
                queries_bc.destroy()
    schema = StructType.fromDDL("query_id long, rank int, id long, score long")
    results = (
        spark.read.schema(schema).parquet(output_dir)
        if batches
        else create_empty_df(spark, schema)
    )
    return results.withColumnRenamed("id", id_column)


class BlockIndex:
    """Vectors grouped into blocks, with the per-block min and max of every term.

    If the vectors are already ordered, pass each vector's block id in `blocks`.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, blocks: np.ndarray | None = None
    ) -> None:
        if blocks is None:
            order = _kd_tree_order(vectors)
            ids, vectors, blocks = (
                ids[order],
                vectors[order],
                np.arange(len(ids)) // BLOCK_ROWS,
            )
        self.ids = ids
        self.vectors = vectors
        self.forward = vectors.astype(float)
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        self.edges = [*starts.tolist(), len(ids)]
        self.maxima = np.maximum.reduceat(self.forward, starts)
        self.minima = np.minimum.reduceat(self.forward, starts)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and block."""
        return _score_upper_bounds(queries, self.maxima, self.minima)

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query across all blocks."""
        return _score_upper_bounds(
            queries, self.maxima.max(axis=0), self.minima.min(axis=0)
        )

    def scores(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        thresholds: np.ndarray | float = -np.inf,
    ) -> np.ndarray:
        """Return each query's scores, with `UNSCORED` for blocks that cannot hold a top-k result.

        Queries are processed in lockstep, each in its own block order, doubling the number of
        blocks at every step. A block whose bound equals the k-th score is still scored, since it
        may win the tie-break. `thresholds` is each query's k-th score from other shards.
        """
        bounds = self.bounds(queries)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        scores = np.full((len(queries), len(self.ids)), UNSCORED)
        self_matches = (
            None
            if excluded_ids is None
            else np.nonzero(excluded_ids[:, None] == self.ids)
        )
        kth = np.full(len(queries), thresholds)
        # float64 multiplication is much faster, and is exact while sums stay below 2 ** 53.
        weights = queries.astype(float)
        is_exact = np.abs(weights) @ np.maximum(self.maxima, -self.minima).T < 2.0**52
        start = 0
        while (
            pending := (ranks >= start)
            & (ranks <= 2 * start)
            & (bounds >= kth[:, None])
        ).any():
            for block in np.flatnonzero(pending.any(axis=0)).tolist():
                query_idx = np.flatnonzero(pending[:, block])
                rows = slice(self.edges[block], self.edges[block + 1])
                if is_exact[query_idx, block].all():
                    scores[query_idx, rows] = weights[query_idx] @ self.forward[rows].T
                else:
                    unclamped = (
                        queries[query_idx].astype(object)
                        @ self.vectors[rows].astype(object).T
                    )
                    scores[query_idx, rows] = unclamped.clip(TOO_LOW, TOO_HIGH)
            if self_matches is not None:
                scores[self_matches] = UNSCORED
            if k <= len(self.ids):
                kth = np.maximum(
                    kth, _pruning_thresholds(np.partition(scores, -k, axis=1)[:, -k])
                )
            start = 2 * start + 1
        return scores


class TopKAccumulator:
    """Running top `k` ids and scores for each query over the shards seen so far, best first."""

    def __init__(self, queries: Vectors, k: int, exclude_self: bool) -> None:
        self.query_ids, self.queries = queries
        self.k, self.exclude_self = k, exclude_self
        self.ids = np.zeros((len(self.queries), k), np.int64)
        self.scores = np.full((len(self.queries), k), UNSCORED)

    def take_in(self, shard: BlockIndex) -> int:
        """Search a shard for the queries whose top k it could improve, and return their count."""
        queries = _pad_or_truncate(self.queries, shard.vectors.shape[1])
        thresholds = _pruning_thresholds(self.scores[:, -1])
        active_idx = np.flatnonzero(shard.bound(queries) >= thresholds)
        for start in range(0, len(active_idx), QUERIES_PER_CHUNK):
            query_idx = active_idx[start : start + QUERIES_PER_CHUNK]
            excluded_ids = self.query_ids[query_idx] if self.exclude_self else None
            scores = shard.scores(
                queries[query_idx], self.k, excluded_ids, thresholds[query_idx]
            )
            self._merge(query_idx, shard.ids, scores)
        return len(active_idx)

    def columns(self) -> list[np.ndarray]:
        rows, cols = np.nonzero(self.scores != UNSCORED)
        return [self.query_ids[rows], self.ids[rows, cols], self.scores[rows, cols]]

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.k
        thresholds = np.maximum(self.scores[query_idx, -1], TOO_LOW)
        if k <= len(ids):
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, cols = np.nonzero(scores >= thresholds[:, None])
        ids = np.append(self.ids[query_idx], ids[cols])
        scores = np.append(self.scores[query_idx], scores[rows, cols])
        rows = np.append(np.repeat(np.arange(len(query_idx)), k), rows)
        # Bitwise NOT reverses the sort order like negation, but cannot overflow.
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[
            np.searchsorted(rows[order], np.arange(len(query_idx)))[:, None]
            + np.arange(k)
        ]
        self.ids[query_idx], self.scores[query_idx] = ids[top_k], scores[top_k]


def _search_batch(
    index: DataFrame, queries_bc: Broadcast, k: int, exclude_self: bool, shard_rows: int
) -> DataFrame:
    """Return the global top `k` for one broadcast batch of queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        top_k = TopKAccumulator(queries_bc.value, k, exclude_self)
        for shard in _split_batches(batches, shard_rows):
            top_k.take_in(
                BlockIndex(*_unpack_vectors(shard), shard["block"].to_numpy())
            )
        yield top_k.columns()

    candidates = map_batches(
        index, "query_id long, id long, score long", search_partition
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    error_msg = format_string("a score of query %d overflows 64 bits", "query_id")
    score = when(col("score").isin(int(TOO_LOW), int(TOO_HIGH)), raise_error(error_msg))
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select(
        "query_id", "rank", "id", score.otherwise(col("score")).alias("score")
    )


def _score_upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Compute score upper bounds from per-term min and max, with a margin for rounding error."""
    weights = queries.astype(float)
    bounds = np.maximum(weights, 0) @ maxima.T + np.minimum(weights, 0) @ minima.T
    return bounds + 1e-9 * (np.abs(weights) @ np.maximum(maxima, -minima).T)


def _pruning_thresholds(kth_scores: np.ndarray) -> np.ndarray:
    """Convert k-th scores to pruning thresholds. Missing or `TOO_LOW` scores disable pruning."""
    return np.where(kth_scores <= TOO_LOW, -np.inf, kth_scores)


def _kd_tree_order(vectors: np.ndarray) -> np.ndarray:
    """Order vectors by repeated bisection on the highest-variance term, for tight block bounds."""
    order = np.arange(len(vectors))
    ranges = [(0, len(vectors))] if vectors.shape[1] else []
    while ranges:
        start, end = ranges.pop()
        if end - start > BLOCK_ROWS:
            subset = vectors[order[start:end]]
            order[start:end] = order[start:end][
                np.argsort(subset[:, subset.var(axis=0).argmax()])
            ]
            middle = start + math.ceil((end - start) / BLOCK_ROWS / 2) * BLOCK_ROWS
            ranges += [(start, middle), (middle, end)]
    return order


def _select_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Return `id` and `vector`, deduplicated to the smallest null-free vector for each id."""
    rows = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector).cast("array<long>").alias("vector"),
    )
    min_vector = F.min(when(forall("vector", isnotnull), col("vector")))
    return rows.groupBy("id").agg(min_vector.alias("vector")).dropna()


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch evenly into slices of at most `max_rows` rows and `MAX_CELLS` components."""
    for batch in filter(len, batches):
        width = pc.max(pc.list_value_length(batch["vector"])).as_py()
        row_limit = max(min(max_rows, MAX_CELLS // max(width, 1)), 1)
        step = math.ceil(len(batch) / math.ceil(len(batch) / row_limit))
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)


def _pack_batches(
    shapes: Iterable[tuple[int, int, int]], max_rows: int
) -> list[list[int]]:
    """Pack slices, given as (id, rows, width), into batches within the limits of `_split_batches`.

    Each batch costs an index scan, so many small query partitions must not produce many batches.
    """
    batches, n_rows, max_width = [], 0, 0
    for slice_id, size, width in shapes:
        n_rows = n_rows + size
        max_width = max(max_width, width)
        if not batches or n_rows > max_rows or n_rows * max_width > MAX_CELLS:
            batches.append([])
            n_rows, max_width = size, width
        batches[-1].append(slice_id)
    return batches


def _unpack_vectors(rows: pa.RecordBatch) -> Vectors:
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = (
        rows["vector"].flatten().to_numpy()
    )
    return rows["id"].to_numpy(), matrix


def _pad_or_truncate(queries: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate queries to `width`. Terms on only one side do not affect the score."""
    return np.pad(queries[:, :width], [(0, 0), (0, max(width - queries.shape[1], 0))])
