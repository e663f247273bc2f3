import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import to_multiset, create_df
from tierload.llm import top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("spread, k", [(2, 10), (1000, 1), (10**8, 7), (5, 1000)])
def test_results_match_brute_force_search(spark, spread, k):
    matrix = np.random.default_rng(k).integers(-spread, spread + 1, (600, 6))
    matrix[::3] = matrix[0]
    vectors = [*enumerate(matrix.tolist()), (600, []), (620, [spread]), (621, [1] * 9)]
    vectors.append((681, [2**35 + 1]))
    invalid_rows = [(None, [1]), (640, None), (660, [1, None])]
    df = create_df(
        spark, VECTORS_SCHEMA, vectors + invalid_rows + vectors[:30]
    ).withColumn("score", lit(0))
    queries_df = df.filter("vec_id % 20 = 0")
    result = top_k.search_top_k(queries_df, df, k, shard_rows=250, batch_rows=20)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert to_multiset(result) == to_multiset(
        brute_force_top_k([v for v in vectors if v[0] % 20 == 0], vectors, k)
    )


def test_large_norm_vector_is_scored_exactly_unless_result_overflows(spark):
    vectors = [[1.0, 0.0], [3e6, 0.0], [2.0, 0.0], [-1e15, 0.0]]
    df = create_df(spark, "vec_id long, x array<double>", enumerate(vectors))
    df = df.withColumn("vector", top_k.quantise(col("x"), 1024))
    result = top_k.search_top_k(df.filter("vec_id = 0"), df, 2)
    assert to_multiset(result) == to_multiset(
        [(0, 1, 1, 3_000_000 << 20), (0, 2, 2, 2 << 20)]
    )
    with pytest.raises(Exception, match="overflows"):
        top_k.search_top_k(df.filter("vec_id = 0"), df, 3).collect()


def test_prunes_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-999, 999, (64, 16)), 128, axis=0)
    vectors += rng.integers(-20, 20, vectors.shape)
    index = top_k.BlockIndex(np.arange(len(vectors)), vectors)
    scores = index.scores(vectors[::500], 10, None)
    assert (scores != top_k.UNSCORED).mean() < 0.2
    assert (
        np.sort(scores)[:, -10:] == np.sort(vectors[::500] @ vectors.T)[:, -10:]
    ).all()


def test_stored_index_is_reusable_after_append_and_repartition(spark, tmp_path):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-9, 10, (400, 5)).tolist())
    )
    df = create_df(spark, VECTORS_SCHEMA, vectors)
    for condition in "vec_id < 150", "vec_id >= 150":
        top_k.build_index(df.filter(condition)).write.parquet(
            str(tmp_path), mode="append"
        )
    index_df = spark.read.parquet(str(tmp_path))
    queries_df = df.filter("vec_id % 20 = 0")
    assert max(to_multiset(index_df, "block").values()) == top_k.BLOCK_ROWS
    for index_variant, k in (index_df, 3), (index_df.repartition(3), 8):
        result = top_k.search_index(queries_df, index_variant, k, shard_rows=50)
        assert to_multiset(result) == to_multiset(
            brute_force_top_k(vectors[::20], vectors, k)
        )


def test_accumulator_prunes_shards_below_kth_score_and_emits_k_rows_per_query():
    rng = np.random.default_rng(2)
    centroids = 1000 * np.eye(16, dtype=np.int64)
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-20, 20, (1600, 16))
    ids = np.arange(1600)
    accumulator = top_k.TopKAccumulator((ids[:5], vectors[:5]), 10, exclude_self=True)
    queries_per_shard = [
        accumulator.take_in(top_k.BlockIndex(shard, vectors[shard]))
        for shard in np.split(ids, 16)
    ]
    assert queries_per_shard == [5] + [0] * 15
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, *hit) for query_id, _, *hit in brute_force_top_k(rows[:5], rows, 10)
    ]
    assert list(zip(*accumulator.columns())) == expected


def test_high_dimensional_vectors_are_split_into_smaller_batches(monkeypatch):
    monkeypatch.setattr(top_k, "MAX_CELLS", 100)
    batches = [pa.record_batch({"vector": [[1] * dim] * 8}) for dim in (0, 25, 500)]
    assert [len(batch) for batch in top_k._split_batches(batches, 9)] == [
        8,
        4,
        4,
        *[1] * 8,
    ]


def test_small_query_batches_are_packed_within_size_limits(monkeypatch):
    monkeypatch.setattr(top_k, "MAX_CELLS", 1000)
    assert top_k._pack_batches([(chunk_id, 1, 4) for chunk_id in range(200)], 200) == [
        list(range(200))
    ]
    shapes = [(0, 6, 1), (1, 5, 1), (2, 5, 1), (3, 1, 900), (4, 1, 1), (5, 1, 2)]
    assert top_k._pack_batches(shapes, 10) == [[0], [1, 2], [3], [4, 5]]


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_df(spark, "n int, x array<float>", enumerate(vectors)).orderBy("n")
    quantised = df.select(top_k.quantise(col("x"), 1024)).collect()
    assert [row[0] for row in quantised] == [[512, -1], [], None, None, None, None]


def test_handles_empty_queries_or_vectors(spark):
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(0, [1])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    for queries_df, vectors_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k.search_top_k(queries_df, vectors_df, 3).isEmpty()
    assert to_multiset(
        top_k.search_top_k(single_row_df, single_row_df, 3, exclude_self=False)
    ) == to_multiset([(0, 1, 0, 1)])
