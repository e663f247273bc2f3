"""Align the tokens of two tokenizers, A and B, by their byte spans.

Distilling one model into another with a different vocabulary requires knowing which token
boundaries both tokenizations share, and which id of A usually corresponds to each id of B.

1. `align_tokens` flattens each chunk's id lists and computes token end offsets within each
   document. An Acero hash join on (document, end) finds the shared boundaries, which split both
   sequences into groups. Two tokens whose byte spans overlap form a link.
2. `count_links` pre-aggregates the id pairs with Arrow's `group_by` in each task, and Spark merges
   the partial counts. Only the partial counts are shuffled.
3. `score_links` scores each document by the frequency of its links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from tierload.functions.columns import column
from tierload.llm.pieces import from_raw_bytes, to_list_array, to_raw_bytes, prefix_sums
from tierload.llm.runtime import (
    add_columns,
    chunk_bounds,
    map_batches,
    use_small_batches,
    materialize_to_parquet,
)
from tierload.llm.spelling import WordTokenizer, split_into_words, load_tokenizer
from tierload.llm.tallies import KeyCounts, collect_most_frequent

# Texts are aligned in slices of this size so that the join's hash table fits in the CPU cache.
SLICE_BYTES = 1 << 18

# A task flushes its partial counts once it has buffered more than this many pairs.
PAIRS_PER_TASK = 1_000_000

# Maximum number of pairs in the broadcast lookup table (16 bytes each). Rarer pairs use a join.
MAX_BROADCAST_PAIRS = 2_000_000

ID_BITS = 32
SEPARATORS = WITHIN_SIDE, BETWEEN_SIDES, BETWEEN_GROUPS, AT_END = ",", "|", ";", ""

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
OUTPUT_TYPES = {
    "groups": "array<struct<a: array<int>, b: array<int>>>",
    "notation": "string",
    "links": "array<long>",
}


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
    forms: Sequence[str] = ("groups", "links"),
) -> DataFrame:
    """Add `n_a`, `n_b`, `n_groups`, `n_links`, and an alignment column for each format in `forms`.

    - `groups`: the ids of A and B between consecutive shared boundaries, in order.
    - `notation`: the groups as a string, such as `a1,a2|b1;a3|b2,b3`.
    - `links`: each pair of overlapping tokens, packed as `a_id * 2 ** 32 + b_id`.

    Each tokenizer is a byte-level `tokenizers` `.json` or a SentencePiece BPE `.model`. Both
    prepend a space to the text and treat special token names as plain text. A text has no tokens if
    it is null, empty or not encoded losslessly by both. No shuffle is required.
    """
    spark = docs.sparkSession
    tokenizers = [load_tokenizer(spark, path) for path in (tokenizer_a, tokenizer_b)]
    tokenizers_bc = spark.sparkContext.broadcast(tokenizers)
    fields = {
        **dict.fromkeys(COUNT_COLUMNS, "long"),
        **{form: OUTPUT_TYPES[form] for form in forms},
    }

    def align_chunk(chunk: pa.Array) -> list:
        slices = [
            [getattr(x, name) for name in fields]
            for x in _align(chunk, *tokenizers_bc.value)
        ]
        return [pa.concat_arrays(parts) for parts in zip(*slices)]

    return add_columns(
        docs, text, ", ".join(map(" ".join, fields.items())), align_chunk, keep
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return one row per linked (`a_id`, `b_id`) pair, with its total `n_links` in `aligned`.

    `is_best` flags the most frequent pair for each `b_id`, including ties.
    """
    partial = map_batches(aligned.select("links"), "pair long, n long", _partial_counts)
    totals = partial.groupBy("pair").agg(F.sum("n").alias("n_links"))
    pairs = totals.select(
        shiftright("pair", ID_BITS).cast("int").alias("a_id"),
        col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b_id"),
        "n_links",
    )
    # Each window partition has at most one row per id of A.
    max_count = F.max("n_links").over(Window.partitionBy("b_id"))
    return pairs.withColumn("is_best", col("n_links") == max_count)


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace `links` with `n_best` (number of best links) and `count_sum` (sum of link counts).

    `counts` is the output of `count_links`, possibly for another corpus; missing pairs count as 0.
    Materialize `aligned` first, since both counting and scoring read it.

    The most frequent pairs are broadcast. A join runs only if other pairs remain, and none of those
    is a hot key. The links are read in small batches, and the scores are materialized to Parquet.
    """
    spark = aligned.sparkSession
    pair = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    # Pack `is_best` into the lowest bit and the pair's count into the remaining bits.
    packed = 2 * col("n_links") + col("is_best").cast("long")
    with use_small_batches(spark):
        pair_stats = materialize_to_parquet(
            counts.select(pair.alias("pair"), packed.alias("worth")), "pairs"
        )
    frequent = collect_most_frequent(pair_stats, MAX_BROADCAST_PAIRS)
    frequent_bc = spark.sparkContext.broadcast(frequent)

    passthrough = [
        c for c in aligned.columns if c.lower() not in ("links", "n_best", "count_sum")
    ]
    aliases = [f"carried_{i}" for i in range(len(passthrough))]
    aliased = aligned.select(*map(column, passthrough), "links").toDF(*aliases, "links")
    fields = "n_best long, count_sum long, rare array<long>"
    scored = add_columns(
        aliased, "links", fields, lambda x: _look_up(x, frequent_bc.value), aliases
    )
    scored = scored.withColumn("row", monotonically_increasing_id())
    with use_small_batches(spark):
        scored = materialize_to_parquet(scored, "scores")
    if len(frequent.keys) < pair_stats.count():
        scored = _add_rare_link_scores(scored, pair_stats)
    return scored.select(*aliases, "n_best", "count_sum").toDF(
        *passthrough, "n_best", "count_sum"
    )


class Tokens(NamedTuple):
    """One tokenizer's flattened tokens. Document `i` spans `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    documents: np.ndarray
    ends_in_slice: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.Array, tokenizer: WordTokenizer) -> Tokens:
        ids = pc.list_flatten(id_lists).to_numpy()
        sizes = tokenizer.sizes.take(ids)
        bounds = prefix_sums(pc.list_value_length(id_lists).to_numpy())
        documents = pc.list_parent_indices(id_lists).to_numpy()
        return cls(ids, sizes, bounds, documents, pc.cumulative_sum(sizes).to_numpy())

    def ends(self, side: str) -> pa.Table:
        """Return each token's index, with a join key of (document, end offset in the document)."""
        starts = np.append(0, self.ends_in_slice)[self.bounds[:-1]]
        keys = self.documents << ID_BITS | self.ends_in_slice - starts.take(
            self.documents
        )
        return pa.table(
            {"document_end": keys, side: np.arange(len(keys), dtype=np.int32)}
        )

    def covering(self, end_offsets: np.ndarray) -> np.ndarray:
        """Return the id of the token that contains the last byte before each end offset."""
        return np.repeat(self.ids, self.sizes).take(end_offsets - 1)


class Alignment:
    """Token alignment for a batch of documents. Each property is a column, one row per document."""

    def __init__(self, a: Tokens, b: Tokens) -> None:
        common = a.ends("a").join(
            b.ends("b"), "document_end", join_type="inner", use_threads=False
        )
        self._a, self._b = a, b
        # Group `g` spans `cuts[g]:cuts[g + 1]`. Matching indices increase together, so each side
        # can be sorted independently.
        self._a_cuts, self._b_cuts = (
            np.append(0, np.sort(common[side].to_numpy(), kind="stable") + 1)
            for side in "ab"
        )
        self._group_bounds = self._a_cuts.searchsorted(a.bounds)
        self._link_bounds = a.bounds + b.bounds - self._group_bounds
        self.n_a, self.n_b, self.n_groups, self.n_links = (
            pa.array(np.diff(bounds))
            for bounds in (a.bounds, b.bounds, self._group_bounds, self._link_bounds)
        )

    @property
    def groups(self) -> pa.Array:
        sides = to_list_array(self._a.ids, self._a_cuts), to_list_array(
            self._b.ids, self._b_cuts
        )
        groups = pa.StructArray.from_arrays(sides, ["a", "b"])
        return pa.ListArray.from_arrays(
            pa.array(self._group_bounds, pa.int32()), groups
        )

    @property
    def links(self) -> pa.Array:
        """Packed id pairs of overlapping tokens: one per A token end and one per B-only end."""
        a, b = self._a, self._b
        is_b_only = np.ones(len(b.ids), bool)
        is_b_only[self._b_cuts[1:] - 1] = False
        b_only = np.flatnonzero(is_b_only)
        a_links = a.ids.astype(np.int64) << ID_BITS | b.covering(a.ends_in_slice)
        b_links = (
            a.covering(b.ends_in_slice[b_only]).astype(np.int64) << ID_BITS
            | b.ids[b_only]
        )
        links = np.empty(self._link_bounds[-1], np.int64)
        links[
            np.arange(len(a_links)) + (b.bounds - self._group_bounds).take(a.documents)
        ] = a_links
        links[np.arange(len(b_links)) + a.bounds[1:].take(b.documents[b_only])] = (
            b_links
        )
        return to_list_array(links, self._link_bounds)

    @property
    def notation(self) -> pa.Array:
        a = self._a
        b = self._b
        a_cuts = self._a_cuts
        b_cuts = self._b_cuts
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a.ids
        ids[np.arange(len(b.ids)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b.ids
        bounds = a.bounds + b.bounds
        sep_codes = np.full(len(ids), SEPARATORS.index(WITHIN_SIDE), np.int32)
        sep_codes[a_cuts[1:] + b_cuts[:-1] - 1] = SEPARATORS.index(BETWEEN_SIDES)
        sep_codes[a_cuts[1:] + b_cuts[1:] - 1] = SEPARATORS.index(BETWEEN_GROUPS)
        sep_codes[bounds[bounds > 0] - 1] = SEPARATORS.index(AT_END)
        id_strings = _build_id_strings(int(ids.max(initial=0)).bit_length())
        data, offsets = to_raw_bytes(id_strings.take(ids * len(SEPARATORS) + sep_codes))
        return from_raw_bytes(data, offsets[bounds]).view(pa.large_string())


def _align(texts: pa.Array, a: WordTokenizer, b: WordTokenizer) -> Iterator[Alignment]:
    pieces = split_into_words(texts, [a, b])
    (a_ids, a_exact), (b_ids, b_exact) = a.encode(pieces), b.encode(pieces)
    if not (is_exact := a_exact & b_exact).all():
        a_ids, b_ids = (
            pc.if_else(is_exact, ids, pa.scalar([], ids.type)) for ids in (a_ids, b_ids)
        )
    for start, end in chunk_bounds(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield Alignment(Tokens.of(a_ids[start:end], a), Tokens.of(b_ids[start:end], b))


@lru_cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup of every id below `2 ** bits` in decimal, suffixed with each separator."""
    id_strings = [
        f"{token_id}{sep}" for token_id in range(1 << bits) for sep in SEPARATORS
    ]
    return pa.array(id_strings, pa.large_string())


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def merge_counts(tables: list[pa.Table]) -> list:
        sums = pa.concat_tables(tables).group_by("pair", use_threads=False)
        sums = sums.aggregate([("count_all", "sum")])
        return [sums["pair"].combine_chunks(), sums["count_all_sum"].combine_chunks()]

    buffer = []
    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch["links"])})
        buffer.append(
            pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        )
        if sum(map(len, buffer)) > PAIRS_PER_TASK:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _look_up(links: pa.Array, pair_stats: KeyCounts) -> list:
    """Return each list's `n_best` and `count_sum` over matched pairs, and its unmatched links."""
    pairs = pc.list_flatten(links)
    encoded = pairs.dictionary_encode()
    packed = pair_stats.get(encoded.dictionary.to_numpy()).take(
        encoded.indices.to_numpy()
    )
    bounds = prefix_sums(pc.list_value_length(links).to_numpy())
    misses = np.flatnonzero(packed == 0)
    return [
        np.diff(prefix_sums(packed & 1)[bounds]),
        np.diff(prefix_sums(packed >> 1)[bounds]),
        to_list_array(pairs.to_numpy()[misses], misses.searchsorted(bounds)),
    ]


def _add_rare_link_scores(scored: DataFrame, pair_stats: DataFrame) -> DataFrame:
    rare_scores = (
        scored.select("row", explode("rare").alias("pair"))
        .join(pair_stats, "pair")
        .groupBy("row")
        .agg(
            F.sum(col("worth") % 2).alias("rare_n_best"),
            F.sum(shiftright("worth", 1)).alias("rare_count_sum"),
        )
    )

    def add_rare_score(name: str) -> Column:
        return col(name) + coalesce(f"rare_{name}", lit(0))

    totals = {name: add_rare_score(name) for name in ("n_best", "count_sum")}
    return scored.join(rare_scores, "row", "left").withColumns(totals)
