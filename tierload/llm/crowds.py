"""Exact similarity join for documents in LSH band buckets too large for all-pairs comparison.

A bucket becomes dense when many documents share a passage or are near-duplicates of one text.
Documents that only share a passage differ in their rarest shingles, so prefix filtering (Bayardo et
al., "Scaling up all pairs similarity search") prunes them without a comparison. Near-duplicates are
mostly connected already. Only the remaining ones are compared, against candidates that share a
prefix shingle at a position early enough for both set sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierload.llm.pieces import to_list_array, prefix_sums
from tierload.llm.runtime import add_columns, broadcast_if_small, map_batches
from tierload.llm.tallies import KeyCounts, collect_most_frequent
from tierload.llm.tiles import index_signatures, link_remaining_components
from tierload.storage import Staging

# Maximum number of shingles ranked by frequency. Each adds 16 bytes to the broadcast.
RANKED_SHINGLES = 1_000_000


def link_dense_buckets(
    docs: DataFrame, similarity: Fraction, staging: Staging
) -> DataFrame | None:
    """Return enough edges between components to connect every pair of similar documents.

    `docs` has the columns `id`, `component` and `shingles`. Return `None` if no candidates exist.
    """
    prefixes = staging.keep(
        _select_rare_prefixes(docs, _count_frequent_shingles(docs, staging), similarity)
    )
    index, anchors = index_signatures(prefixes, staging)
    members = staging.keep(
        anchors.drop("size").join(prefixes.select("id", "component"), "id")
    )
    entries = index.join(broadcast_if_small(members), "id").withColumn(
        "block", col("id")
    )
    shingle_sets = docs.select("id", F.size("shingles").alias("size"), "shingles")
    return link_remaining_components(entries, shingle_sets, similarity, staging)


def _select_rare_prefixes(
    docs: DataFrame, top_counts: KeyCounts, similarity: Fraction
) -> DataFrame:
    """Select enough of each document's rarest shingles that any similar document must share one.

    Prefix filtering works with any consistent global order, so only the counts of the most frequent
    shingles are broadcast. All other shingles sort before them, ordered by hash.
    """
    counts_bc = docs.sparkSession.sparkContext.broadcast(top_counts)
    ratio = (1 + similarity) / similarity

    def select_prefix(shingles: np.ndarray) -> tuple:
        counts = counts_bc.value.get(shingles)
        size = len(shingles)
        positions = np.arange(size - math.ceil(similarity * size) + 1)
        max_candidate_sizes = (
            size - positions
        ) * ratio.numerator // ratio.denominator - size
        prefix = shingles[np.lexsort((shingles, counts))[positions]]
        return size, np.log1p(counts).mean(), prefix, max_candidate_sizes

    def compute_signatures(batch: pa.Array) -> list:
        sizes, mean_log_counts, *entry_fields = zip(
            *(select_prefix(shingles.values.to_numpy()) for shingles in batch)
        )
        columns = list(map(np.concatenate, entry_fields))
        entries = pa.StructArray.from_arrays(columns, ["signature", "max_partner"])
        offsets = prefix_sums(np.array(list(map(len, entry_fields[0]))))
        return [sizes, mean_log_counts, to_list_array(entries, offsets)]

    entry_type = "struct<signature: long, max_partner: long>"
    fields = f"size long, typicality double, signatures array<{entry_type}>"
    return add_columns(
        docs, "shingles", fields, compute_signatures, ["id", "component"]
    )


def _count_frequent_shingles(docs: DataFrame, staging: Staging) -> KeyCounts:
    """Count the most frequent shingles, pre-aggregating each batch before the shuffle."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield np.unique(batch["shingles"].flatten().to_numpy(), return_counts=True)

    partial_counts = map_batches(
        docs.select("shingles"), "shingle long, n long", count_shingles
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    return collect_most_frequent(staging.keep(totals), RANKED_SHINGLES)
